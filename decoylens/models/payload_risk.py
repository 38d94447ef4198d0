"""Predict at login time the probability that a session will deliver a payload."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decoylens.functions import event_types as types
from decoylens.functions.addresses import ipv4_subnet
from decoylens.functions.columns import any_true, total
from decoylens.models.training import (
    TEST,
    TRAIN,
    assign_train_test_split,
    repartition_deterministically,
    sparse_vector,
)
from decoylens.operators.events import filter_not_null
from decoylens.operators.techniques import (
    Rule,
    is_tagged,
    filter_payload_rules,
    with_tags,
)

FEATURE_COLUMNS = [
    "hassh",
    "version",
    "src_ip",
    "subnet",
    "username",
    "password",
    "log_failures",
]

# Round risk scores because the last digits of floating-point sums depend on task completion order.
RISK_DIGITS = 4
DEFAULT_RISK = 0.5

# Features are hashed into two fixed-width index ranges, so high-cardinality IPs and passwords
# never collide with the low-cardinality client tool features.
_TOOL_FIELDS = ["hassh", "version"]
_ORIGIN_FIELDS = ["src_ip", "subnet", "username", "password"]
_TOOL_SLOTS = 2**14
FEATURE_SLOTS = 2**18


def build_labelled_sessions(events: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return features, the ``delivered`` label and ``split`` for sessions with a successful login.

    Features come only from connection, client and login events, which precede any command.
    """
    is_pre_command = (
        types.has_event_prefix(types.SESSION_CONNECT)
        | types.has_event_prefix(types.CLIENT_PREFIX)
        | types.is_login()
    )

    def min_if(name: str, condition: Column) -> Column:
        return F.min(F.when(condition, F.col(name))).alias(name)

    relevant_events = filter_not_null(events, "session").filter(
        is_pre_command | types.is_command()
    )
    return (
        with_tags(relevant_events, filter_payload_rules(rules))
        .groupBy("session")
        .agg(
            *(min_if(name, is_pre_command) for name in ("hassh", "version", "src_ip")),
            *(
                min_if(name, types.is_login_success())
                for name in ("username", "password")
            ),
            F.log1p(F.count_if(types.is_event_type(types.LOGIN_FAILED))).alias(
                "log_failures"
            ),
            any_true(types.is_login_success()).alias("opened"),
            any_true(is_tagged()).alias("delivered"),
        )
        .filter(F.col("opened"))
        .withColumn("subnet", ipv4_subnet("src_ip"))
        .select(
            "session",
            assign_train_test_split().alias("split"),
            "delivered",
            *FEATURE_COLUMNS,
        )
    )


def train(
    sessions: DataFrame, num_features: int = FEATURE_SLOTS
) -> PipelineModel | None:
    """Fit a logistic regression on hashed features, or return None if the training split is empty.

    The model has ``num_features`` weights regardless of data volume; increase it for a large fleet.
    """
    train_df = sessions.filter(F.col("split") == TRAIN)
    num_rows = train_df.count()
    if not num_rows:
        return None
    train_df = _with_features(
        repartition_deterministically(train_df, num_rows, "session"), num_features
    )
    # An L2 penalty of 1/num_rows is a standard normal prior, shrinking the weights of rare values.
    estimator = LogisticRegression(
        family="binomial",
        regParam=1 / num_rows,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    model = estimator.fit(
        train_df.withColumn("label", F.col("delivered").cast("double"))
    )
    return PipelineModel([model])


def predict(sessions: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add a ``risk`` score from 0 to 1 to session features."""
    if model is None:
        return sessions.withColumn("risk", F.lit(DEFAULT_RISK))
    risk = F.round(vector_to_array(F.col("probability"))[1], RISK_DIGITS)
    predictions = model.transform(
        _with_features(sessions, model.stages[-1].numFeatures)
    )
    return predictions.select(*sessions.columns, risk.alias("risk"))


def evaluate_ranking(predictions: DataFrame) -> DataFrame:
    """Return one row with the test split's ``sessions`` and ``delivered`` counts and ROC AUC.

    The unpartitioned window runs over distinct rounded risk scores, so it has at most 10,001 rows.
    """
    counts_by_risk = (
        predictions.filter(F.col("split") == TEST)
        .groupBy("risk")
        .agg(
            F.count_if("delivered").alias("bad"),
            F.count_if(~F.col("delivered")).alias("benign"),
        )
    )
    negatives_below = F.sum("benign").over(Window.orderBy("risk")) - F.col("benign") / 2
    num_pairs = F.sum("bad").cast("double") * F.sum("benign")
    return counts_by_risk.withColumn("outranked", negatives_below).agg(
        total(F.col("bad") + F.col("benign")).alias("sessions"),
        total("bad").alias("delivered"),
        F.try_divide(F.sum(F.col("bad") * F.col("outranked")), num_pairs).alias("auc"),
    )


def _with_features(sessions: DataFrame, num_features: int) -> DataFrame:
    """Add sparse ``features``: ``log_failures`` at index 0, then hashed tool and origin fields."""

    def hash_to_indices(names: Sequence[str], start: int, stop: int) -> list[Column]:
        offsets = {
            name: F.pmod(F.hash(F.lit(name), name), F.lit(stop - start))
            for name in names
        }
        return [
            F.when(F.isnotnull(name), start + offset)
            for name, offset in offsets.items()
        ]

    hashed_indices = hash_to_indices(_TOOL_FIELDS, 1, _TOOL_SLOTS) + hash_to_indices(
        _ORIGIN_FIELDS, _TOOL_SLOTS, num_features
    )
    indices = F.sort_array(
        F.array_distinct(F.array_compact(F.array(F.lit(0), *hashed_indices)))
    )
    values = F.transform(
        indices, lambda i: F.when(i == 0, F.col("log_failures")).otherwise(1.0)
    )
    return sessions.withColumn("features", sparse_vector(num_features, indices, values))

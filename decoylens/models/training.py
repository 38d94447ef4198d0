"""Session feature engineering, train/test splitting and helpers for reproducible training."""

from math import ceil

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decoylens.functions import event_types as types
from decoylens.functions.times import SECOND, micros_between
from decoylens.operators.events import filter_not_null, with_event_time
from decoylens.schemas import columns

SEED = 20_250_303

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Session IDs end in a random hex digit, so these suffixes give a deterministic 25% holdout.
_TEST_SPLIT_SUFFIXES = ("0", "1", "2", "3")

# Distinct counts only need a rough magnitude, and a high error tolerance keeps the sketches small.
_APPROX_DISTINCT_RSD = 0.15

_EXAMPLES_PER_TASK = 50_000


def assign_train_test_split() -> Column:
    """Assign each ``session`` to the train or test split by the last character of its ID."""
    return F.when(
        F.substring("session", -1, 1).isin(*_TEST_SPLIT_SUFFIXES), TEST
    ).otherwise(TRAIN)


def repartition_deterministically(
    df: DataFrame, num_rows: int, *keys: str
) -> DataFrame:
    """Repartition and sort within partitions by ``keys``, so seeded training is reproducible.

    Estimators make dozens of passes with one task per partition, so the partition count scales with
    ``num_rows``, which may be approximate.
    """
    num_partitions = ceil(num_rows / _EXAMPLES_PER_TASK)
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector from ascending indices and their values.

    ``VectorAssembler`` would add metadata for every feature to the query plan. A JSON round trip is
    the only way to build the vector type from plain columns.
    """
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return F.from_json(F.to_json(F.struct(vector)), columns(vector=VectorUDT()))[
        "vector"
    ]


def fit_k_means(points: DataFrame, num_clusters: int, iterations: int) -> KMeansModel:
    """Fit k-means with a fixed seed on the ``features`` and ``weight`` columns."""
    # The block solver fails when there are fewer distinct points than clusters.
    estimator = KMeans(
        k=num_clusters, weightCol="weight", maxIter=iterations, solver="row", seed=SEED
    )
    return estimator.fit(points)


def build_session_features(events: DataFrame) -> DataFrame:
    """Compute non-null numeric features per ``session`` in a single aggregation."""
    command = F.when(types.is_command(), F.col("input"))
    command_time = F.when(types.is_command(), F.col("ts"))

    def duration_seconds(timestamp: Column) -> Column:
        return micros_between(F.min(timestamp), F.max(timestamp)) / SECOND

    features = {
        "events": F.count("*"),
        "handshakes": F.count_if(types.has_event_prefix(types.CLIENT_PREFIX)),
        "failures": F.count_if(types.is_event_type(types.LOGIN_FAILED)),
        "successes": F.count_if(types.is_login_success()),
        "usernames": F.approx_count_distinct("username", _APPROX_DISTINCT_RSD),
        "passwords": F.approx_count_distinct("password", _APPROX_DISTINCT_RSD),
        "commands": F.count_if(types.is_command()),
        "failed_commands": F.count_if(types.is_event_type(types.COMMAND_FAILED)),
        "downloads": F.count_if(command.contains("://")),
        "temp_folder_commands": F.count_if(command.contains("/tmp/")),
        "uploads": F.count_if(types.is_event_type(types.FILE_UPLOAD)),
        "relays": F.count_if(types.is_relay()),
        "seconds": duration_seconds(F.col("ts")),
        "seconds_per_event": F.try_divide(
            duration_seconds(F.col("ts")), F.count("ts") - 1
        ),
        "seconds_per_command": F.try_divide(
            duration_seconds(command_time), F.count(command_time) - 1
        ),
    }
    return (
        with_event_time(filter_not_null(events, "session"))
        .groupBy("session")
        .agg(*(value.alias(name) for name, value in features.items()))
        .fillna(0)
    )

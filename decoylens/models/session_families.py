"""Classify sessions by attack tool family, using analyst-provided labels."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoylens.models.training import (
    SEED,
    TEST,
    TRAIN,
    UNLABELLED,
    assign_train_test_split,
    repartition_deterministically,
    build_session_features,
)

_NON_FEATURE_COLUMNS = ("session", "family", "split")


def labelled_sessions(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each session's features, ``family`` label (null if unlabelled) and ``split``."""
    split = F.when(F.isnull("family"), UNLABELLED).otherwise(assign_train_test_split())
    family_labels = labels.select("session", "family")
    return (
        build_session_features(events)
        .join(family_labels, "session", "left")
        .withColumn("split", split)
    )


def train_classifier(sessions: DataFrame) -> PipelineModel | None:
    """Fit a random forest on the training split, or return None if it is empty.

    A random forest tolerates some label noise and needs no scaling of the heavily skewed counts.
    """
    train_df = sessions.filter(F.col("split") == TRAIN)
    num_rows = train_df.count()
    if not num_rows:
        return None
    indexer = StringIndexer(
        inputCol="family", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer = indexer.fit(train_df)
    feature_columns = [
        name for name in sessions.columns if name not in _NON_FEATURE_COLUMNS
    ]
    assembler = VectorAssembler(inputCols=feature_columns, outputCol="features")
    train_df = assembler.transform(
        indexer.transform(repartition_deterministically(train_df, num_rows, "session"))
    )
    forest = RandomForestClassifier(numTrees=20, maxDepth=8, seed=SEED).fit(train_df)
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labels
    )
    return PipelineModel([assembler, forest, label_converter])


def predict_family(sessions: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the ``predicted`` family to session features; it is null without a model."""
    if model is None:
        return sessions.withColumn("predicted", F.lit(None).cast("string"))
    return model.transform(sessions).select(*sessions.columns, "predicted")


def compute_accuracy_per_family(predictions: DataFrame) -> DataFrame:
    """Return the number of test ``sessions`` and the ``accuracy`` for each true family."""
    is_correct = F.col("predicted").eqNullSafe(F.col("family"))
    return (
        predictions.filter(F.col("split") == TEST)
        .groupBy("family")
        .agg(
            F.count("*").alias("sessions"),
            F.avg(is_correct.cast("double")).alias("accuracy"),
        )
    )

"""Validate a published gold layer against its schemas and source data before consumers read it."""

from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decoylens.errors import TableContractError
from decoylens.functions.columns import total
from decoylens.functions.times import utc_hour
from decoylens.operators.events import (
    CREDENTIAL_COLUMNS,
    commands,
    filter_not_null,
    filter_logins,
    with_event_time,
)
from decoylens.operators.rankings import top_n
from decoylens.plans.gold import RANKING_LIMIT
from decoylens.sources.published import (
    GOLD_COMMANDS,
    GOLD_CREDENTIALS,
    GOLD_HOURLY,
    GOLD_IPS,
    CsvTable,
)
from decoylens.workspace import materialize, run_concurrently

COUNT_TABLES = (GOLD_IPS, GOLD_HOURLY, GOLD_CREDENTIALS, GOLD_COMMANDS)


class _Coverage(NamedTuple):
    """The grouping key columns of a table's source events, and its optional top-N limit."""

    keys: DataFrame
    limit: int | None = None


def check_schemas(spark: SparkSession, gold: str) -> None:
    """Raise an error naming the gold table if its column names or types differ from its schema."""

    def check_schema(table: CsvTable) -> None:
        table.check_header(spark, gold)
        table.check_types(spark, gold)

    run_concurrently(spark, (partial(check_schema, table) for table in COUNT_TABLES))


def validate_gold(events: DataFrame, gold: str) -> DataFrame:
    """Reconcile each gold table with its source events, or raise an error naming the table.

    Every source event must have a null key, be counted in the table or fall outside its top N.
    Source counts are recomputed and the files are read back, so the two sides are independent.
    """
    spark = events.sparkSession
    check_schemas(spark, gold)
    sources = {
        GOLD_IPS: _Coverage(events.select("src_ip")),
        GOLD_HOURLY: _Coverage(
            with_event_time(events).select(utc_hour().alias("hour"))
        ),
        GOLD_CREDENTIALS: _Coverage(
            filter_logins(events).select(*CREDENTIAL_COLUMNS), RANKING_LIMIT
        ),
        GOLD_COMMANDS: _Coverage(commands(events).select("input"), RANKING_LIMIT),
    }
    audits = (
        partial(_reconcile_table, table, coverage, gold)
        for table, coverage in sources.items()
    )
    return reduce(DataFrame.unionByName, run_concurrently(spark, audits))


def _reconcile_table(table: CsvTable, coverage: _Coverage, gold: str) -> DataFrame:
    published_counts = table.read(coverage.keys.sparkSession, gold).agg(
        F.struct(
            F.count("*").alias("table_rows"),
            F.count_distinct(*table.keys).alias("keys"),
            total(table.schema.names[-1]).alias("published"),
        )
    )
    combined_counts = _count_source(coverage).withColumn(
        "files", published_counts.scalar()
    )
    reconciliation = materialize(combined_counts.select("*", "files.*"), "audit")
    row = reconciliation.first()
    if row["keys"] != row.table_rows:
        raise TableContractError(f"{table.name} has repeated or missing keys")
    if row.source_events != row.no_key + row.published + row.cut_off:
        raise TableContractError(
            f"{table.name} doesn't balance: {row.source_events} source events, but {row.no_key} "
            f"without a key, {row.published} published and {row.cut_off} cut off"
        )
    name = F.lit(table.name.removeprefix("gold_")).alias("gold")
    return reconciliation.select(
        name, "source_events", "no_key", "table_rows", "published", "cut_off"
    )


def _count_source(coverage: _Coverage) -> DataFrame:
    df, keys = coverage.keys, coverage.keys.columns
    source_counts = df.agg(
        F.count("*").alias("source_events"),
        F.count_if(reduce(or_, map(F.isnull, keys))).alias("no_key"),
    )
    if coverage.limit is None:
        return source_counts.withColumn("cut_off", F.lit(0).cast("long"))
    top_groups = top_n(
        filter_not_null(df, *keys).groupBy(*keys).count(), keys, coverage.limit
    )
    non_null_count = F.col("source_events") - F.col("no_key")
    return source_counts.withColumn(
        "cut_off", non_null_count - top_groups.agg(total("count")).scalar()
    )

"""Daily pipeline from shipped log lines to geolocated gold tables, resumable after a failure."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decoylens.functions.columns import total
from decoylens.operators.events import filter_not_null
from decoylens.plans.enrichment import enrich_gold
from decoylens.plans.gold import refresh_gold
from decoylens.plans.shipping import archive_logs
from decoylens.plans.validation import check_schemas
from decoylens.sources import filesystem, tables
from decoylens.sources.published import GOLD_IPS_GEO, GOLD_STATS

log = logging.getLogger(__name__)

_PROGRESS_MARKER = "_refresh.json"


def daily_refresh(
    spark: SparkSession, lines: str, responses: str, archive: str, gold: str
) -> DataFrame:
    """Archive ``lines``, then rebuild, validate, enrich and summarize the gold layer.

    Completed stages are recorded in a marker file in the gold directory and skipped on a restart
    with the same input files. If the input changed or the previous run completed, all stages run
    again. This is safe because every stage overwrites its output.
    """
    stages = {
        "archive": lambda: archive_logs(spark, lines, archive),
        "gold": lambda: refresh_gold(spark, archive, gold),
        "check": lambda: check_schemas(spark, gold),
        "enrich": lambda: enrich_gold(spark, gold, responses),
    }
    run_key = {"archive": archive, "input": _input_fingerprint(spark, lines, responses)}
    marker_path = filesystem.join(gold, _PROGRESS_MARKER)
    progress = filesystem.read_marker(spark, marker_path)
    should_resume = progress.get("run") == run_key and progress["finished"] != list(
        stages
    )
    finished_stages = progress["finished"] if should_resume else []

    filesystem.write_marker(
        spark, marker_path, {"run": run_key, "finished": finished_stages}
    )
    for name, stage in stages.items():
        if name in finished_stages:
            log.info("Stage %s was finished by an earlier attempt", name)
            continue
        log.info("Running stage %s", name)
        stage()
        finished_stages.append(name)
        filesystem.write_marker(
            spark, marker_path, {"run": run_key, "finished": finished_stages}
        )
    return read_traffic_by_country(spark, gold)


def read_traffic_by_country(spark: SparkSession, gold: str) -> DataFrame:
    """Return published IP and event counts per country, with the remainder under a null country."""
    country_totals = (
        filter_not_null(GOLD_IPS_GEO.read(spark, gold), "country")
        .groupBy("country")
        .agg(F.count("*").alias("ips"), F.sum("count").alias("events"))
    )
    known = country_totals.agg(
        F.struct(total("ips").alias("ips"), total("events").alias("events"))
    )
    unknown = (
        GOLD_STATS.read(spark, gold)
        .withColumn("known", known.scalar())
        .select(
            (F.col("unique_ips") - F.col("known.ips")).alias("ips"),
            (F.col("total_events") - F.col("known.events")).alias("events"),
        )
        .filter(F.col("events") > 0)
    )
    return country_totals.unionByName(unknown, allowMissingColumns=True)


def _input_fingerprint(spark: SparkSession, *locations: str) -> int | None:
    """Hash the paths, sizes and modification times of the input files without opening them."""
    paths = [tables.require_path(spark, "Table", location) for location in locations]
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]

"""Display-ready dashboard views. Reads only the published gold tables, never the raw events."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decoylens.functions.display import format_command, format_count, format_password
from decoylens.operators import geography
from decoylens.operators.rankings import rank_order
from decoylens.sources.published import (
    GOLD_ATTACKERS,
    GOLD_COMMANDS,
    GOLD_CREDENTIALS,
    GOLD_FINDINGS,
    GOLD_HOURLY,
    GOLD_IPS_GEO,
    GOLD_STATS,
)

# Maps each tile caption to the metric column it displays.
TILES = {
    "Total attacks": "total_events",
    "Unique IPs": "unique_ips",
    "Countries": "countries",
    "Login attempts": "login_attempts",
    "Commands run": "commands_run",
}


@dataclass(frozen=True)
class Dashboard:
    """Dashboard views over the tables in a gold directory."""

    spark: SparkSession
    gold: str

    def tiles(self) -> DataFrame:
        """Return the five formatted headline metrics with the capture start date."""
        country_count = self._geo().agg(F.count_distinct("country")).scalar()
        tiles = [F.struct(F.lit(caption), metric) for caption, metric in TILES.items()]
        typed_tiles = [tile.cast("struct<tile: string, n: bigint>") for tile in tiles]
        return (
            GOLD_STATS.read(self.spark, self.gold)
            .withColumn("countries", country_count)
            .select("first_seen", F.inline(F.array(*typed_tiles)))
            .select(
                "tile",
                "n",
                format_count("n").alias("shown"),
                F.substring_index("first_seen", "T", 1).alias("caption_date"),
            )
        )

    def map_points(self) -> DataFrame:
        """Return one map point per geolocated IP, weighted by event count."""
        return geography.map_points(self._geo())

    def timeline(self) -> DataFrame:
        """Return event counts per UTC hour."""
        return GOLD_HOURLY.read(self.spark, self.gold)

    def panels(self) -> DataFrame:
        """Return the four rankings as ``panel, position, label, detail, n``."""
        geo = self._geo()
        credentials = GOLD_CREDENTIALS.read(self.spark, self.gold)
        commands = GOLD_COMMANDS.read(self.spark, self.gold)
        entries = [
            _build_panel_entries(
                "countries", geography.top_countries(geo), F.col("country")
            ),
            _build_panel_entries("networks", geography.top_networks(geo), F.col("isp")),
            _build_panel_entries(
                "credentials",
                credentials,
                F.col("username"),
                format_password("password"),
            ),
            _build_panel_entries("commands", commands, format_command("input")),
        ]
        rank_window = Window.partitionBy("panel").orderBy(*rank_order("n", ["keys"]))
        position = F.row_number().over(rank_window)
        return reduce(DataFrame.unionByName, entries).select(
            "panel", position.alias("position"), "label", "detail", "n"
        )

    def findings(self) -> DataFrame:
        """Return the dropper highlight, the spike caption and the multi-country caption."""
        published = GOLD_FINDINGS.read(self.spark, self.gold)
        return published.withColumn("labels", F.from_json("labels", "array<string>"))

    def attackers(self) -> DataFrame:
        """Return the most active hosts with their activity and hosting details."""
        return GOLD_ATTACKERS.read(self.spark, self.gold)

    def views(self) -> dict[str, DataFrame]:
        """Return all views by name, including findings and attackers if findings are published."""
        views = {
            "tiles": self.tiles(),
            "map": self.map_points(),
            "timeline": self.timeline(),
            "panels": self.panels(),
        }
        if GOLD_FINDINGS.exists(self.spark, self.gold):
            views |= {"findings": self.findings(), "attackers": self.attackers()}
        return views

    def _geo(self) -> DataFrame:
        return GOLD_IPS_GEO.read(self.spark, self.gold)


def _build_panel_entries(
    panel: str, ranking: DataFrame, label: Column, detail: Column | None = None
) -> DataFrame:
    """Convert a ranking (key columns, then a count) to panel rows, keeping keys as tiebreakers."""
    *key_cols, count_col = ranking.columns
    return ranking.select(
        F.lit(panel).alias("panel"),
        F.array(*key_cols).alias("keys"),
        label.alias("label"),
        F.lit(detail).cast("string").alias("detail"),
        F.col(count_col).alias("n"),
    )

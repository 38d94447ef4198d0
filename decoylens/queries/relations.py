"""Graph and similarity queries for identifying related hosts."""

from pyspark.sql import DataFrame, SparkSession

from decoylens.operators import graphs, similar_hosts
from decoylens.queries.common import load_rules
from decoylens.sources.tables import load_events


def operator_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer operators from hosts transitively linked by shared /24 subnets or download servers."""
    return graphs.find_operator_groups(load_events(spark, data_dir))


def dropper_pivot_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts reachable from payload-delivering hosts through rare shared credentials."""
    return graphs.compute_dropper_pivot_hops(
        load_events(spark, data_dir), load_rules(spark, data_dir)
    )


def host_suspicion_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score brute-force hosts by how closely their credentials link them to payload hosts."""
    return graphs.compute_suspicion_scores(
        load_events(spark, data_dir), load_rules(spark, data_dir)
    )


def similar_wordlist_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of hosts that use nearly identical wordlists."""
    return similar_hosts.find_similar_wordlist_hosts(load_events(spark, data_dir))

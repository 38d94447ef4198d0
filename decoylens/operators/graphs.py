"""Graph algorithms over hosts linked by shared subnets, download servers and credentials.

The graphs are bipartite: hosts link to shared attributes, never to each other, so an attribute
shared by a million hosts costs a million rows. Each iteration is materialized to shared storage,
which truncates the query plan and limits recomputation after executor loss to one step.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decoylens.functions.addresses import ipv4_subnet
from decoylens.functions.columns import prevent_inlining
from decoylens.operators.events import CREDENTIAL_COLUMNS, filter_not_null
from decoylens.operators.guessing import get_distinct_ip_credentials
from decoylens.operators.hosts import filter_events_with_ip
from decoylens.operators.scripts import extract_download_servers
from decoylens.operators.sets import compute_set_fingerprints
from decoylens.operators.skew import (
    lookup_join,
    materialize_with_stats,
    repeated_lookups,
)
from decoylens.operators.techniques import Rule, find_dropper_ips
from decoylens.workspace import materialize, release


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, component`` for the nodes in a two-column edge list, ignoring self-loops.

    A component's ID is its smallest node. Alternating large-star and small-star steps
    (Kiveris et al., 2014) contract even a long path into a star in about log(length) iterations.
    """
    endpoints = F.greatest(*edge_list.columns).alias("high"), F.least(
        *edge_list.columns
    ).alias("low")
    edges = edge_list.select(*endpoints).filter(F.col("high") != F.col("low"))
    previous_dfs = ()
    while True:
        edges = materialize(edges.distinct(), "edges")
        release(*previous_dfs)
        nodes = materialize(
            edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
            .groupBy("node")
            .agg(F.min("low").alias("component"), F.count("*").alias("degree")),
            "nodes",
        )
        if nodes.filter(
            (F.col("component") < F.col("node")) & (F.col("degree") > 1)
        ).isEmpty():
            release(edges)
            return nodes.drop("degree")
        previous_dfs = edges, nodes
        large_star = (
            lookup_join(edges, nodes.withColumnRenamed("node", "low"), ["low"])
            .select("high", F.col("component").alias("low"))
            .distinct()
        )
        relinked_node = F.when(
            F.col("low") == F.col("lowest"), F.col("high")
        ).otherwise(F.col("low"))
        edges = _with_group_min(large_star, "high", "low").select(
            relinked_node.alias("high"), F.col("lowest").alias("low")
        )


def find_operator_groups(events: DataFrame) -> DataFrame:
    """Group IPv4 hosts transitively connected by shared /24 subnets and download servers.

    Hosts in the same subnet always share a group, so the graph's nodes are subnets.
    """
    subnet = prevent_inlining(ipv4_subnet("ip")).alias("subnet")
    hosts = filter_not_null(
        filter_events_with_ip(events).select("ip").distinct().select("ip", subnet),
        "subnet",
    )
    hosts = materialize(hosts, "hosts")
    server_subnets = filter_not_null(
        extract_download_servers(filter_events_with_ip(events)).select(
            "server", subnet
        ),
        "subnet",
    )
    edges = _with_group_min(
        materialize(server_subnets.distinct(), "mentions"), "server", "subnet"
    )
    components = connected_components(edges.select("subnet", "lowest"))
    subnets = (
        hosts.groupBy("subnet")
        .agg(F.min("ip").alias("lowest_ip"), F.count("*").alias("hosts"))
        .join(components.withColumnRenamed("node", "subnet"), "subnet", "left")
        .withColumn("component", F.coalesce("component", "subnet"))
    )
    groups = subnets.groupBy("component").agg(
        F.min("lowest_ip").alias("group_id"), F.sum("hosts").alias("group_size")
    )
    subnet_groups = lookup_join(
        subnets, materialize_with_stats(groups, "groups"), ["component"]
    )
    return hosts.join(subnet_groups, "subnet").select("ip", "group_id", "group_size")


def compute_dropper_pivot_hops(
    events: DataFrame, rules: Sequence[Rule], max_ips: int = 10
) -> DataFrame:
    """Count the hops via rare credentials from each reachable host to its ``nearest_dropper``.

    A credential is rare if at most ``max_ips`` IPs tried it. Runs a multi-source breadth-first
    search from all droppers until no new host is reached.
    """
    host_sets = materialize(_find_rare_credential_host_sets(events, max_ips), "circles")
    memberships = host_sets.select(F.explode("members").alias("ip"), "members")
    seeds = find_dropper_ips(events, rules).withColumns(
        {"hops": F.lit(0), "nearest_dropper": F.col("ip")}
    )
    frontiers = [materialize(seeds, "layer")]
    with repeated_lookups(memberships, ["ip"]) as join_host_sets:
        while not frontiers[-1].isEmpty():
            hops = len(frontiers)
            neighbours = join_host_sets(frontiers[-1]).select(
                F.explode("members").alias("ip"),
                F.lit(hops).alias("hops"),
                "nearest_dropper",
            )
            # The graph is undirected, so any visited neighbour is in the last two frontiers.
            distances = (
                reduce(DataFrame.unionByName, frontiers[-2:], neighbours)
                .groupBy("ip")
                .agg(
                    F.min("hops").alias("hops"),
                    F.min("nearest_dropper").alias("nearest_dropper"),
                )
            )
            frontiers.append(
                materialize(distances.filter(F.col("hops") == hops), "layer")
            )
    return reduce(DataFrame.unionByName, frontiers)


def compute_suspicion_scores(
    events: DataFrame,
    rules: Sequence[Rule],
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Run personalised PageRank on the host-credential graph, seeded with dropper IPs.

    Each iteration splits a host's score evenly among its credentials, then each credential's score
    evenly among its hosts.
    """
    edges = _build_weighted_edges(events)
    seeds = find_dropper_ips(events, rules).withColumn("is_seed", F.lit(True))
    hosts = (
        edges.groupBy("ip")
        .agg(F.sum("pairs").alias("all_pairs"))
        .join(seeds, "ip", "left")
    )
    hosts = materialize(hosts, "hosts")
    seed_count = hosts.filter(F.col("is_seed")).count()
    initial_score = F.when(F.col("is_seed"), 1 / max(seed_count, 1)).otherwise(0.0)

    reset_scores = hosts.withColumn("score", (1 - damping) * initial_score)
    score_per_credential = F.avg(F.col("score") / F.col("all_pairs")).alias("per_pair")
    contribution = (damping * F.col("per_pair") * F.col("pairs")).alias("score")
    passthrough_columns = [F.max(name).alias(name) for name in ("all_pairs", "is_seed")]

    scores = hosts.withColumn("score", initial_score)
    with repeated_lookups(edges, ["ip"]) as join_on_ip, repeated_lookups(
        edges, ["users"]
    ) as join_on_host_set:
        for _ in range(iterations if seed_count else 0):
            contributions = join_on_host_set(
                join_on_ip(scores).groupBy("users").agg(score_per_credential)
            ).select("ip", contribution)
            grouped_scores = reset_scores.unionByName(
                contributions, allowMissingColumns=True
            ).groupBy("ip")
            updated_scores = grouped_scores.agg(
                *passthrough_columns, F.sum("score").alias("score")
            )
            scores, previous_scores = materialize(updated_scores, "scores"), scores
            release(previous_scores)
    release(edges)
    return scores.select("ip", "score")


def _build_weighted_edges(events: DataFrame) -> DataFrame:
    """Return ``ip, users, pairs`` edges from hosts to host sets, weighted by credential count.

    ``users`` fingerprints the exact set of hosts that tried a credential. Credentials with the same
    host set propagate the same score, so a million guesses unique to one host collapse to one row.
    """
    ip_credentials = materialize(get_distinct_ip_credentials(events), "tried")
    host_sets = compute_set_fingerprints(
        ip_credentials, CREDENTIAL_COLUMNS, "ip"
    ).withColumnRenamed("set", "users")
    with_host_sets = lookup_join(ip_credentials, host_sets, CREDENTIAL_COLUMNS)
    edges = materialize(
        with_host_sets.groupBy("ip", "users").agg(F.count("*").alias("pairs")), "ties"
    )
    release(ip_credentials)
    return edges


def _with_group_min(df: DataFrame, group_column: str, value_column: str) -> DataFrame:
    group_minimums = df.groupBy(group_column).agg(F.min(value_column).alias("lowest"))
    return lookup_join(
        df, materialize_with_stats(group_minimums, "lowest"), [group_column]
    )


def _find_rare_credential_host_sets(events: DataFrame, max_ips: int) -> DataFrame:
    """Return the distinct sets of hosts that share a rare credential.

    Collects at most ``max_ips + 1`` hosts per credential, which is enough to identify it as common.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*CREDENTIAL_COLUMNS).orderBy("ip")
    )
    return (
        get_distinct_ip_credentials(events)
        .withColumn("nth", row_number)
        .filter(F.col("nth") <= max_ips + 1)
        .groupBy(*CREDENTIAL_COLUMNS)
        .agg(F.sort_array(F.collect_list("ip")).alias("members"))
        .filter(F.size("members").between(2, max_ips))
        .select("members")
        .distinct()
    )

"""Cluster hosts by behaviour, such as scanning, brute-forcing and proxy testing."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decoylens.functions.event_types import is_command, is_login, is_relay
from decoylens.models.training import fit_k_means, repartition_deterministically
from decoylens.operators.hosts import filter_events_with_ip

PROFILE_COLUMNS = ("sessions", "usernames", "logins", "commands", "relays")


def build_host_profiles(events: DataFrame) -> DataFrame:
    """Aggregate events into the five ``PROFILE_COLUMNS`` counts per ``ip``."""
    return (
        filter_events_with_ip(events)
        .groupBy("ip")
        .agg(
            F.count_distinct("session").alias("sessions"),
            F.count_distinct("username").alias("usernames"),
            F.count_if(is_login()).alias("logins"),
            F.count_if(is_command()).alias("commands"),
            F.count_if(is_relay()).alias("relays"),
        )
    )


def fit_centroids(profiles: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Fit k-means to host profiles and return the centroids as ``cluster, centre``.

    Most profiles are shared by many hosts, so they are deduplicated and weighted by host count.
    Returns fewer than ``num_clusters`` centroids if there are too few distinct profiles.
    """
    points = profiles.groupBy(*PROFILE_COLUMNS).agg(F.count("*").alias("weight"))
    centroids = []
    if num_points := points.count():
        points = points.withColumn("features", array_to_vector(_feature_vector()))
        model = fit_k_means(
            repartition_deterministically(points, num_points, *PROFILE_COLUMNS),
            num_clusters,
            iterations=100,
        )
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    centroid_array = F.lit(centroids).cast("array<array<double>>")
    return profiles.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(centroid_array).alias("cluster", "centre")
    )


def assign_clusters(profiles: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the ``cluster`` of the nearest centroid, including for hosts not seen in training."""

    def distance_and_cluster(centroid: Column) -> Column:
        squared_diffs = F.zip_with(
            _feature_vector(), centroid["centre"], lambda x, y: F.pow(x - y, 2)
        )
        squared_distance = F.aggregate(
            squared_diffs, F.lit(0.0), lambda acc, x: acc + x
        )
        return F.struct(
            squared_distance.alias("distance"), centroid["cluster"].alias("cluster")
        )

    centroid_array = centroids.agg(
        F.collect_list(F.struct("cluster", "centre"))
    ).scalar()
    nearest = F.array_min(F.transform("_centres", distance_and_cluster))["cluster"]
    return (
        profiles.withColumn("_centres", centroid_array)
        .withColumn("cluster", nearest)
        .drop("_centres")
    )


def _feature_vector() -> Column:
    return F.array(*map(F.log1p, PROFILE_COLUMNS))

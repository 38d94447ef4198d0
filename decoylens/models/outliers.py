"""Detect sessions that deviate from typical bot traffic, such as human intruders and new tools.

The model is a frequency table of IPs per trait, such as a client version, event rate or normalized
command. Counting IPs rather than sessions prevents one high-volume host from skewing the baseline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decoylens.functions.text import normalize_command
from decoylens.models.training import build_session_features
from decoylens.operators.events import commands, filter_not_null
from decoylens.operators.skew import lookup_join
from decoylens.workspace import materialize

_ACTIVITY_COLUMNS = (
    "handshakes",
    "failures",
    "successes",
    "commands",
    "uploads",
    "relays",
)

# Floor the standard deviation to avoid amplifying tiny differences between equally common traits.
_MIN_SPREAD = 0.5


def extract_session_traits(events: DataFrame) -> DataFrame:
    """Return each session's distinct categorical traits as ``session, src_ip, kind, trait``."""
    events = filter_not_null(events, "session")
    activity = F.concat_ws(
        ", ", *(_log2_bucket_label(name) for name in _ACTIVITY_COLUMNS)
    )
    bucketed_features = build_session_features(events).select(
        "session",
        activity.alias("activity"),
        _log2_bucket_label("seconds_per_event").alias("pace"),
        _log2_bucket_label("seconds_per_command").alias("typing"),
    )
    client_traits = filter_not_null(events, "version").select(
        "session", F.lit("client"), "version"
    )
    command_traits = commands(events, "input").select(
        "session", F.lit("command"), normalize_command()
    )
    session_ips = events.groupBy("session").agg(F.min("src_ip").alias("src_ip"))
    return (
        bucketed_features.unpivot("session", None, "kind", "trait")
        .union(client_traits.union(command_traits).distinct())
        .transform(
            lookup_join, materialize(session_ips, "session-addresses"), ["session"]
        )
    )


def fit_surprise_scores(traits: DataFrame) -> DataFrame:
    """Score each trait's rarity relative to its kind, returning ``kind, trait, surprise``.

    Rarity is the negative log of a trait's distinct IP count. It is converted to a z-score per kind
    and clipped at zero, since rare clients are routine but a rare event rate is not.
    """
    rarities = (
        traits.select("kind", "trait", "src_ip")
        .distinct()
        .groupBy("kind", "trait")
        .count()
        .withColumn("rarity", -F.log2("count"))
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("count")) / F.sum("count")

    rarity = F.col("rarity")
    variance = F.greatest(
        weighted_mean(rarity**2) - weighted_mean(rarity) ** 2, F.lit(_MIN_SPREAD**2)
    )
    kind_stats = rarities.groupBy("kind").agg(
        weighted_mean(rarity).alias("usual"), F.sqrt(variance).alias("spread")
    )
    surprise = F.greatest((rarity - F.col("usual")) / F.col("spread"), F.lit(0.0))
    # Safe to broadcast: one row for each of the five kinds.
    with_stats = rarities.join(F.broadcast(kind_stats), "kind")
    return with_stats.select("kind", "trait", surprise.alias("surprise"))


def score_sessions(traits: DataFrame, model: DataFrame) -> DataFrame:
    """Return each session's anomaly ``score``, with its top trait as ``reason`` and ``evidence``.

    ``model`` is a materialized table of surprise scores. The score sums the maximum of each kind,
    so a long script of common commands scores low. Unseen traits score higher than all known ones.
    """
    unseen_score = model.agg(F.coalesce(F.max("surprise") + 1, F.lit(0.0))).scalar()
    return (
        lookup_join(traits, model, ["kind", "trait"], "left")
        .withColumn("surprise", F.coalesce("surprise", unseen_score))
        .groupBy("session", "src_ip", "kind")
        .agg(F.max(F.struct("surprise", "kind", "trait")).alias("top"))
        .groupBy("session", "src_ip")
        .agg(
            F.round(F.sum("top.surprise"), 3).alias("score"), F.max("top").alias("top")
        )
        .withColumns({"reason": F.col("top.kind"), "evidence": F.col("top.trait")})
        .drop("top")
    )


def _log2_bucket_label(name: str) -> Column:
    """Bucket a feature by powers of two and return a label such as ``commands < 8``."""
    upper_bound = F.pow(
        2, F.floor(F.log2(F.greatest(F.col(name), F.lit(0.5)))) + 1
    ).cast("long")
    return F.concat(F.lit(f"{name} < "), upper_bound)

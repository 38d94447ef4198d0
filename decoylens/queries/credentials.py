"""Queries on password guessing and firewall blocklists."""

from pyspark.sql import DataFrame, SparkSession

from decoylens.operators import guessing, sketches
from decoylens.plans import exports
from decoylens.sources.tables import load, load_events
from decoylens.workspace import scratch_path


def export_credentials_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all observed username/password pairs to CSV and read them back."""
    return exports.export_credentials(
        load_events(spark, data_dir), scratch_path(spark, "exports")
    )


def blocklist_cidrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal set of CIDR blocks covering exactly the IPs that attempted a login."""
    return exports.export_blocklist(
        load_events(spark, data_dir), scratch_path(spark, "exports")
    )


def blocklist_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily login attempts a blocklist with a 1, 7 or 30-day lookback would stop."""
    return guessing.backtest_blocklist(load_events(spark, data_dir))


def approx_top_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credential pairs that account for at least 0.2% of logins, using bounded memory."""
    return sketches.find_frequent_credentials(load_events(spark, data_dir))


def credential_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count login attempts and passwords per username to identify dictionary attacks."""
    return guessing.compute_credential_breadth(load_events(spark, data_dir))


def password_spraying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that tried the same password against five or more usernames."""
    return guessing.detect_password_spraying(load_events(spark, data_dir))


def wordlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of login attempts covered by each known wordlist."""
    wordlists = load(spark, data_dir, "wordlists")
    return guessing.compute_wordlist_coverage(load_events(spark, data_dir), wordlists)


def subnet_rate_evasion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subnets that evade a rate limit of 20 logins per hour by spreading them across IPs."""
    return guessing.detect_subnet_rate_evasion(load_events(spark, data_dir))


def peak_login_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's peak login rate over a 60-second window, for tuning rate limits."""
    return guessing.compute_peak_login_rate(load_events(spark, data_dir))


def failures_before_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each host's failed attempts before its first successful login."""
    return guessing.count_failures_before_success(load_events(spark, data_dir))


def credential_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first host to try each widely used credential and how many followed within a day."""
    return guessing.compute_credential_spread(load_events(spark, data_dir))

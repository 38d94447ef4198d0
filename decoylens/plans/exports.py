"""Export observed credentials and a firewall blocklist for use in other tools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decoylens.operators.address_blocks import collapse_to_cidrs
from decoylens.operators.events import filter_logins
from decoylens.operators.guessing import count_credential_attempts
from decoylens.operators.rankings import events_per_ip
from decoylens.sources import filesystem
from decoylens.sources.published import CREDENTIAL_EXPORT
from decoylens.workspace import materialize

BLOCKLIST = "blocklist.txt"


def export_credentials(events: DataFrame, folder: str) -> DataFrame:
    """Replace ``credentials.csv`` with every observed pair, and return it as read back."""
    CREDENTIAL_EXPORT.write(count_credential_attempts(events), folder)
    return CREDENTIAL_EXPORT.read(events.sparkSession, folder)


def export_blocklist(events: DataFrame, folder: str) -> DataFrame:
    """Replace ``blocklist.txt`` with one CIDR block per line, and return ``cidr, ips, logins``.

    The blocks cover every IPv4 address that tried to log in and no other, in address order.
    """
    cidr_blocks = materialize(
        collapse_to_cidrs(events_per_ip(filter_logins(events))), "blocks"
    )
    lines = cidr_blocks.orderBy("first").select("cidr")
    lines.write.mode("overwrite").text(filesystem.join(folder, BLOCKLIST))
    return cidr_blocks.select("cidr", "ips", F.col("count").alias("logins"))

"""IPv4 arithmetic. IPv6 and malformed addresses return null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from decoylens.functions.columns import ColumnOrName, as_column

ADDRESS_BITS = 32
MAX_ADDRESS = 2**ADDRESS_BITS - 1

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_OCTET_SHIFTS = (24, 16, 8, 0)


def is_ipv4(address: ColumnOrName) -> Column:
    """Check for four dot-separated octets (0 to 255) with no leading zeros or padding."""
    return as_column(address).rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z")


def ipv4_to_long(address: ColumnOrName) -> Column:
    """Convert a dotted-quad address to an unsigned 32-bit integer."""
    octets = F.split(address, r"\.")
    ip_long = sum(
        F.shiftleft(F.get(octets, index).try_cast("long"), shift)
        for index, shift in enumerate(_OCTET_SHIFTS)
    )
    return F.when(is_ipv4(address), ip_long)


def long_to_ipv4(ip_long: ColumnOrName) -> Column:
    """Convert an unsigned 32-bit integer to a dotted-quad address."""
    return F.concat_ws(
        ".", *(F.shiftright(ip_long, shift) % 256 for shift in _OCTET_SHIFTS)
    )


def ipv4_subnet(address: ColumnOrName) -> Column:
    """Return the /24 prefix of a dotted-quad address, e.g. ``192.0.2``."""
    return F.when(is_ipv4(address), F.substring_index(address, ".", 3))


def block_size(host_bits: ColumnOrName) -> Column:
    """Return the number of addresses in a CIDR block with the given number of host bits."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), as_column(host_bits))


def block_start(ip_long: ColumnOrName, host_bits: ColumnOrName) -> Column:
    """Return the network address of an IP's CIDR block by clearing its host bits."""
    return as_column(ip_long).bitwiseAND(-block_size(host_bits))

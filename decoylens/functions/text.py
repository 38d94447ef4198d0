"""Expressions for attacker-supplied text, which is only matched, never executed or fetched."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from decoylens.functions.columns import ColumnOrName

_ESCAPES = re.compile(r"\\Q.*?(?:\\E|\Z)|\\.", re.DOTALL)
_ASCII_BOUNDARIES = {
    r"\b": r"(?:(?<!\w)(?=\w)|(?<=\w)(?!\w))",
    r"\B": r"(?:(?<=\w)(?=\w)|(?<!\w)(?!\w))",
}


def contains_pattern(text: Column, pattern: str) -> Column:
    r"""Check whether the text contains a regex match, consistently across JVM versions.

    Before Java 19, ``\b`` treats accented letters as word characters although ``\w`` does not. It
    is rewritten as lookarounds for non-ASCII text, while ASCII text uses the much faster native
    form. The ``d`` flag makes ``.`` stop at line feeds only.
    """
    native_regex = f"(?d){pattern}"
    portable_regex = _ESCAPES.sub(
        lambda match: _ASCII_BOUNDARIES.get(match[0], match[0]), native_regex
    )
    if portable_regex == native_regex:
        return text.rlike(native_regex)
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, text.rlike(native_regex)).otherwise(
        text.rlike(portable_regex)
    )


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only, regardless of locale."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(text: ColumnOrName) -> Column:
    """Return a 32-byte SHA-256 digest as a collision-resistant shuffle key for long text."""
    return F.unhex(F.sha2(text, 256))


def credential_text() -> Column:
    """Serialize the username and password unambiguously as a JSON array."""
    return F.to_json(F.array("username", "password"))


def normalize_command(command: ColumnOrName = "input") -> Column:
    """Replace each run of digits in a command with ``0`` to mask random names and ids."""
    return F.regexp_replace(command, "[0-9]+", "0")


def extract_download_hosts(command: ColumnOrName = "input") -> Column:
    """Extract the distinct lowercased hosts from the HTTP and HTTPS URLs in a command."""
    hosts = F.regexp_extract_all(
        command, F.lit(r"://(?<=https?://)([A-Za-z0-9.-]+)"), 1
    )
    return F.array_distinct(F.transform(hosts, ascii_lower))


def trigrams(text: ColumnOrName) -> Column:
    """Extract the distinct code point trigrams in a single pass over the text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?s)(?=(.{3}))."), 1))

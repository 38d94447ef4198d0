"""Dashboard formatters. Apply these after ranking so that distinct values are never merged."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from decoylens.functions.columns import ColumnOrName, as_column

EMPTY_PASSWORD_LABEL = "(empty)"
COMMAND_LABEL_LENGTH = 90


def format_password(password: ColumnOrName) -> Column:
    """Replace a null or empty password with a placeholder."""
    password = as_column(password)
    return F.when(password != "", password).otherwise(EMPTY_PASSWORD_LABEL)


def format_command(
    command: ColumnOrName, max_length: int = COMMAND_LABEL_LENGTH
) -> Column:
    """Truncate a command and replace newlines with spaces."""
    return F.translate(F.substring(command, 1, max_length), "\n", " ")


def format_count(count: ColumnOrName) -> Column:
    """Format a count with commas as thousands separators."""
    return F.format_number(count, 0)

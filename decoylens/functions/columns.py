"""Helpers shared by the other column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive projection so that downstream filters reuse it instead of recomputing it.

    Predicate pushdown inlines a projected expression into each filter pushed below the projection.
    A generator blocks that pushdown, and exploding a one-element array leaves the rows unchanged.
    """
    return F.explode(F.array(expr))


def total(value: ColumnOrName) -> Column:
    """Sum a group's values, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def any_true(condition: Column) -> Column:
    """Return whether any row in the group satisfies the condition; never null."""
    return F.coalesce(F.max(condition), F.lit(False))


def most_frequent(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the group's non-null value with the highest count, breaking ties by lowest value."""
    value = as_column(value)
    return F.min_by(
        value, F.when(value.isNotNull(), F.struct(-as_column(count), value))
    )

"""Jaccard similarity computed from set sizes and intersection size."""

from pyspark.sql import Column

from decoylens.functions.columns import ColumnOrName, as_column


def jaccard(
    overlap: ColumnOrName, left_size: ColumnOrName, right_size: ColumnOrName
) -> Column:
    """Return the intersection size (``overlap``) divided by the union size.

    Similarity increases with ``overlap``, so an upper bound on the overlap also bounds the result.
    """
    overlap = as_column(overlap)
    return overlap / (as_column(left_size) + as_column(right_size) - overlap)

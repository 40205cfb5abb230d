"""Double-precision arithmetic on vectors stored as array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelyard.functions.columns import ColumnOrName

# Scores that are equal to this many decimal places are treated as ties.
SCORE_DECIMALS = 6


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the dot product; null if the lengths differ or an element is null."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def l2_norm(vector: ColumnOrName) -> Column:
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def cosine_similarity(
    left: ColumnOrName, right: ColumnOrName, left_norm: Column | None = None
) -> Column:
    """Compute cosine similarity, or 0 if undefined. Pass a precomputed ``left_norm`` to reuse it across comparisons."""
    norm = l2_norm(left) if left_norm is None else left_norm
    return F.nanvl(
        F.coalesce(F.try_divide(dot(left, right), norm * l2_norm(right)), F.lit(0.0)),
        F.lit(0.0),
    )


def is_valid_vector(vector: ColumnOrName, dimensions: int) -> Column:
    """Check whether a vector has exactly ``dimensions`` finite, non-null elements that are not all zero."""
    max_abs = F.greatest(F.abs(F.array_min(vector)), F.abs(F.array_max(vector)))
    is_complete = (F.array_size(vector) == dimensions) & F.forall(
        vector, lambda x: x.isNotNull()
    )
    return is_complete & (max_abs > 0) & (max_abs < float("inf"))

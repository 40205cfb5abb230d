"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.columns import ColumnOrName, column


def sanitize_text(text: ColumnOrName) -> Column:
    """Coerce text to valid UTF-8 and replace null with an empty string."""
    return F.make_valid_utf8(F.coalesce(column(text), F.lit("")))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it in a loop over an array."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def sample_texts(df: DataFrame, text: ColumnOrName, max_texts: int) -> DataFrame:
    """Sample up to ``max_texts`` distinct texts into a ``text`` column by content hash, regardless of partitioning."""
    texts_df = df.select(sanitize_text(text).alias("text"))
    hash_bucket = F.pmod(F.xxhash64("text"), F.lit(max(df.count(), 1)))
    return (
        texts_df.filter(hash_bucket < max_texts)
        .distinct()
        .orderBy(hash_bucket, "text")
        .limit(max_texts)
    )

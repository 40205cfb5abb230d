"""Cast string staging columns to their target types and record cast failures."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.casts import is_blank, strict_cast
from parcelyard.functions.columns import any_of


def require_columns(
    available: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise ``ValueError`` listing any required columns that are missing from ``source_name``."""
    available = set(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"{source_name} lacks the columns {', '.join(missing)}")


def cast_columns(staged: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the given string columns in place. A value that fails to cast becomes null and its row is kept.

    Adds a ``failures`` array with the ``column_name`` and raw ``value`` of each failed cast. It is null for rows with
    no failures, so the storage overhead is negligible.
    """
    converted = staged.withColumn("failures", F.struct(*types))
    converted = converted.withColumns(
        {name: strict_cast(name, data_type) for name, data_type in types.items()}
    )
    raw_values = {name: F.col("failures")[name] for name in types}
    cast_failed = {
        name: F.col(name).isNull() & ~is_blank(raw_value)
        for name, raw_value in raw_values.items()
    }
    failure_entries = [
        F.when(
            cast_failed[name],
            F.array(
                F.struct(F.lit(name).alias("column_name"), raw_value.alias("value"))
            ),
        )
        for name, raw_value in raw_values.items()
    ]
    failures = F.concat(*(entry.otherwise(F.array()) for entry in failure_entries))
    return converted.withColumn(
        "failures", F.when(any_of(cast_failed.values()), failures)
    )

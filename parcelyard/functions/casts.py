"""Strict casts from staged strings to typed values. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelyard.functions.columns import ColumnOrName, column
from parcelyard.functions.times import parse_staged_time

_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def strict_cast(text: ColumnOrName, data_type: str) -> Column:
    """Cast a string to ``data_type``, rejecting values such as ``NaN`` or ``5d`` that a plain cast accepts."""
    text = column(text)
    if data_type in ("int", "bigint"):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if data_type == "double":
        number = text.try_cast("double")
        return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)
    if data_type == "timestamp_ntz":
        return parse_staged_time(text)
    return text.try_cast(data_type)


def is_finite(number: ColumnOrName) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return column(text).isNull() | (F.trim(text) == "")


def fails_cast(text: ColumnOrName, data_type: str) -> Column:
    """Check whether a non-blank string becomes null when strictly cast to ``data_type``."""
    return ~is_blank(text) & strict_cast(text, data_type).isNull()

"""Columns shared by the booking and delivery reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from parcelyard.functions.text import file_date
from parcelyard.functions.times import parse_report_time, format_short_timestamp
from parcelyard.operators.records import get_accepted_records, named_values

# Normalized column names of a parcel report.
PARCEL_REPORT_COLUMNS = (
    *(
        "sttno",
        "sttdate",
        "bookingid",
        "product",
        "commodity",
        "laststatus",
        "isspod",
        "origin",
        "destination",
    ),
    *("fwdareaorigin", "fwdareadest", "pcs", "totalamount", "tax0", "address"),
)

# Booking and delivery timestamps.
TIME_COLUMNS = ("sttdate", "isspod")


def to_dated_rows(parsed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the file date as ``created_at``, then ``columns``, from the accepted records.

    Timestamps use the short format. A source column named ``created_at`` is renamed to ``created_at_1``, which cannot
    collide because normalized names never contain a 1.
    """
    exprs = named_values(columns)
    exprs.update(
        {
            name: format_short_timestamp(parse_report_time(exprs[name]))
            for name in TIME_COLUMNS
        }
    )
    aliased_cols = (
        expr.alias("created_at_1" if name == "created_at" else name)
        for name, expr in exprs.items()
    )
    return get_accepted_records(parsed_df).select(
        file_date("file_path").alias("created_at"), *aliased_cols
    )

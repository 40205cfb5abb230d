"""Cleaning of report text, column names and file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelyard.functions.columns import ColumnOrName, column


def empty_to_null(text: ColumnOrName) -> Column:
    return F.nullif(column(text), F.lit(""))


def staged_text(text: Column) -> Column:
    """Clean a bulk-loaded field: blank values become null and invalid UTF-8 bytes become ``?``."""
    return F.when(text.rlike(r"\S"), F.replace(text, F.lit("\ufffd"), F.lit("?")))


def scrub_control_characters(text: ColumnOrName) -> Column:
    """Remove tabs, line feeds and carriage returns, including their backslash-escaped forms."""
    return F.regexp_replace(text, r"\\[tnr]|[\t\n\r]", "")


def strip_backslashes(text: ColumnOrName) -> Column:
    return F.replace(text, F.lit("\\"))


def digits_only(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def clean_header(name: ColumnOrName) -> Column:
    """Normalize a report header to its warehouse column name: ``STT No.`` to ``sttno``, ``Address 1`` to ``address``."""
    return F.translate(F.lower(name), " .%-1", "")


def file_name(path: ColumnOrName) -> Column:
    return F.substring_index(path, "/", -1)


def file_date(path: ColumnOrName) -> Column:
    """Parse the ``yyyyMMdd`` date before the first underscore in a file name; null if there is none."""
    prefix = F.substring_index(file_name(path), "_", 1)
    return F.when(
        prefix.rlike(r"^\d{8}\z"),
        F.regexp_replace(prefix, r"(\d{4})(\d\d)", "$1-$2-").try_cast("date"),
    )


def folder_date(path: ColumnOrName) -> Column:
    """Parse a file's parent directory name as a ``yyyy-MM-dd`` date; null if it is not one."""
    return F.regexp_extract(path, r"(?:^|/)(\d{4}-\d\d-\d\d)/[^/]*\z", 1).try_cast(
        "date"
    )

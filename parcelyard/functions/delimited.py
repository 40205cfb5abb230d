"""Conversion between CSV records and arrays of fields.

Spark's ``from_csv`` needs the field count up front and cannot distinguish missing fields from empty ones. Landed
reports have different columns from file to file and are validated by field count, so they are parsed into arrays.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelyard.functions.columns import ColumnOrName, column

_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'


@dataclass(frozen=True)
class CsvDialect:
    """CSV dialect with optional double quotes, escaped by doubling. A quote inside an unquoted field is literal."""

    separator: str
    skip_leading_spaces: bool = False

    def split(self, record: ColumnOrName) -> Column:
        """Split a record into fields, preserving empty fields as empty strings."""
        record = column(record)
        field_re = (
            f'(?:{self._opening_quote}{_QUOTED_TEXT_PATTERN}")?+[^{self._separator}]*+'
        )
        terminated = F.concat(record, F.lit(self.separator))
        raw_fields = F.regexp_extract_all(
            terminated, F.lit(f"({field_re}){self._separator}"), 1
        )
        unquoted = F.transform(raw_fields, lambda raw_field: self._unquote(raw_field))
        return F.when(record.contains('"'), unquoted).otherwise(
            self._split_plain(record)
        )

    def join(self, fields: Column) -> Column:
        """Serialize ``fields`` as a record; the inverse of ``split``. Nulls are written as empty fields."""
        return F.array_join(
            F.transform(fields, lambda field: self.quote(field)), self.separator, ""
        )

    def quote(self, field: Column) -> Column:
        """Quote and escape a field only when required."""
        quoted = F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(field.rlike(f'^ |["\\n\\r{self._separator}]'), quoted).otherwise(
            field
        )

    def is_well_formed(self, record: Column) -> Column:
        """Check whether a string is one RFC 4180 record, with quotes and line breaks only in quoted fields."""
        field_re = rf'(?:{self._opening_quote}{_QUOTED_TEXT_PATTERN}"|[^"\n\r{self._separator}]*+)'
        return record.rlike(rf"^{field_re}(?:{self._separator}{field_re})*+\z")

    def well_formed(self, record: ColumnOrName) -> Column:
        """Re-quote the fields of a known single record if a parser could misread the record boundary."""
        record = column(record)
        is_malformed = record.rlike(r'["\n\r]') & ~self.is_well_formed(record)
        return F.when(is_malformed, self.join(self.split(record))).otherwise(record)

    def has_unclosed_quote(self, record: ColumnOrName) -> Column:
        field_re = rf'(?:{self._opening_quote}{_QUOTED_TEXT_PATTERN}"|(?!{self._opening_quote}))[^{self._separator}]*+'
        return column(record).contains('"') & ~column(record).rlike(
            rf"^{field_re}(?:{self._separator}{field_re})*+\z"
        )

    @property
    def _separator(self) -> str:
        return re.escape(self.separator)

    @property
    def _opening_quote(self) -> str:
        return ' *+"' if self.skip_leading_spaces else '"'

    def _split_plain(self, record: Column) -> Column:
        if self.skip_leading_spaces:
            return F.split(F.ltrim(record), f"{self._separator} *")
        return F.split(record, self._separator)

    def _unquote(self, raw_field: Column) -> Column:
        field = F.ltrim(raw_field) if self.skip_leading_spaces else raw_field
        unescaped = F.replace(
            F.regexp_replace(field, f'^"({_QUOTED_TEXT_PATTERN})"', "$1"),
            F.lit('""'),
            F.lit('"'),
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)


# Spaces are significant in machine-generated files; manually exported reports often add one after the separator.
COMMA = CsvDialect(",")
SEMICOLON = CsvDialect(";")
COMMA_REPORT = CsvDialect(",", skip_leading_spaces=True)
SEMICOLON_REPORT = CsvDialect(";", skip_leading_spaces=True)

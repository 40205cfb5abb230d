"""Parse and validate CSV records stored as rows of ``file_path``, ``line_no`` (1 for the header) and ``line``.

Each file has its own header, so fields are mapped to columns by joining each record to its file's layout.
No operation here requires a single task to process a whole file.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.columns import pushdown_barrier
from parcelyard.functions.delimited import CsvDialect
from parcelyard.functions.text import clean_header, empty_to_null
from parcelyard.scratch import materialize

# The file metadata join is salted by blocks of this many lines, which spreads a large file over many tasks.
BLOCK_LINES = 10_000

# Maximum number of unexpected columns retained in a load. A file that needs more is rejected.
MAX_COLUMNS = 2000


def header_lines(records: DataFrame) -> DataFrame:
    return records.filter(F.col("line_no") == 1)


def body_lines(records: DataFrame) -> DataFrame:
    return records.filter(F.col("line_no") > 1)


def summarize_files(records: DataFrame) -> DataFrame:
    """Return one row per file with its ``last_line_no`` and its ``header``, which is null if line 1 is missing."""
    stats = records.groupBy("file_path").agg(F.max("line_no").alias("last_line_no"))
    return stats.join(
        header_lines(records).select("file_path", F.col("line").alias("header")),
        "file_path",
        "left",
    )


def with_file_metadata(records: DataFrame, metadata: DataFrame) -> DataFrame:
    """Join each record to the ``metadata`` row for its ``file_path``.

    The metadata is materialized first, so Spark knows its size and can avoid shuffling the records when it is small.
    """
    join_keys = ["file_path", "_block"]
    salted = records.withColumn("_block", F.floor(F.col("line_no") / BLOCK_LINES))
    block_metadata = materialize(
        salted.select(*join_keys).distinct().join(metadata, "file_path"), "file-facts"
    )
    return salted.join(block_metadata, join_keys, "left").drop("_block")


def get_accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the parsed records that have no rejection ``reason``."""
    return parsed.filter(F.col("reason").isNull())


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the rejected records with their raw line and rejection reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "file_path", "line_no", "reason", "line"
    )


def parse_by_position(
    records: DataFrame, dialect: CsvDialect, num_columns: int
) -> DataFrame:
    """Split non-header records into ``values``, setting ``reason`` unless they parse into ``num_columns`` fields."""
    num_fields = F.array_size("values")
    reason = F.when(dialect.has_unclosed_quote("line"), "unclosed_quote")
    reason = reason.when(num_fields < num_columns, "too_few_fields").when(
        num_fields > num_columns, "too_many_fields"
    )
    return (
        body_lines(records)
        .withColumn("values", pushdown_barrier(dialect.split("line")))
        .withColumn("reason", reason)
    )


@dataclass(frozen=True)
class ReportFormat:
    """CSV format and validation options for a report type."""

    dialect: CsvDialect
    column_name: Callable[[Column], Column] = clean_header
    has_footer: bool = False
    pad_short_records: bool = True
    refuse_colliding_names: bool = False

    def header_fields(self, records: DataFrame) -> DataFrame:
        """Explode headers into one row per field, with ``column_no`` (1-based), ``raw_name`` and ``clean_name``."""
        fields = header_lines(records).select(
            "*", F.posexplode(self.dialect.split("line")).alias("_index", "raw_name")
        )
        named = fields.withColumns(
            {
                "column_no": F.col("_index") + 1,
                "clean_name": self.column_name(fields.raw_name),
            }
        )
        return named.drop("_index", "line")

    def all_columns(self, records: DataFrame, expected: Sequence[str]) -> list[str]:
        """Return ``expected`` followed by up to ``MAX_COLUMNS`` extra columns from the headers, sorted by name.

        Files with fewer columns take priority, and a header with more than ``MAX_COLUMNS`` fields is ignored.
        """
        sized = records.withColumn("width", F.array_size(self.dialect.split("line")))
        fields = self.header_fields(sized).filter(
            (F.col("width") <= MAX_COLUMNS) & ~F.col("clean_name").isin(*expected)
        )
        extra_columns = (
            fields.groupBy("clean_name")
            .agg(F.min("width").alias("width"))
            .orderBy("width", "clean_name")
        )
        return [
            *expected,
            *sorted(
                row.clean_name for row in extra_columns.limit(MAX_COLUMNS).collect()
            ),
        ]

    def parse(
        self, records: DataFrame, columns: Sequence[str], are_all_columns: bool = False
    ) -> DataFrame:
        """Parse records into a ``values`` array and a nullable rejection ``reason``, skipping the header and footer.

        ``values`` follows the order of ``columns`` regardless of the order in the file; empty or missing fields are
        null. With ``are_all_columns``, a file with extra columns is rejected instead of projected to ``columns``.
        """
        names = F.col("_names")
        layouts = (
            summarize_files(records)
            .withColumn(
                "_names",
                F.transform(
                    self.dialect.split("header"), lambda raw: self.column_name(raw)
                ),
            )
            .select(
                "file_path",
                "last_line_no",
                F.array_size(names).alias("_width"),
                (F.array_size(F.array_distinct(names)) < F.array_size(names)).alias(
                    "_collides"
                ),
                (F.array_size(F.array_except(names, F.lit(list(columns)))) > 0).alias(
                    "_has_more"
                ),
                F.transform(
                    F.lit(list(columns)), lambda name: F.array_position(names, name) - 1
                ).alias("_positions"),
            )
        )
        body = with_file_metadata(body_lines(records), layouts)
        if self.has_footer:
            body = body.filter(F.col("line_no") < F.col("last_line_no"))
        values = F.transform(
            "_positions",
            lambda position: empty_to_null(F.get("_fields", position.cast("int"))),
        )
        return body.withColumn(
            "_fields", pushdown_barrier(self.dialect.split("line"))
        ).select(
            "file_path",
            "line_no",
            "line",
            self._reason(are_all_columns).alias("reason"),
            values.alias("values"),
        )

    def _reason(self, are_all_columns: bool) -> Column:
        num_fields = F.array_size("_fields")
        num_columns = F.col("_width")
        reason = F.when(num_columns.isNull(), "no_header")
        if self.refuse_colliding_names:
            reason = reason.when(F.col("_collides"), "colliding_column_names")
        if are_all_columns:
            reason = reason.when(F.col("_has_more"), "too_many_columns")
        reason = reason.when(self.dialect.has_unclosed_quote("line"), "unclosed_quote")
        if not self.pad_short_records:
            reason = reason.when(num_fields < num_columns, "too_few_fields")
        return reason.when(num_fields > num_columns, "too_many_fields")


def map_values(
    parsed: DataFrame,
    func: Callable[[Column], Column],
    only: Sequence[int] | None = None,
) -> DataFrame:
    """Apply ``func`` to all parsed values, or to those at the indexes in ``only``. Empty results become null."""

    def convert(value: Column, index: Column) -> Column:
        return (
            func(value)
            if only is None
            else F.when(index.isin(*only), func(value)).otherwise(value)
        )

    return parsed.withColumn(
        "values",
        F.transform(F.transform("values", convert), lambda value: empty_to_null(value)),
    )


def named_values(columns: Sequence[str]) -> dict[str, Column]:
    """Map each column name to its element of the parsed ``values`` array."""
    return {name: F.get("values", index) for index, name in enumerate(columns)}

"""Reassemble multiline CSV records, whose quoted fields contain line breaks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.delimited import CsvDialect
from parcelyard.operators.timeline import Timeline
from parcelyard.scratch import materialize


def quote_role(line: Column, dialect: CsvDialect) -> Column:
    """Flag whether a line could start (``opens``) or end (``closes``) a well-formed multiline record.

    Returns null for a line that could be in the middle of such a record, which includes any line without a quote.
    """

    def parses_with(prefix: str, suffix: str) -> Column:
        return dialect.is_well_formed(
            F.concat(F.lit(prefix), _strip_carriage_return(line), F.lit(suffix))
        )

    role = F.struct(
        parses_with("", '"').alias("opens"), parses_with('"', "").alias("closes")
    )
    return F.when(line.contains('"') & ~parses_with('"', '"'), role)


def merge_multiline_records(lines: DataFrame, large_files: list[str]) -> DataFrame:
    """Merge ``lines`` (``file_path``, ``line_no``, ``line``, ``role``) into records, numbered by their first line.

    Lines are merged only if they make up a well-formed record. Any other line is its own record, so an unbalanced
    quote affects no other record. ``large_files`` are processed in segments, which does not change the result.
    """
    join_keys = ["file_path", "line_no"]
    line_no = F.col("line_no")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    merged = (
        lines.join(
            _find_record_starts(lines.dropna(subset="role").drop("line"), large_files),
            join_keys,
        )
        .groupBy("file_path", "start")
        .agg(
            F.array_join(sorted_lines["line"], "\n").alias("record"),
            sorted_lines["line_no"].alias("line_nos"),
        )
        .withColumn("line_no", F.explode("line_nos"))
        .select(
            *join_keys,
            "start",
            F.when(line_no == F.col("start"), F.col("record")).alias("record")
        )
    )
    joined = lines.join(materialize(merged, "joined-lines"), join_keys, "left")
    records = joined.filter(F.coalesce("start", line_no) == line_no)
    return records.select(
        *join_keys, _strip_carriage_return(F.coalesce("record", "line")).alias("line")
    )


def lines_as_records(lines: DataFrame) -> DataFrame:
    """Fast path for ``merge_multiline_records`` when no line opens a multiline record. Skips the window and joins."""
    return lines.select(
        "file_path", "line_no", _strip_carriage_return(F.col("line")).alias("line")
    )


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _find_record_starts(boundary_lines: DataFrame, large_files: list[str]) -> DataFrame:
    """Map each line of a multiline record to ``start``, the record's first line number."""
    role, row_number = F.col("role"), F.col("number")
    # Ambiguous lines alternate between opening and closing a record, counting from the last known record boundary.
    known_boundary = F.when(~role.opens, row_number).when(~role.closes, row_number - 1)
    paired = (
        Timeline.of(boundary_lines, "file_path", ["line_no"], large_files)
        .following("next", ["line_no", "role"])
        .running_total("number", F.lit(1))
        .last_known("between", known_boundary)
        .rows()
        .filter(
            ((row_number - F.coalesce("between", F.lit(0))) % 2 == 1)
            & F.col("next.role.closes")
        )
    )
    record_line_no = F.explode(F.sequence("line_no", "next.line_no"))
    return paired.select(
        "file_path", F.col("line_no").alias("start"), record_line_no.alias("line_no")
    )

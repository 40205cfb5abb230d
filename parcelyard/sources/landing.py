"""Readers for landing zone CSV files, stored under a root as ``<yyyy-MM-dd>/<yyyyMMdd>_<desk>_<name>.csv``."""

import posixpath
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelyard.filesystem import FileSystem, literal_path
from parcelyard.functions.delimited import CsvDialect
from parcelyard.operators.lines import (
    merge_multiline_records,
    lines_as_records,
    quote_role,
)
from parcelyard.operators.records import parse_by_position
from parcelyard.operators.timeline import busy_keys
from parcelyard.scratch import materialize

RECORD_SCHEMA = "file_path string, line_no bigint, line string"


def list_dated_folders(spark: SparkSession, root: str) -> list[str]:
    """Return the names of the dated folders under ``root``, oldest first."""
    return [
        name
        for name in FileSystem(spark, root).names(root)
        if re.fullmatch(r"\d{4}-\d\d-\d\d", name)
    ]


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list non-empty files as ``file_path`` (relative to ``root``) and ``bytes``, without opening them."""
    if not FileSystem(spark, root).exists(root):
        return spark.createDataFrame([], "file_path string, bytes bigint")
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(literal_path(root))
    )
    return files_df.select(
        relative_path(spark, root).alias("file_path"), F.col("length").alias("bytes")
    )


def relative_path(spark: SparkSession, root: str) -> Column:
    """Return each row's source file path relative to ``root``. Only valid on a file scan."""
    encoded_path = F.regexp_replace("_metadata.file_path", r"^[^/]*(//[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return F.substr(
        path, F.lit(len(FileSystem(spark, root).absolute(root).rstrip("/")) + 2)
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, dialect: CsvDialect
) -> DataFrame:
    """Read well-formed CSV files with a header and a known schema, one task per file. Suited to multi-part exports."""
    return spark.read.csv(
        literal_path(path),
        schema=schema,
        sep=dialect.separator,
        header=True,
        escape='"',
        multiLine=True,
        ignoreLeadingWhiteSpace=dialect.skip_leading_spaces,
        mode="FAILFAST",
    )


def read_records(
    spark: SparkSession,
    root: str,
    entries: Sequence[str] | None,
    dialect: CsvDialect,
    only: Column | None = None,
) -> DataFrame:
    """Read the raw CSV records under ``root`` as ``file_path``, ``line`` and ``line_no`` (the starting line number).

    ``entries`` lists the files or directories to read, or is None for all. ``only`` is a filter on ``file_path``.

    Spark's CSV reader provides neither line numbers nor raw text. In multiline mode, it also reads each file in a
    single task, and an unbalanced quote consumes the records after it. The files are therefore split with Spark's text
    reader, and the few multiline records are reassembled afterwards.
    """
    if not (FileSystem(spark, root).exists(root) if entries is None else entries):
        return spark.createDataFrame([], RECORD_SCHEMA)
    paths = [root] if entries is None else [f"{root}/{entry}" for entry in entries]
    lines_df = spark.read.text(
        list(map(literal_path, paths)), lineSep="\n", recursiveFileLookup=True
    ).select(
        relative_path(spark, root).alias("file_path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.make_valid_utf8("value").alias("line"),
    )
    lines_df = lines_df if only is None else lines_df.filter(only)
    metadata_columns = {
        "position": F.monotonically_increasing_id(),
        "role": quote_role(F.col("line"), dialect),
    }
    lines_df = materialize(lines_df.withColumns(metadata_columns), "lines")

    splits_df = lines_df.groupBy("file_path", "split").agg(
        F.count("*").alias("lines"),
        F.max("position").alias("last"),
        F.count("role").alias("marks"),
        F.max("role.opens").alias("opens"),
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split")
    )
    splits_df = materialize(
        splits_df.withColumn("shift", cumulative_lines - F.col("last")), "splits"
    )
    line_no = (F.col("position") + F.col("shift")).alias("line_no")
    numbered_df = lines_df.join(splits_df, ["file_path", "split"]).select(
        "file_path", line_no, "line", "role"
    )
    if splits_df.filter("opens").count() == 0:
        return lines_as_records(numbered_df)
    return merge_multiline_records(
        numbered_df, busy_keys(splits_df, "file_path", "marks")
    )


def read_export(
    spark: SparkSession, path: str, columns: Mapping[str, str], dialect: CsvDialect
) -> DataFrame:
    """Read a CSV export, which may be a single large file, and cast its fields to the types in ``columns``.

    Empty strings are preserved. Exports are written by jobs, so a malformed record raises an error.
    """
    parent_dir, name = posixpath.split(path.rstrip("/"))
    parsed_df = parse_by_position(
        read_records(spark, parent_dir or ".", [name], dialect), dialect, len(columns)
    )
    error_message = F.format_string(
        "%s in line %s of %s", "reason", "line_no", "file_path"
    )
    values = F.when(F.col("reason").isNull(), F.col("values")).otherwise(
        F.raise_error(error_message)
    )
    fields = enumerate(columns.items())
    return parsed_df.select(
        *(
            F.get(values, index).try_cast(data_type).alias(name)
            for index, (name, data_type) in fields
        )
    )

"""CSV exports. Quoting follows RFC 4180, whitespace is preserved, and nulls and empty strings become empty fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.delimited import SEMICOLON, CsvDialect
from parcelyard.sinks.files import write_file


def write_csv(
    df: DataFrame,
    root: str,
    name: str,
    by: str | None = None,
    dialect: CsvDialect = SEMICOLON,
) -> str:
    """Write CSV part files, each with a header, to ``root/name`` in parallel and return the directory path.

    Any existing export with that name is fully overwritten. ``by`` is an optional partition column.
    """
    output_dir = f"{root}/{name}"
    writer = (
        df.write
        if by is None
        else df.write.partitionBy(by).option("partitionOverwriteMode", "static")
    )
    writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
        output_dir,
        mode="overwrite",
        sep=dialect.separator,
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return output_dir


def write_csv_with_header(
    df: DataFrame,
    root: str,
    name: str,
    header: Sequence[str],
    dialect: CsvDialect = SEMICOLON,
) -> str:
    """Like ``write_csv``, but for data-derived headers: Spark's CSV writer rejects names that differ only in case."""
    if len({column.lower() for column in header}) == len(header) and all(
        map(str.isidentifier, header)
    ):
        return write_csv(df.toDF(*header), root, name, dialect=dialect)
    output_dir = f"{root}/{name}"
    header_line = dialect.join(F.lit(list(header)))
    lines_df = df.select(
        _to_csv_line(df, dialect).alias("line"),
        F.monotonically_increasing_id().alias("position"),
    )
    # The low 33 bits of position are the row index within a partition. The extra part gives an empty export a header.
    line_with_header = F.concat_ws(
        "\n", F.when(F.col("position") % (1 << 33) == 0, header_line), "line"
    )
    output_df = (
        df.sparkSession.range(0, 1, 1, 1)
        .select(header_line)
        .union(lines_df.select(line_with_header))
    )
    output_df.write.mode("overwrite").option("maxRecordsPerFile", 0).text(output_dir)
    return output_dir


def write_csv_file(df: DataFrame, path: str, dialect: CsvDialect = SEMICOLON) -> None:
    """Write a single CSV file for consumers that require one. Parts are written in parallel, then concatenated."""
    header_df = df.sparkSession.range(0, 1, 1, 1).select(
        dialect.join(F.lit(df.columns))
    )
    write_file(header_df.union(df.select(_to_csv_line(df, dialect))), path)


def _to_csv_line(df: DataFrame, dialect: CsvDialect) -> Column:
    return dialect.join(F.array(*(F.col(name).cast("string") for name in df.columns)))

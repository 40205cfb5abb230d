"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelyard.sources.warehouse import table_path

_SYLLABLES = "ka lo mi ne su ta ri po ve da gu sho len mar tis or".split()
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """
    own rank slots lot count node group tile key tokens match address identity measures trials all ids offsets score
    predicted spans content copies size other mask counts first_id terms toxic language cell before items
""".split()


def generate_text(num_words: int, seed: int = 0) -> str:
    """Generate random words, with a full stop and a newline after every twelfth word."""
    choices = random.Random(seed).choices
    return "".join(
        "".join(choices(_SYLLABLES, k=3)) + (" " if n % 12 else ".\n")
        for n in range(1, num_words + 1)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "It's   naïve: İstanbul, ΟΔΟΣ, 東京 😀\u00a0x\u2003y\x1cz \x00 <|endoftext|> e\u0301, a.,b",
    "same text twice over",
    "same text twice over",
    "a" * 20_000,
    generate_text(90_000),
]


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0 and the conflicting columns added."""
    return add_conflicting_columns(
        create_df(spark, "doc_id long, text string", enumerate(texts))
    )


def collect_column_in_id_order(df: DataFrame, column: str) -> list:
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def run_sql(warehouse_dir: str, table_name: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{table_path(warehouse_dir, table_name)}'"
        )
        return connection.sql(query).fetchall()

"""Readers for manually maintained spreadsheets, exported as one ``cells`` array per sheet row. Row 1 is the header."""

import re
import sys
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.sources.warehouse import read_table

# The leading columns of the lookup sheets, by position.
SHEET_COLUMNS = {
    "branches": ("number", "customer_branch_code", "branch_name", "mother_account"),
    "overrides": ("code_customer", "nama_customer", "sla_edit"),
    "zones": (
        "mapping_city",
        "threelc",
        "kab_kota",
        "update_ket_oktober",
        "update_zona_oktober",
    ),
    "islands": ("lc", "pulau"),
    "routing": (
        "route_code",
        "product",
        "sla_july_old",
        "sla_october_new",
        "keterangan",
    ),
    "network": (
        "route",
        "product",
        "old_route",
        "old_route_moda",
        "new_route",
        "new_route_moda",
    ),
    "outlets": ("poscode", "new_contact"),
}


@dataclass(frozen=True)
class CellRange:
    """A rectangular cell range with 1-based rows and columns. Defaults to the whole sheet."""

    first_row: int = 1
    last_row: int = sys.maxsize
    first_column: int = 1
    last_column: int = sys.maxsize

    @classmethod
    def parse(cls, text: str) -> "CellRange":
        """Parse a range in A1 notation, such as ``A1:J50000``."""
        match = re.fullmatch(r"([A-Z]+)([0-9]+):([A-Z]+)([0-9]+)", text.upper())
        if not match:
            raise ValueError(f"{text!r} is not a cell range such as A1:J50000")
        left, top, right, bottom = match.groups()
        return cls(int(top), int(bottom), _column_number(left), _column_number(right))


def read_sheet(spark: SparkSession, warehouse: str, sheet: str) -> DataFrame:
    """Read a lookup sheet, mapping its columns by position. Missing trailing cells are null."""
    rows_df = read_table(spark, warehouse, "sheet_rows").filter(
        (F.col("sheet") == sheet) & (F.col("row_no") > 1)
    )
    return rows_df.select(
        *(
            F.get("cells", index).alias(name)
            for index, name in enumerate(SHEET_COLUMNS[sheet])
        )
    )


def grid_to_table(grid_df: DataFrame, cell_range: CellRange) -> DataFrame:
    """Convert a cell range of one sheet to a table, using its first row as the header. Unnamed columns are dropped."""
    header = (
        grid_df.filter(F.col("row_no") == cell_range.first_row).select("cells").first()
    )
    if header is None:
        raise ValueError(f"The sheet has no header in row {cell_range.first_row}")
    indexed_names = list(enumerate(header.cells))[
        cell_range.first_column - 1 : cell_range.last_column
    ]
    data_df = grid_df.filter(
        F.col("row_no").between(cell_range.first_row + 1, cell_range.last_row)
    )
    return data_df.select(
        *(F.get("cells", index).alias(name) for index, name in indexed_names if name)
    )


def _column_number(letters: str) -> int:
    return reduce(lambda acc, letter: acc * 26 + ord(letter) - ord("A") + 1, letters, 0)

"""Corporate accounts: the branch master, the account hierarchy and revenue rollups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.functions.columns import cast_money
from parcelyard.functions.sales import source_group
from parcelyard.functions.statuses import CANCELLED
from parcelyard.functions.text import empty_to_null
from parcelyard.functions.times import format_month
from parcelyard.operators.graphs import traverse_hierarchy
from parcelyard.operators.joins import join_lookup
from parcelyard.operators.staging import require_columns
from parcelyard.scratch import materialize, new_scratch_folder
from parcelyard.sinks.csv import write_csv
from parcelyard.sinks.table import Table
from parcelyard.sources.sheets import CellRange, grid_to_table, read_sheet
from parcelyard.sources.warehouse import deduplicate_parcels, read_table

NUMBERING_HEADER = "NO."
BRANCH_CODE_HEADER = "CUSTOMER_BRANCH_CODE"


def branch_master(grid: DataFrame, cells: CellRange) -> DataFrame:
    """Return the branch sheet's distinct rows, with lowercase column names and no row number column."""
    branches = grid_to_table(grid, cells)
    require_columns(
        branches.columns, [NUMBERING_HEADER, BRANCH_CODE_HEADER], "The branch sheet"
    )
    normalized = branches.toDF(*(name.lower() for name in branches.columns))
    return normalized.drop(NUMBERING_HEADER.lower()).distinct()


def run_branch_master_load(
    spark: SparkSession,
    warehouse: str,
    target: str,
    exports: str,
    sheet: str = "branches",
    cells: str | None = None,
) -> None:
    """Overwrite the branch master table from the branch spreadsheet, or a range of it, and export it as CSV."""
    grid = read_table(spark, warehouse, "sheet_rows").filter(F.col("sheet") == sheet)
    table = Table(spark, target)
    table.overwrite(
        branch_master(grid, CellRange() if cells is None else CellRange.parse(cells))
    )
    write_csv(table.read(), exports, "branch_master")


def branch_master_load(
    spark: SparkSession, warehouse: str, cells: str = "A1:J50000"
) -> DataFrame:
    """Return the branch master loaded from the spreadsheet range that the account team maintains."""
    folder = new_scratch_folder(spark, "branch-master")
    run_branch_master_load(
        spark, warehouse, f"{folder}/table", f"{folder}/exports", cells=cells
    )
    return Table(spark, f"{folder}/table").read()


def account_revenue(spark: SparkSession, warehouse: str) -> DataFrame:
    """Roll up non-cancelled parcels and their revenue by month (level 1), source group (2) and parent account (3)."""
    status = F.col("last_status")
    billable = read_table(spark, warehouse, "parcels").filter(
        F.col("stt_booked_at").isNotNull()
        & (status.isNull() | ~status.isin(*CANCELLED))
    )
    dimensions = {
        "booked_month": format_month("stt_booked_at"),
        "grouping_source": source_group("source"),
    }
    client_totals = (
        deduplicate_parcels(
            billable.withColumns(dimensions),
            *dimensions,
            "client_code",
            "stt_total_amount",
        )
        .groupBy(*dimensions, "client_code")
        .agg(F.count("*").alias("parcels"), F.sum("stt_total_amount").alias("revenue"))
    )
    parent_accounts = (
        read_sheet(spark, warehouse, "branches")
        .groupBy("customer_branch_code")
        .agg(F.max(empty_to_null("mother_account")).alias("mother_account"))
    )
    enriched = join_lookup(
        client_totals, parent_accounts, {"customer_branch_code": "client_code"}
    )
    levels = [*dimensions, "mother_account"]
    totals = (
        enriched.fillna("none", ["mother_account"])
        .groupingSets([levels[:1], levels[:2], levels], *levels)
        .agg(
            F.sum("parcels").alias("parcels"),
            cast_money(F.coalesce(F.sum("revenue"), F.lit(0))).alias("revenue"),
        )
    )
    return totals.select(
        F.array_size(F.array_compact(F.array(*levels))).alias("level"), "*"
    )


def account_roots(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each branch with its root account, its depth, and the parcel counts of the branch and its subtree."""
    code = F.col("customer_branch_code")
    branch_parents = (
        read_sheet(spark, warehouse, "branches")
        .filter(code != "")
        .groupBy(code.alias("node"))
        .agg(F.max(F.nullif(empty_to_null("mother_account"), code)).alias("parent"))
    )
    parcels = deduplicate_parcels(
        read_table(spark, warehouse, "parcels"), "client_code"
    )
    counts = parcels.groupBy("client_code").agg(F.count("*").alias("weight"))
    branches = materialize(
        join_lookup(branch_parents, counts, {"client_code": "node"}).fillna(
            0, ["weight"]
        ),
        "branches",
    )

    parent_accounts = branches.select(F.col("parent").alias("node")).dropna().distinct()
    unlisted_roots = parent_accounts.join(branches, "node", "left_anti").withColumn(
        "weight", F.lit(0)
    )
    hierarchy = traverse_hierarchy(
        branches.unionByName(unlisted_roots, allowMissingColumns=True)
    )
    return branches.join(hierarchy, "node").select(
        F.col("node").alias("branch_code"),
        F.col("root").alias("root_account"),
        "depth",
        F.col("weight").alias("own_parcels"),
        F.col("total").alias("group_parcels"),
    )

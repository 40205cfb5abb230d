"""SLA budget (days allowed for delivery) and SLA outcome for each parcel."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.clock import SNAPSHOT_TIME
from parcelyard.functions.sales import lane_product
from parcelyard.functions.statuses import FORCED, VOIDED, is_delivered
from parcelyard.functions.text import empty_to_null
from parcelyard.functions.times import add_days, days_between
from parcelyard.operators.joins import join_lookup, aggregate_by_keys
from parcelyard.plans.sla.scope import read_parcels_in_scope
from parcelyard.sources.warehouse import read_table

# Parcel columns that, together with the product, determine the SLA budget.
ROUTE_COLUMNS = ("origin", "destination", "fwd_area_origin", "fwd_area_dest")

# Lane type sold at outlets; other types are negotiated with individual clients.
OUTLET_LANES = "pos"
LANE_KEY = ("estimate_sla_origin", "estimate_sla_destination", "estimate_sla_product")

# Maps each district allowance column to the parcel column used as its join key.
_DISTRICT_DAYS = {"sla_origin": "fwd_area_origin", "sla_destination": "fwd_area_dest"}


@dataclass(frozen=True)
class Allowances:
    """Lookup tables of the SLA days allowed for a parcel's origin district, destination district and lane."""

    districts: DataFrame
    lanes: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, warehouse: str, lane_type: str | None = OUTLET_LANES
    ) -> "Allowances":
        """Read the lookups (all lanes if ``lane_type`` is None). Lane days are the third character of e.g. ``2-4``."""
        lanes = read_table(spark, warehouse, "lanes")
        if lane_type is not None:
            lanes = lanes.filter(F.col("estimate_sla_type") == lane_type)
        upper_bound = empty_to_null(F.substring("estimate_sla", 3, 1)).alias(
            "estimate_sla"
        )
        return cls(
            read_table(spark, warehouse, "districts"),
            lanes.select(*LANE_KEY, upper_bound),
        )

    def most_generous(self) -> "Allowances":
        """Keep the maximum allowance for each district and lane, so every parcel gets exactly one budget."""
        return Allowances(
            aggregate_by_keys(
                self.districts,
                ["name"],
                *(F.max(column).alias(column) for column in _DISTRICT_DAYS)
            ),
            aggregate_by_keys(
                self.lanes,
                LANE_KEY,
                F.max(_lane_days()).cast("string").alias("estimate_sla"),
            ),
        )

    def budget(self, parcels: DataFrame) -> DataFrame:
        """Add ``sla_origin``, ``sla_destination``, ``estimate_sla`` and their sum ``sla_max``, counting nulls as 0.

        The lookup tables are deduplicated before the join, so a parcel only fans out on conflicting entries and
        the large result does not need its own shuffle.
        """
        for days_column, area_column in _DISTRICT_DAYS.items():
            district_lookup = (
                self.districts.select("name", days_column).fillna(0).distinct()
            )
            parcels = join_lookup(
                parcels, district_lookup, {"name": area_column}
            ).fillna(0, [days_column])
        parcels = join_lookup(parcels, self.lanes.distinct(), lane_join_keys())
        return parcels.withColumn(
            "sla_max", F.col("sla_origin") + F.col("sla_destination") + _lane_days()
        )


def lane_join_keys() -> dict[str, Column]:
    """Map each join key of the lanes table to the matching parcel expression."""
    return dict(
        zip(LANE_KEY, [F.col("origin"), F.col("destination"), lane_product("product")])
    )


def with_sla_outcome(parcels: DataFrame, as_of_date: date) -> DataFrame:
    """Evaluate parcels against their SLA budget ``sla_max``.

    Adds the due time ``eta_sla``, the actual days ``act_sla``, the SLA status ``on_process``, and ``diff_sla``, which
    holds the actual days if the parcel has a delivery time and the remaining days otherwise.
    """
    status = F.col("last_status")
    sla_days = F.col("sla_max")
    actual_days = days_between("stt_booked_at", "stt_pod_date")
    days_left = sla_days - days_between("stt_booked_at", F.lit(as_of_date))
    is_completed = is_delivered(status) & actual_days.isNotNull()
    is_in_transit = (
        ~is_delivered(status) & F.col("stt_pod_date").isNull() & days_left.isNotNull()
    )
    sla_status = (
        F.when(status.isin(*VOIDED), "Closed")
        .when(status.isin(*FORCED), "Forced Closed")
        .when(is_completed, _sla_status_label(actual_days <= sla_days))
        .when(
            is_in_transit,
            F.concat(F.lit("ON PROCESS "), _sla_status_label(days_left > 0)),
        )
        .otherwise("Undefined")
    )
    return parcels.withColumns(
        {
            "eta_sla": add_days("stt_booked_at", sla_days),
            "act_sla": F.coalesce(actual_days, F.when(is_delivered(status), 0)),
            "diff_sla": F.coalesce(actual_days, days_left),
            "on_process": sla_status,
        }
    )


def sla_budget(
    spark: SparkSession, warehouse: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each recent parcel's district, lane and total SLA days, with its due time and actual or remaining days."""
    return _compute_sla_outcomes(spark, warehouse, run_time).select(
        "stt_id",
        "sla_origin",
        "sla_destination",
        "estimate_sla",
        "sla_max",
        "eta_sla",
        "act_sla",
        "diff_sla",
    )


def sla_outcomes(
    spark: SparkSession, warehouse: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the SLA status per recent parcel and budget: met, late, in transit, or otherwise closed."""
    return (
        _compute_sla_outcomes(spark, warehouse, run_time)
        .select("stt_id", "sla_max", "on_process")
        .distinct()
    )


def _compute_sla_outcomes(
    spark: SparkSession, warehouse: str, run_time: datetime
) -> DataFrame:
    parcels = read_parcels_in_scope(
        spark,
        warehouse,
        run_time,
        *ROUTE_COLUMNS,
        "last_status",
        "stt_booked_at",
        "stt_pod_date"
    )
    return with_sla_outcome(
        Allowances.read(spark, warehouse).budget(parcels), run_time.date()
    )


def _lane_days() -> Column:
    return F.coalesce(F.col("estimate_sla").try_cast("int"), F.lit(0))


def _sla_status_label(is_on_time: Column) -> Column:
    return F.when(is_on_time, "Meet SLA").otherwise("Late SLA")

"""Verify that every report with a reference SQL query returns the same results as that query."""

import pytest

from parcelyard import catalog
from parcelyard.operators.timeline import HOT_KEY_ROWS_SETTING
from parcelyard.sinks.table import SMALL_TABLE_SETTING
from tests.support import assert_matches_sql, load_report_sql

REPORT_SQL = load_report_sql()

# Force the large-data code paths on small test data, in a time zone with daylight saving time.
LARGE_DATA_CONFIG = {
    HOT_KEY_ROWS_SETTING: "20",
    SMALL_TABLE_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Australia/Sydney",
}


def test_only_models_approximations_and_fastest_routes_lack_reference_sql():
    models = {
        "booking_forecast",
        "late_risk_model",
        "transit_time_model",
        "passage_reranker",
    }
    approximations = {
        "transit_percentiles",
        "hub_distinct_parcels",
        "pooled_search_approx",
    }
    assert set(catalog.reports()) - set(REPORT_SQL) == {
        *models,
        *approximations,
        "hub_fastest_routes",
    }


@pytest.mark.parametrize("name", REPORT_SQL)
def test_report_matches_reference_sql_on_sample_warehouse(spark, warehouse, name):
    assert_matches_sql(
        catalog.reports()[name](spark, warehouse), warehouse, REPORT_SQL[name]
    )

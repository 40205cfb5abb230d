"""Test business rules against hand-computed expected values. All phone numbers are synthetic."""

import math
from datetime import date, datetime

import pytest

from parcelyard.functions.phones import (
    care_feed_phone,
    is_mobile_number,
    phone_key,
    repair_phone,
)
from parcelyard.functions.sales import booking_channel
from parcelyard.functions.statuses import normalize_status, journey_stage
from parcelyard.functions.vectors import cosine_similarity, is_valid_vector
from parcelyard.plans.sla.budget import Allowances, with_sla_outcome
from parcelyard.plans.sla.zones import ZONE, ZONE_REMARK, with_zone
from parcelyard.plans.stuck.deadlines import with_flags
from parcelyard.sources.sheets import SHEET_COLUMNS
from tests.support import (
    assert_maps,
    assert_rows_equal,
    evaluate_expression,
    write_warehouse,
)

# Raw input: (repaired number, whether it is a plausible mobile number, customer-care feed value)
PHONE_CASES = {
    "081200000001": ("081200000001", True, "081200000001"),
    "81200000001": ("081200000001", True, "081200000001"),
    "6281200000001": ("081200000001", True, "0881200000001"),
    "628081200000001": ("081200000001", True, "088081200000001"),
    "62081200000001": ("081200000001", True, "08081200000001"),
    "626281200000001": ("081200000001", True, "086281200000001"),
    "62281200000001": ("081200000001", True, "08281200000001"),
    "281200000001": ("081200000001", True, "281200000001"),
    "0081200000001": ("081200000001", True, "0081200000001"),
    "6581200000001": ("081200000001", True, "6581200000001"),
    "0812-0000-0001": ("081200000001", True, "0812-0000-0001"),
    "812-0000-001": ("0812-0000-001", True, "0812-0000-001"),
    "+6281200000001": (None, False, "081200000001"),
    "+62-81200000001": ("+6281200000001", False, "0-81200000001"),
    "0811111100": ("0811111100", False, "0811111100"),
    "0833333300": ("0833333300", True, "0833333300"),
    "0800123456": ("0800123456", False, "0800123456"),
    "081234567": ("081234567", False, "081234567"),
    "8" + "7" * 30: ("08" + "7" * 19, False, "08" + "7" * 20),
    "-": ("", False, "-"),
    "": (None, False, ""),
    None: (None, False, None),
}


@pytest.mark.parametrize(
    "position, function",
    [
        (0, repair_phone),
        (1, lambda phone: is_mobile_number(repair_phone(phone))),
        (2, care_feed_phone),
    ],
)
def test_phone_normalization_and_validation(spark, position, function):
    assert_maps(
        spark,
        function,
        {raw_phone: expected[position] for raw_phone, expected in PHONE_CASES.items()},
    )


def test_phone_key_is_consistent_across_formats(spark):
    cases = {
        "+62 (812) 0000-0001": "1200000001",
        "081200000001": "1200000001",
        "0812-00001": None,
    }
    assert_maps(spark, phone_key, cases)


def test_sales_channels(spark):
    cases = {
        ("0901", "B2X", "pos"): "POS",
        ("9501", None, None): "CORPORATE",
        ("1901", None, "internal"): "CORPORATE",
        ("1901", None, "pos"): "CBP",
        ("1901", "B2X", "pos"): "BUKALAPAK",
        ("8801", "B1X", "pos"): "BUKALAPAK",
        ("5501", "B1X", "pos"): "OTHER",
        ("5501", " B1X", "pos"): "BUKALAPAK",
        ("5501", "      B2X", "pos"): "OTHER",
        (None, "XT1X", "pos"): "TOKOPEDIA",
        ("8801", "AW1", "pos"): "CUST APP",
        ("8101", "AG1", "pos"): "CUST APP",
        ("5501", "AG1", "pos"): "OTHER",
        (None, None, None): "OTHER",
    }
    channel = booking_channel("stt_no", "shipment_id", "booked_by")
    assert evaluate_expression(
        spark, channel, "stt_no string, shipment_id string, booked_by string", cases
    ) == [*cases.values()]


def test_journey_stages(spark):
    cases = {
        "BKD": "First Mile",
        "CARGO TRAIN": "Linehaul",
        "DEL": "Last Mile",
        "del": "Finished",
        None: "Finished",
    }
    assert_maps(spark, lambda status: journey_stage(normalize_status(status)), cases)


def test_sla_outcomes_for_booking_one_minute_before_midnight(spark):
    # Input: status, delivery time, SLA budget. Expected: days taken, difference, SLA outcome.
    cases = [
        ("POD", datetime(2021, 11, 13, 0, 1), 0, 1, 1, "Late SLA"),
        ("POD", datetime(2021, 11, 15, 10), 3, 3, 3, "Meet SLA"),
        ("DEL", None, 3, None, 0, "ON PROCESS Late SLA"),
        ("DEL", None, 4, None, 1, "ON PROCESS Meet SLA"),
        ("DEL", datetime(2021, 11, 14), 4, 2, 2, "Undefined"),
        ("POD", None, 3, 0, 0, "Undefined"),
        (None, None, 3, None, 0, "Undefined"),
        ("CNX", None, 1, None, -2, "Closed"),
        ("SPOD", datetime(2021, 11, 14, 8), 3, 2, 2, "Forced Closed"),
    ]
    parcels = spark.createDataFrame(
        [(datetime(2021, 11, 12, 23, 59), *case[:3]) for case in cases],
        "stt_booked_at timestamp_ntz, last_status string, stt_pod_date timestamp_ntz, sla_max int",
    )
    assert_rows_equal(
        with_sla_outcome(parcels, date(2021, 11, 15)).drop("stt_booked_at", "eta_sla"),
        cases,
    )


def test_lane_sla_parses_one_character_and_only_conflicting_lookups_fan_out(
    spark, tmp_path
):
    sla_ranges = [
        ("A", "2-4"),
        ("A", "3-4"),
        ("B", "7-10"),
        ("C", "10-12"),
        ("D", "3"),
        ("E", "1-2"),
        ("E", "1-3"),
    ]
    lane = {
        "estimate_sla_origin": "O",
        "estimate_sla_type": "pos",
        "estimate_sla_product": "JAGOPACK",
    }
    warehouse = write_warehouse(
        tmp_path,
        lanes=[
            {**lane, "estimate_sla_destination": city, "estimate_sla": days}
            for city, days in sla_ranges
        ],
        districts=[
            {"name": "here", "sla_origin": 10},
            {"name": "there"},
            {"name": "there", "sla_destination": 0},
        ],
    )
    parcels = spark.createDataFrame(
        [("O", city, "LANDPACK", "here", "there") for city in "ABCDEF"],
        ["origin", "destination", "product", "fwd_area_origin", "fwd_area_dest"],
    )
    budgets = (
        Allowances.read(spark, warehouse)
        .budget(parcels)
        .select("destination", "sla_max")
    )
    assert_rows_equal(
        budgets,
        [("A", 14), ("B", 11), ("C", 10), ("D", 10), ("E", 12), ("E", 13), ("F", 10)],
    )


def test_stuck_flags(spark):
    # Input: product, stage, hours to the scan deadline, days to the delivery deadline. Expected: the three flags.
    cases = [
        ("ONEPACK", "Linehaul", 0, 1, "FALSE", "TRUE", "FALSE"),
        ("ONEPACK", "Linehaul", 1, 0, "TRUE", "FALSE", "TRUE"),
        ("JAGOPACK", "First Mile", 0, 1, "TRUE", "FALSE", "FALSE"),
        ("JAGOPACK", "Last Mile", 0, 0, "TRUE", "FALSE", "TRUE"),
        ("JAGOPACK", "Last Mile", -1, 0, "FALSE", "FALSE", "FALSE"),
        ("JAGOPACK", "Last Mile", None, None, "TRUE", "TRUE", "TRUE"),
        ("JAGOPACK", "Finished", -9, -9, "FALSE", "TRUE", "TRUE"),
        (None, "First Mile", -9, -9, "TRUE", "TRUE", "TRUE"),
    ]
    schema = "product string, grouping string, diff_status long, diff_sla int"
    assert_rows_equal(
        with_flags(spark.createDataFrame([case[:4] for case in cases], schema)), cases
    )


def test_zones_match_by_village_with_subdistrict_fallback(spark):
    zone_map = spark.createDataFrame(
        [
            ("V1,D1,K1", "AAA", "K1", "near", "Z1"),
            ("V2,D1,K1", "AAA", "K1", "near", "Z2"),
        ],
        SHEET_COLUMNS["zones"],
    )
    cases = [
        ("AAA", "V1, D1, K1 (P)", "Z1", "near"),
        ("AAA", "V1, D1 (PL), K1", "Z1", "near"),
        ("AAA", "D1, K1", "Z2", "near"),
        ("AAA", "V1,D1,K1", "Undefined", None),
        ("AAA", "V1, D1, K1 (P)(V)", "Undefined", None),
        ("BBB", "V1, D1, K1", "Undefined", None),
        ("AAA", None, "Undefined", None),
    ]
    parcels = spark.createDataFrame(
        [case[:2] for case in cases], ["destination", "fwd_area_dest"]
    )
    assert_rows_equal(
        with_zone(parcels, zone_map).select(*parcels.columns, ZONE, ZONE_REMARK), cases
    )


def test_cosine_similarity_is_zero_for_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    pairs = [
        ([3.0, 4.0], vector) for vector in [[6.0, 8.0], [-4.0, -3.0], *invalid_vectors]
    ]
    schema = "left array<float>, right array<float>"
    assert evaluate_expression(
        spark, cosine_similarity("left", "right"), schema, pairs
    ) == [1.0, -0.96] + [0.0] * len(invalid_vectors)
    validity_flags = evaluate_expression(
        spark, is_valid_vector("right", 2), schema, pairs
    )
    assert [bool(flag) for flag in validity_flags] == [True, True] + [False] * len(
        invalid_vectors
    )

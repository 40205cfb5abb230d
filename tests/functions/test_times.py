from datetime import date, datetime

import pytest

from parcelyard.functions import times
from tests.support import assert_maps, evaluate_expression

INTERVAL_SCHEMA = "start timestamp_ntz, end timestamp_ntz"

# This wall-clock time does not exist in Sydney, where daylight saving time started that night.
DST_GAP_TIMESTAMP = datetime(2021, 10, 3, 2, 30, 15, 250_000)


def test_parse_staged_time_ignores_fractions_and_offsets_and_rejects_invalid_input(
    spark,
):
    expected = datetime(2021, 11, 7, 8, 15, 9)
    valid = dict.fromkeys(
        ["2021-11-07 08:15:09", "2021-11-07 08:15:09.99", "2021-11-07 08:15:09+07"],
        expected,
    )
    invalid = [
        "2021-11-31 08:00:00",
        "2021-11-07 24:00:00",
        "2021-11-07T08:15:09",
        "2021-11-07",
        "",
        None,
    ]
    assert_maps(spark, times.parse_staged_time, valid | dict.fromkeys(invalid))


def test_parse_report_time_is_case_insensitive_and_accepts_single_digits(spark):
    expected = datetime(2021, 10, 4, 9, 5)
    valid = dict.fromkeys(
        ["04-Oct-2021 09:05", "4-OCT-2021 9:05", "4-oct-2021 09:05"], expected
    )
    invalid = [
        "31-Nov-2021 09:05",
        "04-Okt-2021 09:05",
        "04-Oct-21 09:05",
        "04-Oct-2021 09:05:00",
        "",
        None,
    ]
    assert_maps(spark, times.parse_report_time, valid | dict.fromkeys(invalid))


def test_time_differences_count_boundaries_not_elapsed_time(spark):
    intervals = [
        (datetime(2021, 11, 12, 23, 59), datetime(2021, 11, 13, 0, 1)),
        (datetime(2021, 11, 13, 0, 0), datetime(2021, 11, 13, 0, 59)),
        (datetime(2021, 11, 13, 1, 30), datetime(2021, 11, 11, 23, 0)),
        (None, datetime(2021, 11, 13)),
    ]
    assert evaluate_expression(
        spark, times.days_between("start", "end"), INTERVAL_SCHEMA, intervals
    ) == [1, 0, -2, None]
    assert evaluate_expression(
        spark, times.hours_between("start", "end"), INTERVAL_SCHEMA, intervals
    ) == [1, 0, -26, None]
    assert evaluate_expression(
        spark, times.elapsed_hours("start", "end"), INTERVAL_SCHEMA, intervals
    ) == [2 / 60, 59 / 60, -26.5, None]


def test_add_days_preserves_time_of_day_and_returns_null_on_overflow(spark):
    shifted = times.add_days(
        times.timestamp_ntz_literal(datetime(2021, 11, 30, 23, 59)), "days"
    )
    assert evaluate_expression(spark, shifted, "days int", [2, None, 2**31 - 1]) == [
        datetime(2021, 12, 2, 23, 59),
        None,
        None,
    ]


def test_lookback_includes_full_start_and_end_days(spark):
    timestamps = [
        datetime(2021, 11, 11, 23, 59, 59, 999_999),
        datetime(2021, 11, 12),
        datetime(2021, 11, 15, 23, 59, 59, 999_999),
        datetime(2021, 11, 16),
    ]
    in_window = times.in_lookback("moment", date(2021, 11, 15), 3)
    assert evaluate_expression(
        spark, in_window, "moment timestamp_ntz", timestamps
    ) == [False, True, True, False]


@pytest.mark.parametrize("zone", ["UTC", "Australia/Sydney", "America/St_Johns"])
def test_results_are_independent_of_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    timestamp = times.timestamp_ntz_literal(DST_GAP_TIMESTAMP)
    cases = [
        (times.truncate_time(timestamp, "hour"), datetime(2021, 10, 3, 2)),
        (times.truncate_time(timestamp, "minute"), datetime(2021, 10, 3, 2, 30)),
        (times.truncate_time(timestamp, "second"), datetime(2021, 10, 3, 2, 30, 15)),
        (
            times.format_short_timestamp(times.parse_report_time("text")),
            "03/10/21 02.30",
        ),
        (times.format_minute(timestamp), "2021-10-03 02:30"),
        (times.format_month(timestamp), "2021-10"),
    ]
    for expression, expected in cases:
        assert evaluate_expression(
            spark, expression, "text string", ["3-Oct-2021 2:30"]
        ) == [expected]

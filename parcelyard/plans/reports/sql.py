"""DuckDB SQL versions of the reports on landed files."""

from collections.abc import Callable, Sequence

from parcelyard.plans.reports.complaints import COMPLAINT_COLUMNS
from parcelyard.plans.reports.delivery import DELIVERY_COLUMNS
from parcelyard.plans.reports.fields import PARCEL_REPORT_COLUMNS
from parcelyard.plans.sql import csv_fields_sql, days, parse_report_time_sql

_FILE_NAME = "split_part(file_path, '/', -1)"
_FILE_DATE = f"try_strptime(regexp_extract({_FILE_NAME}, '^([0-9]{{8}})(_|$)', 1), '%Y%m%d')::DATE"
_CLEAN_NAME = "regexp_replace(lower(raw), '[ .%1-]', '', 'g')"
_COMPLAINT_NAME = r"""regexp_replace(
    replace(replace(replace(lower(raw), ' ', '_'), '1st', 'first'), 'assigneed', 'assigned'),
    '^(from|to|group)$', 'cl_\1')"""


def records(feed: str, separator: str = ",", name: str = _CLEAN_NAME) -> str:
    """Build a subquery of a feed's non-header lines, with parsed ``fields``, header ``names`` and ``is_last``."""
    return f"""(
    SELECT *, {csv_fields_sql("line", separator)} AS fields,
           line_no = max(line_no) OVER (PARTITION BY file_path) AS is_last,
           split_part(file_path, '/', 2) = (
               SELECT max(split_part(file_path, '/', 2)) FROM report_lines WHERE feed = '{feed}') AS is_newest
    FROM report_lines JOIN (
        SELECT file_path, [{name} FOR raw IN {csv_fields_sql("line", separator)}] AS names
        FROM report_lines WHERE feed = '{feed}' AND line_no = 1
    ) USING (file_path) WHERE line_no > 1)"""


def field(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


def _clean_text_sql(text: str) -> str:
    return rf"regexp_replace(regexp_replace({text}, '\\[tnr]', '', 'g'), '[\t\n\r]', '', 'g')"


def _dated_columns_sql(
    columns: Sequence[str], clean_fn: Callable[[str], str] = str
) -> str:
    def value_sql(name: str) -> str:
        text = clean_fn(field(name))
        is_timestamp = name in ("sttdate", "isspod")
        return (
            f"strftime({parse_report_time_sql(text)}, '%d/%m/%y %H.%M')"
            if is_timestamp
            else f"nullif({text}, '')"
        )

    return ", ".join(
        [
            f"{_FILE_DATE} AS created_at",
            *(f"{value_sql(name)} AS {name}" for name in columns),
        ]
    )


def _merged_value_sql(name: str) -> str:
    text = (
        f"replace({field(name)}, chr(92), '')" if name == "bookingid" else field(name)
    )
    return f"nullif({_clean_text_sql(text)}, '') AS {name}"


def _complaint_value_sql(name: str) -> str:
    text = (
        f"strftime({parse_report_time_sql(field(name))}, '%Y-%m-%d %H:%M')"
        if name.endswith("_date")
        else field(name)
    )
    return f"""nullif({text}, '') AS "{name}\""""


ALL_CLEAN_BOOKINGS = f"""
SELECT {_dated_columns_sql(PARCEL_REPORT_COLUMNS, _clean_text_sql)}
FROM {records("booking")} WHERE len(fields) <= len(names) AND list_unique(names) = len(names)
"""

BOOKING_REPORT_CLEAN = f"{ALL_CLEAN_BOOKINGS} AND is_newest"

DELIVERY_REPORT_CLEAN = f"""
SELECT {_dated_columns_sql(DELIVERY_COLUMNS)}
FROM {records("delivery")} WHERE is_newest AND NOT is_last AND len(fields) <= len(names)
"""

REPORT_PARTS_MERGE = f"""
SELECT {_FILE_DATE} || '/' || split_part({_FILE_NAME}, '_pod', 1) || '_podv1.csv' AS merged_path,
       {", ".join(map(_merged_value_sql, PARCEL_REPORT_COLUMNS))}
FROM {records("delivery_split")} WHERE NOT is_last AND len(fields) <= len(names)
"""

DELIVERY_PARTS_TO_TABLE = f"""
SELECT {_dated_columns_sql(DELIVERY_COLUMNS, _clean_text_sql)}
FROM {records("delivery_split")} WHERE NOT is_last AND len(fields) <= len(names)
QUALIFY sttno IS NULL OR created_at = max(created_at) OVER (PARTITION BY sttno)
"""

COMPLAINTS_REPORT = f"""
SELECT 'complaints_' || left(arg_min(created_date, line_no) OVER (PARTITION BY file_path), 7) || '.csv' AS archive_name,
       * EXCLUDE (file_path, line_no)
FROM (
    SELECT file_path, line_no, {", ".join(map(_complaint_value_sql, COMPLAINT_COLUMNS))}
    FROM {records("complaints", ";", _COMPLAINT_NAME)} WHERE len(fields) <= len(names)
)
"""

COMPLAINT_RESOLUTION = f"""
SELECT category, priority, count(*) AS tickets, count(*) FILTER (hours >= 0) AS solved,
       median(hours) FILTER (hours >= 0) AS median_hours,
       count(*) FILTER (waybill IN (
           SELECT stt_no FROM parcels WHERE {days("stt_booked_at", "stt_pod_date")} > quoted_days)) AS late_parcel
FROM (
    SELECT nullif({field("category")}, '') AS category, nullif({field("priority")}, '') AS priority,
           nullif({field("stt_number")}, '') AS waybill,
           epoch({parse_report_time_sql(field("solved_date"))} - {parse_report_time_sql(field("created_date"))}) / 3600 AS hours
    FROM {records("complaints", ";", _COMPLAINT_NAME)} WHERE len(fields) = len(names) AND {field("ticket_id")} <> ''
    QUALIFY row_number() OVER (PARTITION BY {field("ticket_id")} ORDER BY file_path DESC, line_no DESC) = 1
) GROUP BY category, priority
"""

LATEST_REPORT_FILE = f"""
SELECT feed, file_path, nullif(regexp_extract(file_path, '/(.*)/', 1), '') AS folder, {_FILE_NAME} AS file_name,
       {_FILE_DATE} AS report_date, count(*) FILTER (line_no > 1) AS records, max(line) FILTER (line_no = 1) AS header
FROM report_lines GROUP BY feed, file_path
QUALIFY file_path = max(file_path) OVER (PARTITION BY feed)
"""

REPORT_LANDING = f"""
SELECT file_path, {_FILE_NAME} AS file_name, {_FILE_DATE} AS report_date,
       split_part(file_path, '/', 1) || '/' || report_date || '/' || file_name AS landing_path,
       count(*) AS lines, sum(length(line))::BIGINT AS characters
FROM report_lines GROUP BY file_path
"""

REPORT_HEADER_CHECK = f"""
WITH headers AS (
    SELECT feed, file_path, {csv_fields_sql("line", ",", False)} AS raws, [{_CLEAN_NAME} FOR raw IN raws] AS names
    FROM report_lines WHERE line_no = 1 AND feed IN ('booking', 'delivery', 'delivery_split')
)
SELECT file_path, place::INTEGER AS column_no, raws[place] AS raw_name, names[place] AS clean_name,
       len([name FOR name IN names IF name = names[place]]) > 1 AS collides,
       list_position(newest, names[place]) AS expected_no
FROM (SELECT *, generate_subscripts(names, 1) AS place, arg_max(names, file_path) OVER (PARTITION BY feed) AS newest
      FROM headers)
"""

REPORT_FOOTER_CHECK = f"""
SELECT file_path, count(record) AS records,
       try_cast(regexp_extract(arg_max(line, line_no), '^Total,([0-9]{{1,18}})$', 1) AS BIGINT) AS footer_total,
       coalesce(footer_total = records, false) AS total_ok,
       count(record) FILTER (fields < width) AS short_records, count(record) FILTER (fields > width) AS long_records,
       count(record) - count(DISTINCT record) AS repeated_records
FROM (
    SELECT *, len({csv_fields_sql("line", ",", False)}) AS fields, max(fields) FILTER (line_no = 1) OVER file AS width,
           if(line_no > 1 AND line_no < max(line_no) OVER file, line, NULL) AS record
    FROM report_lines WHERE feed IN ('delivery', 'delivery_split') WINDOW file AS (PARTITION BY file_path)
) GROUP BY file_path
"""

REPORT_HEAD_TAIL = """
SELECT file_path, side,
       (row_number() OVER (PARTITION BY file_path, side ORDER BY if(side = 'head', line_no, -line_no)))::INTEGER
           AS place,
       line_no, line
FROM (SELECT *, unnest(['head', 'tail']) AS side FROM report_lines WHERE line_no > 1)
QUALIFY place <= 5
"""

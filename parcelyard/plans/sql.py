"""DuckDB SQL fragments shared by the domain-specific ``sql`` modules."""


def parse_timestamp_sql(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END"


def parse_staged_time_sql(expr: str) -> str:
    return parse_timestamp_sql(f"left({expr}, 19)")


def parse_report_time_sql(expr: str) -> str:
    pattern = r"\d{1,2}-[A-Za-z]{3}-\d{4} \d{1,2}:\d\d"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_strptime({expr}, '%d-%b-%Y %H:%M') END"


def parse_integer_sql(expr: str, data_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast({expr} AS {data_type}) END"


def days(start: str, end: str) -> str:
    return f"(({end})::DATE - ({start})::DATE)::INTEGER"


def sheet(name: str, /, **positions: int) -> str:
    columns = ", ".join(
        f"cells[{position}] AS {column}" for column, position in positions.items()
    )
    return f"(SELECT {columns} FROM sheet_rows WHERE sheet = '{name}' AND row_no > 1)"


def csv_fields_sql(line: str, separator: str, skip_leading_spaces: bool = True) -> str:
    pattern = f"""{" *" if skip_leading_spaces else ""}("(?:[^"]|"")*"|[^{separator}]*){separator}"""
    return f"""list_transform(
        regexp_extract_all({line} || '{separator}', '{pattern}', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END)"""


DISTINCT_PARCELS = "(SELECT DISTINCT * FROM parcels)"

TIMED_SCAN_VERSIONS = f"""(
    SELECT * FROM (SELECT *, {parse_staged_time_sql("history_created_at")} AS scanned_at FROM piece_scans)
    WHERE scanned_at IS NOT NULL
)"""

CURRENT_SCANS = f"""(
    SELECT * FROM (
        SELECT *, {parse_staged_time_sql("history_created_at")} AS scanned_at FROM piece_scans
        QUALIFY row_number() OVER (PARTITION BY history_id ORDER BY loaded_at DESC) = 1
    ) WHERE scanned_at IS NOT NULL
)"""

SOURCE_GROUP = """
    CASE WHEN source IN ('BUKALAPAK', 'TOKOPEDIA') THEN 'MARKETPLACE'
         WHEN source = 'CORPORATE' THEN 'CORPORATE' ELSE 'RETAIL' END"""

CLOSED_STATUSES = "('POD', 'CNX', 'POX', 'CANX', 'SCRAP', 'RTS', 'CODREJ')"

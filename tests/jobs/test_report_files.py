"""Test jobs that turn landed files into output files and tables. All reports and their defects are synthetic."""

import json
from datetime import date, datetime
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from parcelyard.plans import reports, shipments, tracking
from parcelyard.plans.reports.landing import latest_files
from parcelyard.sinks.table import Table
from parcelyard.sources.landing import list_files
from tests.support import (
    assert_rows_equal,
    read_csv_rows,
    stop_at_commit,
    write_text,
    write_warehouse,
)


@pytest.fixture
def folders(tmp_path):
    return lambda *names: [str(tmp_path / name) for name in names]


@pytest.fixture
def quarantined(spark, tmp_path):
    return (
        lambda: Table(spark, f"{tmp_path}/quarantine/records")
        .read()
        .select("reason", "line")
    )


def test_booking_report_writes_working_and_archive_copies_with_extra_columns(
    spark, tmp_path, folders, quarantined
):
    def run_report(files):
        landing_dir = write_text(tmp_path / "landing", files)
        reports.run_booking_report(
            spark, landing_dir, *folders("working", "archive", "quarantine")
        )

    run_report({"2021-11-01/20211101_a_booking.csv": "STT No.\nold\n"})
    new_files = {
        "2021-11-02/20211102_a_booking.csv": 'Note 1,STT No.,STTDate\n"x\ny\\t", 007,4-oct-2021 9:05\n1,2,3,4\n',
        "2021-11-02/20211102_b_booking.csv": "Address,Address 1\nhere,there\n",
        "notes/20211103_a_booking.csv": "STT No.\nnot in a dated folder\n",
    }
    run_report(new_files)
    run_report(new_files)
    for folder in ("working", "archive"):
        (old_row,), (new_row,) = (
            read_csv_rows(tmp_path / folder / f"2021-11-0{day}") for day in (1, 2)
        )
        assert old_row["sttno"] == "old"
        non_empty_fields = {name: value for name, value in new_row.items() if value}
        assert non_empty_fields == {
            "created_at": "2021-11-02",
            "sttno": "007",
            "sttdate": "04/10/21 09.05",
            "note": "xy",
        }
    assert_rows_equal(
        quarantined(),
        [("too_many_fields", "1,2,3,4"), ("colliding_column_names", "here,there")],
    )


@pytest.mark.parametrize("padding", [0, 10_000], ids=["kilobytes", "20 megabytes"])
def test_only_record_with_unclosed_quote_is_quarantined_at_any_file_size(
    spark, tmp_path, folders, quarantined, padding
):
    unquoted_lines = "".join(f"w{n},{'x' * padding}\n" for n in range(2000))
    files = {
        "2021-11-02/20211102_a_booking.csv": f'STT No.,Commodity\nbad,"stray\n{unquoted_lines}quoted,"a, b"\nlong,"c\nd"\n',
        "2021-11-02/20211102_b_booking.csv": "STT No.\nclean\n",
    }
    job_paths = write_text(tmp_path / "landing", files), *folders(
        "working", "archive", "quarantine"
    )
    waybills = [*(f"w{n}" for n in range(2000)), "quoted", "long", "clean"]
    assert_rows_equal(
        reports.run_booking_report(spark, *job_paths).select("sttno"), zip(waybills)
    )
    assert_rows_equal(quarantined(), [("unclosed_quote", 'bad,"stray')])


def test_archived_record_boundaries_are_preserved_regardless_of_quoting(
    spark, tmp_path
):
    lines = [
        '\ufeff"header',
        *(key + ";" * 15 for key in ("a", '"stray', "b", '12"', '"c;d"')),
    ]
    path = "shipment_dump/2021-11-01/20211101_a.csv"
    rows = [
        {"feed": "shipment_dump", "file_path": path, "line_no": n, "line": line}
        for n, line in enumerate(lines, 1)
    ]
    warehouse = write_warehouse(tmp_path, report_lines=rows)
    staged_df = shipments.shipment_stage_load(spark, warehouse)
    assert_rows_equal(
        staged_df.select("shipment_id"), zip(["a", '"stray', "b", '12"', "c;d"])
    )
    assert_rows_equal(
        reports.latest_report_file(spark, warehouse).select("records", "header"),
        [(5, lines[0])],
    )


def test_booking_report_quarantines_too_many_columns_and_preserves_source_created_at(
    spark, tmp_path, folders, quarantined
):
    files = {
        "2021-11-02/20211102_a_booking.csv": "STT No.,Created_At\nw,yesterday\n",
        "2021-11-02/20211102_b_booking.csv": ",".join(
            f"c{n}".replace("1", "i") for n in range(2500)
        )
        + "\nwide\n",
    }
    reports.run_booking_report(
        spark,
        write_text(tmp_path / "landing", files),
        *folders("working", "b", "quarantine"),
    )
    (row,) = read_csv_rows(tmp_path / "working")
    assert (len(row), row["created_at"], row["created_at_1"]) == (
        17,
        "2021-11-02",
        "yesterday",
    )
    assert_rows_equal(quarantined(), [("too_many_columns", "wide")])


def test_empty_corrected_delivery_report_removes_previous_rows(
    spark, tmp_path, folders
):
    for text in ("STT No.\nw\nTotal,1\n", "STT No.\nTotal,0\n"):
        landing_dir = write_text(
            tmp_path / "landing", {"2021-11-01/20211101_a.csv": text}
        )
        reports.run_delivery_report(
            spark, landing_dir, *folders("exports", "table", "quarantine")
        )
    assert_rows_equal(Table(spark, f"{tmp_path}/table").read(), [])


def test_delivery_report_drops_footer_and_loads_idempotently(
    spark, tmp_path, folders, quarantined
):
    for day in (1, 2, 2):
        text = f'STT No.,Origin\nw{day},"a\tb\n"\n1,2,3\nlooks,real\n'
        landing_dir = write_text(
            tmp_path / "landing", {f"2021-11-0{day}/2021110{day}_a_status.csv": text}
        )
        reports.run_delivery_report(
            spark, landing_dir, *folders("exports", "table", "quarantine")
        )
    loaded_df = (
        Table(spark, f"{tmp_path}/table").read().select("created_at", "sttno", "origin")
    )
    assert_rows_equal(
        loaded_df,
        [(date(2021, 11, 1), "w1", "a\tb\n"), (date(2021, 11, 2), "w2", "a\tb\n")],
    )
    assert [row["sttno"] for row in read_csv_rows(tmp_path / "exports")] == ["w2"]
    assert_rows_equal(quarantined(), [("too_many_fields", "1,2,3")] * 2)


def test_late_delivery_report_does_not_overwrite_other_reports_for_same_date(
    spark, tmp_path, folders
):
    for path, waybill in [
        ("2021-11-01/20211101_a.csv", "on time"),
        ("2021-11-02/20211101_b.csv", "late"),
    ]:
        landing_dir = write_text(
            tmp_path / "landing", {path: f"STT No.\n{waybill}\nTotal,1\n"}
        )
        reports.run_delivery_report(
            spark, landing_dir, *folders("exports", "table", "quarantine")
        )
    assert_rows_equal(
        Table(spark, f"{tmp_path}/table").read().select("sttno"),
        [("on time",), ("late",)],
    )


def test_parts_merge_preserves_headers_per_report_and_drops_footers(
    spark, tmp_path, folders, quarantined
):
    files = {
        "20211101_a_pod2.csv": "STT No.,Booking ID,Product\n1,A\\tB,A\\tB\n1,2,3,4\nTotal,2\n",
        "20211101_a_pod10.csv": 'Extra,STT No.\n" x,y",2\nTotal,1\n',
        "20211101_b_pod1.csv": "Origin\nTotal,0\n",
        "nodate_pod1.csv": "STT No.\n3\nTotal,1\n",
    }
    for _ in range(2):
        reports.run_parts_merge(
            spark,
            write_text(tmp_path / "parts", files),
            *folders("landing", "quarantine"),
        )
    landing_dir = tmp_path / "landing"
    assert {
        str(path.relative_to(landing_dir)): path.read_text()
        for path in landing_dir.rglob("*.csv")
    } == {
        "2021-11-01/20211101_a_podv1.csv": 'STT No.,Booking ID,Product,Extra\n1,AtB,AB,\n2,,," x,y"\n',
        "2021-11-01/20211101_b_podv1.csv": "Origin\n",
        "_undated/nodate_podv1.csv": "STT No.\n3\n",
    }
    assert_rows_equal(quarantined(), [("too_many_fields", "1,2,3,4")])


def test_redelivered_part_replaces_previous_version_by_file_name(
    spark, tmp_path, folders, quarantined
):
    waybill_by_path = {
        "2021-11-01/20211101_a_pod1.csv": "first try",
        "2021-11-02/20211101_a_pod1.csv": "late",
        "2021-11-02/20211101_a_pod3.csv.tmp": "unfinished",
        "20211101_a_pod2.csv": "w",
    }
    files = {
        path: f"STT No.\n{waybill}\nTotal,1"
        for path, waybill in waybill_by_path.items()
    }
    job_paths = write_text(tmp_path / "parts", files), *folders("landing", "quarantine")
    assert_rows_equal(
        reports.run_parts_merge(spark, *job_paths).select("sttno"),
        zip(waybill_by_path.values()),
    )
    for day in (1, 2):
        reports.run_parts_merge(
            spark, *job_paths, [date(2021, 11, day)], skip_leftovers=True
        )
    assert [path.read_text() for path in (tmp_path / "landing").rglob("*.csv")] == [
        "STT No.\nlate\nw\n"
    ]
    assert_rows_equal(
        quarantined(), [("sent_again", "first try"), ("not_a_csv_file", "unfinished")]
    )


def test_delivery_parts_load_is_incremental_and_recovers_from_interruption(
    spark, tmp_path, folders, monkeypatch
):
    files = {
        "20211101_a_pod1.csv": "STT No.,Origin\nkept,1\nreplaced,1\n,1\nTotal,3\n",
        "2021-11-02/20211102_a_pod1.csv": "STT No.,Origin\n,2\nreplaced,2\nTotal,2\n",
    }
    job_paths = write_text(tmp_path / "parts", files), *folders(
        "landing", "exports", "table", "quarantine"
    )
    reports.run_delivery_parts_load(spark, *job_paths, [date(2021, 11, 1)])
    with stop_at_commit(monkeypatch, 2):
        reports.run_delivery_parts_load(spark, *job_paths, [date(2021, 11, 2)])
    for _ in range(2):
        reports.run_delivery_parts_load(spark, *job_paths, [date(2021, 11, 2)])
    loaded_df = Table(spark, f"{tmp_path}/table").read().select("sttno", "origin")
    assert_rows_equal(
        loaded_df, [("kept", "1"), ("replaced", "2"), (None, "1"), (None, "2")]
    )


def test_complaint_files_are_archived_by_month_of_first_dated_ticket(
    spark, tmp_path, folders
):
    header = "Ticket ID;From;Created Date\n"
    files = {
        "2021-11-01/20211101_a.csv": f'{header}t1;"A\nB";soon\nt2;C;31-Oct-2021 9:05\nt3;D;01-Nov-2021 10:00\n',
        "2021-11-01/20211101_b.csv": f"{header}t4;E;02-Oct-2021 10:00\n",
        "2021-11-02/20211102_a.csv": f"{header}t5\n",
    }
    job_paths = write_text(tmp_path / "landing", files), *folders(
        "working", "archive", "quarantine"
    )
    for day in (2, 3, 3):
        reports.run_complaints_report(spark, *job_paths, date(2021, 11, day))
    assert (
        len(read_csv_rows(tmp_path / "working"))
        == len(read_csv_rows(tmp_path / "archive" / "2021-11-02"))
        == 5
    )
    get_ticket_fields = itemgetter("ticket_id", "cl_from", "created_date")
    tickets_by_archive = {
        path.name.removeprefix("archive_name="): sorted(
            map(get_ticket_fields, read_csv_rows(path))
        )
        for path in (tmp_path / "archive" / "2021-11-03").glob("*.csv")
    }
    october_tickets = [
        ("t1", "A\nB", ""),
        ("t2", "C", "2021-10-31 09:05"),
        ("t3", "D", "2021-11-01 10:00"),
    ]
    assert tickets_by_archive == {
        "complaints_2021-10.csv": [*october_tickets, ("t4", "E", "2021-10-02 10:00")],
        "complaints_undated.csv": [("t5", "", "")],
    }


def test_ticket_with_corrected_month_is_archived_once(spark, tmp_path, folders):
    for created_date in ("31-Oct-2021 9:05", "01-Nov-2021 9:05"):
        landing_dir = write_text(
            tmp_path / "landing",
            {"a.csv": f"Ticket ID;Created Date\nt1;{created_date}\n"},
        )
        reports.run_complaints_report(
            spark,
            landing_dir,
            *folders("working", "archive", "quarantine"),
            date(2021, 11, 2),
        )
    assert [row["created_date"] for row in read_csv_rows(tmp_path / "archive")] == [
        "2021-11-01 09:05"
    ]


def test_landing_overwrites_individual_files_and_separates_undated_files(
    spark, tmp_path
):
    def run_landing(run_name, files):
        rows = [
            {
                "file_path": path,
                "line_no": line_no,
                "line": line,
                "landed_at": datetime(2021, 11, day),
            }
            for day, (path, lines) in enumerate(files.items(), 1)
            for line_no, line in enumerate(lines, 1)
        ]
        return reports.run_report_landing(
            spark,
            write_warehouse(tmp_path / run_name, report_lines=rows),
            str(landing_dir),
        )

    landing_dir = tmp_path / "landing"
    run_landing(
        "first",
        {
            "feed/20211101_a.csv": ["h", "kept"],
            "feed/20211102_a.csv": ["h", "old", "old"],
        },
    )
    redelivered_files = {
        "feed/y/20211102_a.csv": ["h", "superseded"],
        "feed/x/20211102_a.csv": ["h", "new"],
    }
    manifest_df = run_landing(
        "second", {**redelivered_files, "feed/20211131_a.csv": ["h"]}
    )
    assert {
        str(path.relative_to(landing_dir)): path.read_text()
        for path in landing_dir.rglob("*.csv")
    } == {
        "feed/2021-11-01/20211101_a.csv": "h\nkept\n",
        "feed/2021-11-02/20211102_a.csv": "h\nnew\n",
        "_undated/feed/20211131_a.csv": "h\n",
    }
    assert_rows_equal(
        manifest_df.filter("landing_path IS NULL").select("file_name"),
        [("20211131_a.csv",)],
    )
    latest_df = latest_files(spark, str(landing_dir)).select(
        "file_path", "records", "header"
    )
    assert_rows_equal(latest_df, [("feed/2021-11-02/20211102_a.csv", 1, "h")])


def test_latest_report_is_selected_from_full_listing_and_read_from_file(
    spark, tmp_path, monkeypatch
):
    files = {
        "booking/2021-11-01/20211101_a.csv": ["h", "old"],
        "booking/2021-11-02/20211102_a.csv": [
            "h",
            'a,"open',
            "",
            'shut",b',
            '"two\nlines"',
        ],
        "headless/2021-11-02/20211102_a.csv": [None, "x"],
        "marked/2021-11-02/20211102_a.csv": ["\ufeffh", "x"],
        "stray/2021-11-02/20211102_a.csv": ['h;"i', 'x"'],
    }
    rows = [
        {
            "file_path": path,
            "feed": path.split("/")[0],
            "line_no": line_no,
            "line": line,
        }
        for path, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]
    listed_paths = []

    def latest_files_spy(spark, landing_dir):
        listed_paths.extend(
            row.file_path for row in list_files(spark, landing_dir).collect()
        )
        return latest_files(spark, landing_dir)

    monkeypatch.setattr(
        "parcelyard.plans.reports.landing.latest_files", latest_files_spy
    )
    latest_df = reports.latest_report_file(
        spark, write_warehouse(tmp_path / "warehouse", report_lines=rows)
    )
    assert sorted(listed_paths) == list(files)
    expected = [(path, len(lines) - 1, lines[0]) for path, lines in files.items()][1:]
    assert_rows_equal(latest_df.select("file_path", "records", "header"), expected)


def test_backfill_key_list_has_waybill_as_first_column(spark, warehouse, tmp_path):
    keys_df = tracking.run_backfill_key_list(spark, warehouse, str(tmp_path))
    written_rows = read_csv_rows(tmp_path)
    assert list(written_rows[0]) == ["sttno", "reason", "file_path"]
    assert_rows_equal(keys_df, [row.values() for row in written_rows])


def test_restarted_backfill_requests_only_keys_without_valid_response(
    spark, tmp_path, monkeypatch
):
    valid_body = json.dumps(
        {
            "stts": [
                {
                    "origin": "AAA",
                    "history": [{"status_code": "BKD"}, {"status_code": "POD"}],
                }
            ]
        }
    )
    bodies = {
        "a": valid_body,
        "cut": valid_body[:-3],
        "empty": '{"stts": []}',
        "silent": '{"stts": [{}]}',
        "z": valid_body,
    }
    responses_df = spark.createDataFrame(bodies.items(), "key string, body string")
    keys_per_call = []

    def fake_lookup(keys_df):
        keys_per_call.append({row.key for row in keys_df.collect()})
        return keys_df.join(responses_df, "key", "left").withColumn(
            "error", F.when(F.isnull("body"), "timeout")
        )

    def run_backfill(**options):
        tracking.run_tracking_backfill(
            spark, keys_dir, fake_lookup, f"{tmp_path}/store", **options
        )

    key_files = {
        "1.csv": "sttno\n a\n\ncut\ndown\n",
        "2.csv": "sttno\nempty\nsilent\na\nz",
    }
    keys_dir = write_text(tmp_path / "keys", key_files)
    with stop_at_commit(monkeypatch, 2):
        run_backfill(keys_per_wave=3)
    run_backfill()
    run_backfill(folder_per_batch=True)
    assert keys_per_call[0] and keys_per_call[2] == ({*bodies} - keys_per_call[0]) | {
        "down",
        "cut",
    }
    assert keys_per_call[3] == {"down", "cut"}

    events_by_batch = {
        batch_dir.name: sorted(
            map(
                itemgetter("key_no", "sttno", "origin", "status_code"),
                read_csv_rows(batch_dir),
            )
        )
        for batch_dir in (tmp_path / "store" / "events").glob("batch=*")
    }
    expected_keys = {
        "batch=1": ("1", "a"),
        "batch=3": ("6", "a"),
        "batch=4": ("7", "z"),
    }
    assert events_by_batch == {
        batch: [(*key, "AAA", "BKD"), (*key, "AAA", "POD")]
        for batch, key in expected_keys.items()
    }
    failure_reasons = {
        row["sttno"]: row["reason"]
        for row in read_csv_rows(tmp_path / "store" / "unanswered")
    }
    assert failure_reasons == {
        "cut": "invalid_json",
        "down": "no_answer",
        "empty": "no_parcel",
        "silent": "no_history",
    }

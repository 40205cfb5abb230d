from datetime import date, datetime

import pytest

from parcelyard import catalog
from parcelyard.cli import build_parser, execute
from parcelyard.plans.retrieval.embedding import INSTRUCTED_ENCODER
from tests.support import assert_matches_sql, load_report_sql


@pytest.fixture
def command(spark):
    return lambda command_line: execute(
        spark, build_parser().parse_args(command_line.split())
    )


def test_every_job_and_report_has_help(capsys):
    parser = build_parser()
    commands = [("run", name.removeprefix("run_")) for name in catalog.jobs()]
    for group, name in commands + [("report", name) for name in catalog.reports()]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([group, name, "--help"])
        assert f"parcelyard {group} {name}" in capsys.readouterr().out


def test_options_are_converted_to_parameter_types():
    def parse(command_line):
        return build_parser().parse_args(command_line.split())

    path_options = "--warehouse w --dumps d --staging s --target t --quarantine q"
    shipment_args = parse(
        f"run shipment_mart {path_options} --dates 2021-11-01 2021-11-02 --boolean-flags"
    )
    assert (shipment_args.dates, shipment_args.boolean_flags) == (
        [date(2021, 11, 1), date(2021, 11, 2)],
        True,
    )
    sla_args = parse(
        "run sla_mart --warehouse w --target t --run-time 2021-11-16T01:30+07:00"
    )
    assert (sla_args.run_time, sla_args.lookback_days) == (
        datetime(2021, 11, 15, 18, 30),
        30,
    )
    load_args = parse(
        "run piece_history_load --staged s --target t --quarantine q --loads-before 2021-11-15T18:30Z"
    )
    assert load_args.loads_before == datetime(2021, 11, 16, 1, 30)
    encoder_path = "parcelyard.plans.retrieval.embedding:INSTRUCTED_ENCODER"
    embedding_args = parse(
        f"run passage_embedding --warehouse w --target t --encoders {encoder_path}"
    )
    assert embedding_args.encoders == [INSTRUCTED_ENCODER]


def test_job_output_can_be_compacted_and_exported_to_parquet(
    spark, warehouse, tmp_path, command, capsys
):
    command(
        f"run sla_mart --warehouse {warehouse} --target {tmp_path}/mart --run-time 2021-11-15T18:30"
    )
    command(f"table compact --path {tmp_path}/mart --keys stt_no")
    command(f"table read --path {tmp_path}/mart --save-to {tmp_path}/copy")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/copy"), warehouse, load_report_sql()["sla_mart"]
    )
    command(f"table unused_files --path {tmp_path}/mart")
    assert capsys.readouterr().out.startswith(f"{tmp_path}/mart/data/")


def test_report_output_preserves_sort_order(warehouse, command, capsys):
    command(f"report load_reconciliation --warehouse {warehouse} --run-date 2021-10-02")
    output = capsys.readouterr().out
    assert "2021-10-03" not in output and output.index("2021-10-02") < output.index(
        "2021-10-01"
    )

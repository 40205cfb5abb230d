from datetime import date

import pytest

from parcelyard.functions import text
from parcelyard.functions.casts import fails_cast, strict_cast
from parcelyard.functions.documents import (
    extract_first_json_object,
    object_fields,
    valid_json,
)
from tests.support import assert_maps


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_cast_rejects_values_accepted_by_plain_cast(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid_integers = {"01": 1, " -20 ": -20, "+3": 3, str(2**63 - 1): 2**63 - 1}
    invalid_integers = dict.fromkeys(
        ["1.0", "1e3", "\t7", "7\n", str(2**63), "N/A", "", None]
    )
    assert_maps(
        spark,
        lambda value: strict_cast(value, "bigint"),
        valid_integers | invalid_integers,
    )
    valid_doubles = {"0.5": 0.5, " 20 ": 20.0, "-.5": -0.5, "1e3": 1000.0}
    invalid_doubles = dict.fromkeys(
        ["12,5", "NaN", "Infinity", "1e999", "5d", "0x1p3", "3 kg", ""]
    )
    assert_maps(
        spark,
        lambda value: strict_cast(value, "double"),
        valid_doubles | invalid_doubles,
    )


def test_missing_values_are_not_cast_failures(spark):
    cases = {
        "1": False,
        "": False,
        "  ": False,
        None: False,
        "x": True,
        "3000000000": True,
    }
    assert_maps(spark, lambda value: fails_cast(value, "int"), cases)


def test_scrubbing_removes_raw_and_escaped_control_characters(spark):
    cases = {
        "A\\tB": "AB",
        "A\tB\r\nC": "ABC",
        "A\\\\nB": "A\\B",
        "\\\tt": "\\t",
        "C:\\x ": "C:\\x ",
    }
    assert_maps(spark, text.scrub_control_characters, cases)


def test_staged_text_converts_blanks_to_null_and_replaces_invalid_bytes(spark):
    assert_maps(
        spark,
        text.staged_text,
        {" \t\r\n": None, "": None, " 007 ": " 007 ", "a\ufffdb": "a?b"},
    )


def test_clean_headers(spark):
    cases = {
        "STT No.": "sttno",
        "Tax-10%": "tax0",
        "Address 1": "address",
        "1.": "",
        "tax0": "tax0",
    }
    assert_maps(spark, text.clean_header, cases)


def test_extracts_dates_from_paths(spark):
    day = date(2021, 11, 8)
    file_cases = {
        "feed/2020-01-01/20211108_a_b.csv": day,
        "20211131_a.csv": None,
        "2021118_a.csv": None,
        "a.csv": None,
    }
    assert_maps(spark, text.file_date, file_cases)
    assert_maps(
        spark,
        text.folder_date,
        {"feed/2021-11-08/x.csv": day, "2021-11-08/x": day, "2021-11-08.csv": None},
    )


def test_valid_json_requires_a_single_complete_value(spark):
    valid = ['{"a": [1, {"b": null}]}', ' {"a": 1, "a": 2} ', "[]", "null"]
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}, {}',
        '{"a": 1}}',
        "{'a': 1}",
        '{"a": NaN}',
        "<html>",
        "",
        None,
    ]
    assert_maps(
        spark, valid_json, {body: body for body in valid} | dict.fromkeys(invalid)
    )


def test_extract_first_json_object_requires_array_starting_with_object(spark):
    invalid = [
        '{"l": []}',
        '{"l": [5, {}]}',
        '{"l": ["{}"]}',
        '{"l": {"a": 1}}',
        '{"l": "[{}]"}',
        '[{"l": [{}]}]',
    ]
    cases = {'{"l": [ {"a": 1}, 5]}': '{"a":1}'} | dict.fromkeys(invalid)
    assert_maps(spark, lambda body: extract_first_json_object(body, "l"), cases)


def test_object_fields_preserves_order_and_nulls_non_string_values(spark):
    fields = [("z", " é "), ("a.b", None), ("é", None), ("m", None)]
    cases = {
        r'{"z": " \u00e9 ", "a.b": 1, "\u00e9": null, "m": ["x"]}': [
            {"name": n, "text": t} for n, t in fields
        ]
    }
    assert_maps(spark, object_fields, cases)

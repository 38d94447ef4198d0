"""Tests for parsing raw log lines. The malformed lines are synthetic."""

import gzip

import pytest

from decoylens.errors import MissingInputError
from decoylens.operators import parsing
from decoylens.sources import raw_logs
from tests.awkward_capture import MALFORMED_LINES
from tests.support import assert_rows, at, make_input_df, make_shipment


def make_lines_df(spark, lines):
    return make_input_df(spark, "log_lines", make_shipment(lines))


@pytest.mark.parametrize("fields", [[], ["eventid"], ["dst_port", "src_ip"]])
def test_event_requires_single_valid_json_object_regardless_of_selected_fields(
    spark, fields
):
    valid_lines = [
        "{}",
        ' \t{"eventid": "x"} ',
        '{"a": {"b": [1, {"c": null}]}}',
        '{"unreadable": "x"}',
    ]
    adversarial_lines = ['{},{"_seal":0}]}', '{}],"x":[{}', '{"src_ip": "\\q,"a":1}']
    adversarial_lines += ['{"a": NaN}', '{"a": 1,}']
    parsed = parsing.parse_lines(
        make_lines_df(spark, valid_lines + MALFORMED_LINES + adversarial_lines), fields
    )
    assert_rows(
        parsed.filter("is_event").select("line"), [[line] for line in valid_lines]
    )


def test_non_int32_port_is_null_without_affecting_other_fields(spark):
    ports = {"80": 80, "-1": -1, "2147483647": 2**31 - 1}
    ports |= dict.fromkeys(
        ['"80"', '"oops"', "80.0", "8e1", "2147483648", "true", "[80]", "null"]
    )
    lines = [
        f'{{"eventid": "a", "dst_port": {port}, "session": "z"}}' for port in ports
    ]
    events = parsing.parse_events(make_lines_df(spark, lines))
    expected = [
        (line_no, "a", port, "z") for line_no, port in enumerate(ports.values(), 1)
    ]
    assert_rows(events.select("line_no", "eventid", "dst_port", "session"), expected)


def test_non_string_values_in_string_fields_are_preserved_as_json(spark):
    line = '{"username":7, "password":"007", "input":{"z":[1],"a":true}, "message":"\\u00e9\\n"}'
    events = parsing.parse_events(make_lines_df(spark, [line]))
    expected = [("7", "007", '{"z":[1],"a":true}', "é\n")]
    assert_rows(events.select("username", "password", "input", "message"), expected)


def test_files_with_different_schemas_load_as_one_table(spark, tmp_path):
    (tmp_path / "2025-03-03.json").write_text(
        '{"eventid": "a", "src_ip": "x"}\n{"eventid": "cu'
    )
    with gzip.open(tmp_path / "2025-03-04.json.gz", "wt") as gzip_file:
        gzip_file.write(
            '{"eventid": "a", "src_ip": "x"}\r\n\n{"eventid": "b", "size": 5}\n'
        )

    parsed = parsing.parse_events(raw_logs.read_lines(spark, f"{tmp_path}/*.json*"))
    assert_rows(
        parsed.select("eventid", "src_ip"), [("a", "x"), ("a", "x"), ("b", None)]
    )
    inferred = raw_logs.read_json_with_inferred_schema(spark, str(tmp_path)).select(
        "eventid", "size"
    )
    assert_rows(inferred, [("a", None), ("a", None), ("b", 5), (None, None)])


def test_missing_log_error_includes_path(spark, tmp_path):
    with pytest.raises(MissingInputError, match="Raw log not found: .*absent.json"):
        raw_logs.read_lines(spark, str(tmp_path / "absent.json"))


def test_infer_schema_detects_type_drift(spark):
    rows = make_shipment(
        [{"size": 1, "tags": None}, {"size": 2.5, "tags": [{"inner": 1}]}]
    )
    rows += make_shipment([{"size": "3"}, "[1]"], sensor="b", shipped_at=at(days=1))
    assert_rows(
        parsing.infer_schema(make_input_df(spark, "log_lines", rows)),
        [
            ("size", "number", 2, 1, at(), True),
            ("size", "string", 1, 1, at(days=1), True),
            ("tags", "null", 1, 1, at(), False),
            ("tags", "array", 1, 1, at(), False),
        ],
    )

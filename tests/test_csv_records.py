"""Tests for strict CSV parsing. Malformed lines are synthetic."""

import random
from datetime import datetime
from decimal import Decimal

from spokework.functions import csv_records as csv
from spokework.schemas import STRING, make_schema
from tests.support import make_df


def parse_lines(spark, lines, **field_types):
    lines_df = make_df(
        spark, make_schema(line_text=STRING), ({"line_text": line} for line in lines)
    )
    return {
        row[0]: tuple(row[1:])
        for row in csv.parse_records(lines_df, field_types).collect()
    }


def reference_parse_fields(line):
    """Parse a line into fields one character at a time, returning None for invalid quoting."""
    fields, value, state = [], "", "start"
    for char in line + ",":
        if state == "quoted":
            value, state = (value, "closed") if char == '"' else (value + char, state)
        elif char == ",":
            fields.append(None if state == "start" or value == r"\N" else value)
            value, state = "", "start"
        elif char == '"' and state != "bare":
            value = value + ('"' if state == "closed" else "")
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            value, state = value + char, "bare"
    return fields if state == "start" else None


def test_random_lines_match_reference_parser(spark):
    rng = random.Random(1)
    tokens = [*'""",,,', '","', r"\N", *"a #'\\\0\r\té😀\ufeff\uffff"]
    lines = {"".join(rng.choices(tokens, k=rng.randint(0, 9))) for _ in range(60_000)}
    parsed = parse_lines(spark, lines, a=csv.TEXT, b=csv.TEXT, c=csv.TEXT)
    for line, (*values, reason) in parsed.items():
        expected_fields = reference_parse_fields(line)
        if expected_fields is None:
            assert reason == "quoting", line
        elif len(expected_fields) != 3:
            assert reason == "field_count", line
        else:
            assert (values, reason) == (expected_fields, None), line
    assert sum(row[-1] is None for row in parsed.values()) > 1000


def test_parses_valid_timestamps_and_rejects_invalid(spark):
    valid_cases = {
        "2013-07-01 00:00:00": datetime(2013, 7, 1),
        '"2018-01-01 13:50:57.4340"': datetime(2018, 1, 1, 13, 50, 57, 434000),
        "2015-03-08 02:30:00": datetime(2015, 3, 8, 2, 30),
        "9/1/2014 00:00:25": datetime(2014, 9, 1, 0, 0, 25),
        "09/01/2014 0:01": datetime(2014, 9, 1, 0, 1),
        r"\N": None,
    }
    invalid_lines = [
        *(
            "2015-02-30 10:00:00",
            "2015-01-01 24:00:00",
            "2015-01-01 10:00:60",
            "2015-01-01",
        ),
        *("2015-01-01T10:00:00", "2015-01-01 10:00:00.1234567", " 2015-01-01 10:00:00"),
        *("0000-01-01 10:00:00", "13/1/2014 0:01", "9/1/14 0:01", '""', "NULL"),
    ]
    expected = {line: (timestamp, None) for line, timestamp in valid_cases.items()}
    expected |= {line: (None, "time") for line in invalid_lines}
    assert parse_lines(spark, expected, at=csv.TIME) == expected


def test_parses_valid_numbers_and_rejects_invalid(spark):
    field_types = {
        "real": csv.DOUBLE,
        "degrees": csv.COORDINATE,
        "whole": csv.LONG,
        "year": csv.INT_TEXT,
    }
    valid_cases = {
        '-1.5,"40.12345678901234565",007,1985.5': (
            -1.5,
            Decimal("40.1234567890123457"),
            7,
            "1985.5",
        ),
        r',\N,"\N",NULL': (None, None, None, "NULL"),
        '0,0,0,""': (0, 0, 0, ""),
    }
    invalid_lines = [
        *(
            "1e3,,,",
            "+1,,,",
            ".5,,,",
            "5.,,,",
            " 1,,,",
            "NaN,,,",
            '"",,,',
            "NULL,,,",
            "١,,,",
        ),
        *(
            "9" * 400 + ",,,",
            ",10000,,",
            ",,1.0,",
            ",,9223372036854775808,",
            ",,,2147483647.5",
        ),
    ]
    parsed = parse_lines(spark, [*valid_cases, *invalid_lines], **field_types)
    assert {line: parsed[line] for line in valid_cases} == {
        k: (*v, None) for k, v in valid_cases.items()
    }
    assert {parsed[line][-1] for line in invalid_lines} == {"number"}


def test_reports_first_applicable_rejection_reason(spark):
    expected_reasons = {
        'soon,"x': "quoting",
        "soon,x,y": "field_count",
        "": "field_count",
        "soon,x": "time",
        "2015-02-30 10:00:00,x": "time",
        "2015-02-28 10:00:00,x": "number",
    }
    parsed = parse_lines(spark, expected_reasons, at=csv.TIME, amount=csv.DOUBLE)
    assert {line: row[-1] for line, row in parsed.items()} == expected_reasons


def test_long_lines_are_not_truncated(spark):
    text = 'a"b,' * 200_000
    long_field_line = '"' + text.replace('"', '""') + '",x'
    many_fields_line = '"a",' * 200_000
    parsed = parse_lines(
        spark, [long_field_line, many_fields_line], a=csv.TEXT, b=csv.TEXT
    )
    assert parsed[long_field_line] == (text, "x", None)
    assert parsed[many_fields_line][-1] == "field_count"

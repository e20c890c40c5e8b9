"""Column expressions, value by value. The damaged texts are made up for the tests."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    TimestampType,
)

from lakeflume.functions import json_text, parsing, text
from lakeflume.plans.athletes import add_normalized_measures
from lakeflume.plans.deliveries import get_rejection_reason
from lakeflume.schemas import build_string_schema
from tests.support import assert_same_rows, create_df, settings


def check(spark, column_fn, cases: dict):
    input_df = create_df(spark, "given string", [(value,) for value in cases])
    assert_same_rows(input_df.select("given", column_fn(F.col("given"))), cases.items())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_number_accepts_only_decimal_literals_and_special_values(spark, ansi):
    numbers = {
        "180": 180.0,
        " 180\t": 180.0,
        "1.8e2": 180.0,
        "-1": -1.0,
        "+.5": 0.5,
        "7.": 7.0,
    }
    special = {
        "NaN": math.nan,
        "nan": math.nan,
        "-INF": -math.inf,
        "Infinity": math.inf,
    }
    invalid = dict.fromkeys(
        [None, "", "70-75", "70,5", "180 cm", "70d", "0x10", ".", "\u00a01"]
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        check(spark, parsing.to_number, numbers | special | invalid)


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            IntegerType(),
            {"+7": 7, "2147483647": 2**31 - 1, "2147483648": None, "7.0": None},
        ),
        (LongType(), {"-9223372036854775808": -(2**63), "9223372036854775808": None}),
        (BooleanType(), {"True": True, "FALSE": False, "yes": None, "1": None}),
        (
            DateType(),
            {"1984-03-07": date(1984, 3, 7), "1984": None, "1984-02-30": None},
        ),
        (
            TimestampType(),
            {
                "2025-03-03T04:27:30.800Z": datetime(2025, 3, 3, 4, 27, 30, 800_000),
                "2025-03-03T06:00:00+02:00": datetime(2025, 3, 3, 4),
                "2025-03-03 04:00:00": datetime(2025, 3, 3, 4),
                "2025": None,
            },
        ),
    ],
)
def test_parse_returns_null_for_values_invalid_for_type(spark, data_type, cases):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        check(spark, lambda column: parsing.parse(column, data_type), cases)


def test_clean_text_lowercases_unicode_and_trims_only_spaces(spark):
    cases = {
        " A b ": "a b",
        "\tA\u00a0": "\ta\u00a0",
        "  ": "",
        "ΟΔΟΣ": "οδος",
        None: None,
    }
    check(spark, text.clean_text, cases)


def test_unwrap_by_stripping_removes_backslashes_and_one_quote_per_end(spark):
    cases = {
        r'"{\"a\":1}"': '{"a":1}',
        r"a\tb": "atb",
        '""x""': '"x"',
        'x"': "x",
        '"': "",
    }
    check(spark, json_text.unwrap_by_stripping, cases)


def test_unwrap_exactly_preserves_escapes(spark):
    cases = {
        r'"{\"a\":\"\\t\"}"': r'{"a":"\t"}',
        r'{"a":"\""}': r'{"a":"\""}',
        '"{': None,
    }
    check(spark, json_text.unwrap_exactly, cases)


def test_is_json_object_accepts_only_well_formed_objects(spark):
    valid = ["{}", ' {"a":[1]} ', '{"broken":"yes"}']
    invalid = [
        None,
        "",
        " ",
        "null",
        "7",
        "[]",
        "[{}]",
        '{"a":1',
        '{"a":1,}',
        '{"a":"raw\ttab"}',
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    check(spark, json_text.is_json_object, cases)


def test_rejection_reason_is_first_failed_check(spark):
    schema = build_string_schema(["name", "athlete_id", "note"])
    cases = {
        "a,1,b": None,
        r'"a, \"b\"",-1,': None,
        ',"9223372036854775807",': None,
        '"' + "x," * 100_000 + '",1,': None,
        " \t": "blank",
        'a"b,1': "bad_quoting",
        '"a""b",1,c': "bad_quoting",
        r'"a\",1,c': "bad_quoting",
        '"a,1",c': "too_few_fields",
        "a,x,c,": "too_many_fields",
        "a,,c": "bad_athlete_id",
        "a, 1,c": "bad_athlete_id",
        "a,9223372036854775808,c": "bad_athlete_id",
    }
    check(spark, lambda line: get_rejection_reason(line, schema), cases)


def test_malformed_measures_are_normalized_or_set_to_null(spark):
    cases = [
        ("180 CM", "70kg", 180.0, 70.0),
        ("1,75", "70,5", 175.0, 70.5),
        ("1.5-2", "68, 72", 175.0, 70.0),
        ("2.5", "25", 250.0, 25.0),
        ("2.6", "24.9", None, None),
        ("180 kg", "70 - 75", None, None),
        ("NaN", None, None, None),
    ]
    input_df = create_df(
        spark, "height string, weight string", [case[:2] for case in cases]
    )
    assert_same_rows(add_normalized_measures(input_df), cases)

"""Tests for parsing and arithmetic edge cases, with ANSI mode on and off."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from epiloom.functions.arithmetic import rounded_ratio
from epiloom.functions.parsing import (
    parse_finite_number,
    extract_year_month,
    parse_run_date,
    parse_iso_date,
    parse_long,
)
from epiloom.functions.strict_json import is_valid_json, parse_json_as
from epiloom.operators.columns import typed
from tests.support import create_dataframe, session_settings


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "legacy"])
def ansi_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def evaluate_expression(spark, expression, inputs) -> dict:
    return dict(
        create_dataframe(spark, [(text,) for text in inputs], "text string")
        .select("text", expression)
        .collect()
    )


def test_parse_finite_number_returns_null_for_invalid_or_non_finite_input(spark):
    valid = {
        "12.0": 12.0,
        " 5 ": 5.0,
        "1.25E7": 1.25e7,
        "-.5": -0.5,
        "+3.": 3.0,
        "1e-999": 0.0,
        "1.7e308": 1.7e308,
    }
    invalid = [
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "n/a",
        "1,250.0",
        "1d",
        "0x1p3",
        "\t5",
        "5\n",
        ".",
        "٣",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate_expression(spark, parse_finite_number("text"), expected) == expected


def test_parse_iso_date_requires_valid_date_in_exact_format(spark):
    invalid = [None, "", "2021-02-29", "2021-3-7", "07.03.2021", "2021/03/07"]
    invalid += ["2021-03-07 ", "2021-03-07\n", "0000-01-01"]
    expected = {"2020-02-29": date(2020, 2, 29)} | dict.fromkeys(invalid)
    assert evaluate_expression(spark, parse_iso_date("text"), expected) == expected


def test_parse_long_truncates_decimals_and_returns_null_on_overflow(spark):
    expected = {
        "12.9": 12,
        "-12.9": -12,
        " 7 ": 7,
        "1.2E3": 1200,
        "9223372036854775807": 2**63 - 1,
    }
    expected |= dict.fromkeys(["9223372036854775808", "1e30", "many", "\t7", None])
    assert evaluate_expression(spark, parse_long("text"), expected) == expected


def test_extract_year_month_falls_back_to_undated_partition(spark):
    expected = {"2021-05-03": "2021-05", "2021-02-30": "2021-02"}
    expected |= dict.fromkeys(["2021-13-01", "a/b", None], "undated")
    assert evaluate_expression(spark, extract_year_month("text"), expected) == expected


def test_strict_cast_raises_on_invalid_values_but_allows_nulls(spark):
    df = create_dataframe(spark, [("1.5",), (None,), ("abc",)], "new_cases string")
    assert [row.new_cases for row in typed(df.limit(2), strict=True).collect()] == [
        1.5,
        None,
    ]
    with pytest.raises(Exception, match="bad new_cases: abc"):
        typed(df, strict=True).collect()


@pytest.mark.parametrize("longest_variant_text", [0, 1000])
def test_is_valid_json_requires_exactly_one_value(
    spark, monkeypatch, longest_variant_text
):
    monkeypatch.setattr(
        "epiloom.functions.strict_json.LONGEST_VARIANT_TEXT", longest_variant_text
    )
    # Intentionally malformed JSON.
    malformed = ['{"a": 1', '{"a": 1} x', '{"a": 1}]', '{"a": 1}, 2']
    malformed += ["{'a': 1}", '{"a": NaN}', '{"a": 1,}', " ", "", None]
    malformed += [
        '{"a":{"location":"X"}},"end of text"] <html> junk',
        '{}, "skipped": 1',
        '1},{"marker":"x"}] junk',
    ]
    expected = dict.fromkeys(["{}", " [] ", "null", '"x"', "7"], True) | dict.fromkeys(
        malformed, False
    )
    assert evaluate_expression(spark, is_valid_json("text"), expected) == expected


def test_parse_json_as_returns_null_on_schema_mismatch(spark):
    expected = {
        '{"a": "x", "A": null}': {"a": "x", "A": None},
        "{}": {},
        "[]": None,
        '"{}"': None,
        "null": None,
    }
    assert (
        evaluate_expression(
            spark, parse_json_as("text", "map<string, string>"), expected
        )
        == expected
    )


def test_rounded_ratio_handles_zeros_and_nulls(spark):
    expected = {
        (1.0, 0.0): 0.0,
        (-1.0, 0.0): 0.0,
        (0.0, 0.0): None,
        (None, 0.0): None,
        (1.0, None): None,
    }
    expected |= {
        (1e308, 1e-9): 0.0,
        (0.000005, 1.0): 0.0,
        (0.000015, 1.0): 0.00002,
        (-1.0, 3.0): -0.33333,
    }
    df = create_dataframe(
        spark, [*expected, (-1e-9, 1.0)], "a double, b double"
    ).select("*", rounded_ratio("a", "b"))
    actual = {(a, b): ratio for a, b, ratio in df.collect()}
    assert math.copysign(1, actual.pop((-1e-9, 1.0))) == 1
    assert actual == expected


def test_rounded_ratio_matches_numpy_rounding(spark):
    ties_df = spark.range(1, 20_000).select(
        ((col("id") + 0.5) / 1e5).alias("a"), lit(1.0).alias("b")
    )
    actual = ties_df.select("a", rounded_ratio("a", "b").alias("ratio")).toArrow()
    assert np.array_equal(
        actual["ratio"].to_numpy(), np.round(actual["a"].to_numpy(), 5)
    )


def test_parse_run_date_allows_missing_leading_zeros():
    assert (
        parse_run_date("2021-5-5") == parse_run_date("2021-05-05") == date(2021, 5, 5)
    )
    for text in [
        "",
        "05.05.2021",
        "2021-02-30",
        "2021-05-06 ",
        "21-5-5",
        "2021-05-06\n",
    ]:
        with pytest.raises(ValueError):
            parse_run_date(text)

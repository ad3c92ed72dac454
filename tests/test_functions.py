"""Check column expressions against plain Python equivalents. All malformed inputs are synthetic."""

from __future__ import annotations

import csv
import hashlib
import io
import math
import random
import re
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest

from tarn.functions import numbers
from tarn.functions.csv_text import empty_as_null, is_csv_record, split_csv_record
from tarn.functions.keys import record_key, register_sql_functions, strict_record_key
from tarn.functions.sql_text import literal, quoted
from tarn.functions.times import EPOCH, utc_date
from tests.odd_tables import INVALID_NUMBERS, EDGE_CASE_NUMBERS, EDGE_CASE_TEXTS
from tests.support import day, make_df, collect_rows

A, B = numbers.Number("a"), numbers.Number("b")


def evaluate(spark, expression: str, texts) -> list:
    df = make_df(spark, "text string", [(text,) for text in texts])
    return [row[0] for row in collect_rows(df.selectExpr(expression))]


def round_half_away_from_zero(value: Fraction, places: int) -> float:
    return (
        math.copysign(math.floor(abs(value) * 10**places + Fraction(1, 2)), value)
        / 10**places
    )


def test_parses_only_valid_decimal_numbers(spark):
    short_texts = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product("05.e+- d", repeat=length)
    ]
    texts = [
        *short_texts,
        *INVALID_NUMBERS,
        *EDGE_CASE_NUMBERS,
        "1e999",
        "9" * 400,
        "1e21",
        "1e-9",
        "0.004999999996",
        "5e-00300",
    ]
    number_pattern = re.compile(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    )
    numeric_texts = [
        (
            text
            if text and number_pattern.fullmatch(text) and math.isfinite(float(text))
            else None
        )
        for text in texts
    ]
    df = make_df(spark, "text string", [(text,) for text in texts])
    parsed = collect_rows(
        df.selectExpr(*numbers.select_number("text", "x"), numbers.double("text")).drop(
            "_x_real"
        )
    )
    assert [
        exact if fallback is None else Decimal(repr(fallback))
        for exact, fallback, _ in parsed
    ] == [text and Decimal(text) for text in numeric_texts]
    assert [double_value for *_, double_value in parsed] == [
        text and float(text) for text in numeric_texts
    ]


def test_products_and_ratios_are_exact(spark):
    rng = random.Random(1)
    pairs = [
        [Decimal(rng.randint(-(10**14), 10**14)).scaleb(-8) for _ in "ab"]
        for _ in range(300)
    ]
    pairs += [
        [Decimal(a), Decimal(b)]
        for a, b in (("5.35", 2), ("-0.25", 2), ("1.00999999", 2), (1, 3))
    ]
    result_df = make_df(
        spark, f"a {numbers.DECIMAL_TYPE}, b {numbers.DECIMAL_TYPE}", pairs
    ).selectExpr(
        *numbers.product(A, B).select_as("product"),
        numbers.round_double(numbers.quotient(A, B)),
        numbers.rounded_percent(A, B),
    )
    ratios = [Fraction(a) / Fraction(b) for a, b in pairs]
    expected = [
        (
            a * b,
            None,
            round_half_away_from_zero(ratio, 2),
            round_half_away_from_zero(100 * ratio, 2),
        )
        for (a, b), ratio in zip(pairs, ratios)
    ]
    assert collect_rows(result_df) == expected


def test_ratio_of_means_is_exact_and_handles_trillion_row_counts(spark):
    groups = [
        ("0.84999999", 1, "3", 3),
        ("0.85", 1, "3", 3),
        ("1", 1, "0", 2),
        ("2e14", 10**12, "6e14", 2 * 10**12),
    ]
    rows = [(Decimal(a), m, Decimal(b), n) for a, m, b, n in groups]
    sums_df = make_df(
        spark, "a decimal(38, 8), m bigint, b decimal(38, 8), n bigint", rows
    )
    percentages = collect_rows(
        sums_df.selectExpr(numbers.quotient(A, B, 100, ("m", "n")))
    )
    assert percentages == [(84.999,), (85.0,), (None,), (pytest.approx(200 / 3),)]


def test_magnitude_bucket_is_monotonic(spark):
    texts = [
        "-1e300",
        "-1e19",
        "-5",
        "-0.00000001",
        "0",
        "1e-300",
        "0.00000001",
        "1",
        "1.001",
        "1e19",
        "1e308",
        None,
    ]
    buckets = evaluate(spark, numbers.magnitude_bucket(numbers.double("text")), texts)
    assert buckets == sorted(buckets)


def test_csv_records_round_trip(spark):
    rng = random.Random(2)
    records = [rng.choices(EDGE_CASE_TEXTS, k=rng.randint(2, 6)) for _ in range(200)]

    def serialize_record(record):
        csv.writer(buffer := io.StringIO()).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    expected = [[field or None for field in record] for record in records]
    assert all(evaluate(spark, is_csv_record("text"), map(serialize_record, records)))
    assert (
        evaluate(
            spark,
            empty_as_null(split_csv_record("text")),
            map(serialize_record, records),
        )
        == expected
    )


def test_detects_malformed_csv_records(spark):
    malformed = [None, "", '"', 'a"b', '"a"b', ' "a"', 'a,"b', "a\nb", "a\r"]
    assert evaluate(spark, is_csv_record("text"), malformed) == [False] * len(malformed)


def test_record_keys_skip_nulls_unless_strict(spark):
    key_parts = [("é", None, "b"), ("é", "b", None), ("é|b", None, None)]
    df = make_df(spark, "a string, b string, c string", key_parts)
    default_keys, strict_keys = zip(
        *collect_rows(
            df.select(record_key("a", "b", "c"), strict_record_key("a", "b", "c"))
        )
    )
    assert set(default_keys) == {hashlib.md5("é|b".encode()).hexdigest()}
    assert len(set(strict_keys)) == 3


def test_sql_function_extracts_year_from_path(spark):
    register_sql_functions(spark)
    year_by_path = {
        "a/year=2013/x": 2013,
        "year=1999/year=2020/x": 2020,
        "2020/x": None,
        "year=20201/x": None,
        None: None,
    }
    assert evaluate(spark, "extract_year(text)", year_by_path) == list(
        year_by_path.values()
    )


def test_utc_date_uses_utc_day_boundaries(spark):
    timestamps = [
        (day(10),),
        (day(10) - timedelta(microseconds=1),),
        (EPOCH - timedelta(microseconds=1),),
    ]
    dates = collect_rows(
        make_df(spark, "at timestamp", timestamps).select(utc_date("at"))
    )
    assert dates == [(date(2025, 11, 10),), (date(2025, 11, 9),), (date(1969, 12, 31),)]


def test_escapes_special_characters_in_identifiers_and_literals(spark):
    text = "it's a `b`.c \\ d"
    df = spark.range(1).selectExpr(f"{literal(text)} AS {quoted(text)}")
    assert (df.columns, collect_rows(df)) == ([text], [(text,)])

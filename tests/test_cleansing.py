"""Column rules of the silver layer on edge values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from vaultline.functions import cleansing as C


def _apply(spark, rule, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(rule(F.col("v")).alias("r")).collect()]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1.005", 1.0),
        ("1.015", 1.01),
        ("2.675", 2.68),
        ("-0.004", 0.0),
        ("-3.10", -3.1),
        ("7e2", 700.0),
        ("12_345", 12345.0),
        (" 12.5 ", 12.5),
        ("0000012.50", 12.5),
        ("100.004", 100.0),
        ("1,5", None),
        ("12.5 USD", None),
        ("none", None),
        ("1d", None),
        ("2.5f", None),
        ("0x1p3", None),
        ("_12", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_rounded(spark, text, expected):
    (got,) = _apply(spark, C.parse_rounded, [text])
    assert got == expected


def test_parse_keeps_nan_and_infinity(spark):
    got = _apply(spark, C.parse_rounded, ["NaN", "inf", "-Infinity"])
    assert math.isnan(got[0])
    assert got[1] == math.inf and got[2] == -math.inf


def test_negative_zero_rounds_to_zero(spark):
    (got,) = _apply(spark, C.parse_rounded, ["-0.004"])
    assert got == 0.0 and math.copysign(1.0, got) == 1.0


def test_round_keeps_huge_magnitudes(spark):
    got = _apply(spark, C.round_half_away, [1e300, 1.23456e15, -1e308], "double")
    assert got == [1e300, 1.23456e15, -1e308]


def test_fill_zero_replaces_only_missing(spark):
    got = _apply(spark, lambda c: C.fill_zero(C.parse_rounded(c)), ["none", None, "3.333", "NaN"])
    assert got[:3] == [0.0, 0.0, 3.33] and math.isnan(got[3])


def test_trim_removes_unicode_spaces_but_not_tabs(spark):
    values = ["　 0xAbC ", "\t0xabc ", " x ", "   ", None, "a b"]
    assert _apply(spark, C.trim_spaces, values) == ["0xAbC", "\t0xabc", "x", "", None, "a b"]


def test_upper_trim_uses_full_case_mapping(spark):
    values = [" purchase ", "straße", "europe\t", "Sale"]
    assert _apply(spark, C.upper_trim, values) == ["PURCHASE", "STRASSE", "EUROPE\t", "SALE"]


def test_region_rule_strips_digits_after_trim(spark):
    values = ["asia 2", "europe1", "12", " north america ", "١asia", None]
    assert _apply(spark, C.region_rule, values) == ["ASIA ", "EUROPE", "", "NORTH AMERICA", "١ASIA", None]


def test_region_rule_ignores_input_case(spark):
    values = ["AfRiCa 3", "africa 3", "AFRICA 3"]
    assert len(set(_apply(spark, C.region_rule, values))) == 1


def test_to_text_keeps_numeric_looking_text(spark):
    assert _apply(spark, C.to_text, ["172.160", " 10.0", None]) == ["172.160", " 10.0", None]


def test_epoch_seconds_to_utc(spark):
    got = spark.createDataFrame([(1704067200,), (None,)], "v bigint").select(
        F.date_format(C.epoch_to_timestamp(F.col("v")), "yyyy-MM-dd HH:mm:ss").alias("t")
    )
    assert [r.t for r in got.collect()] == ["2024-01-01 00:00:00", None]


def test_epoch_milliseconds_read_as_seconds(spark):
    got = spark.createDataFrame([(1704067200123,)], "v bigint").select(
        F.year(C.epoch_to_timestamp(F.col("v"))).alias("y")
    )
    assert got.collect()[0].y > 50000


def test_label_blank(spark):
    assert _apply(spark, C.label_blank, ["", " ", "UNKNOWN", None, "ASIA"]) == [
        "UNKNOWN",
        " ",
        "UNKNOWN",
        None,
        "ASIA",
    ]

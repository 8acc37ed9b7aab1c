"""Gold summaries and the ordering operators on small hand-built silver tables."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from vaultline.operators.ranking import _sorted_by_range, latest_per_key, number_rows, rank_within_key, top_k
from vaultline.plans import gold
from vaultline.schema import CONTRACT_COLUMNS, SILVER_SCHEMA

UTC = dt.timezone.utc


def _t(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


def silver(spark, rows):
    """Silver rows from dicts; unnamed columns are null."""
    full = [tuple(r.get(c) for c in CONTRACT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, SILVER_SCHEMA)


def test_risk_by_region_groups_before_labelling(spark):
    df = silver(
        spark,
        [
            {"location_region": "ASIA", "risk_score": 40.0},
            {"location_region": "ASIA", "risk_score": None},
            {"location_region": "ASIA ", "risk_score": 90.0},
            {"location_region": "", "risk_score": 10.0},
            {"location_region": "UNKNOWN", "risk_score": 20.0},
            {"location_region": "EUROPE", "risk_score": None},
            {"location_region": None, "risk_score": 99.0},
        ],
    )
    got = [tuple(r) for r in gold.risk_by_region(df).orderBy("position").collect()]
    assert got == [
        (1, "ASIA ", 90.0, 1),
        (2, "ASIA", 40.0, 2),
        (3, "UNKNOWN", 20.0, 1),
        (4, "UNKNOWN", 10.0, 1),
        (5, "EUROPE", None, 1),
    ]


def test_risk_by_region_rounds_the_mean_and_breaks_ties_by_region(spark):
    df = silver(
        spark,
        [
            {"location_region": "B", "risk_score": 1.0},
            {"location_region": "B", "risk_score": 1.02},
            {"location_region": "A", "risk_score": 1.02},
            {"location_region": "A", "risk_score": 1.0},
        ],
    )
    got = [tuple(r) for r in gold.risk_by_region(df).orderBy("position").collect()]
    assert got == [(1, "A", 1.01, 2), (2, "B", 1.01, 2)]


def test_top_latest_sales_filters_sales_first(spark):
    rows = [
        # r1: its newest row is a transfer, which must not hide its latest sale.
        {"receiving_address": "r1", "transaction_type": "SALE", "amount": 50.0, "timestamp": _t(1)},
        {"receiving_address": "r1", "transaction_type": "TRANSFER", "amount": 999.0, "timestamp": _t(5)},
        # r2: latest sale is small although an older sale is large.
        {"receiving_address": "r2", "transaction_type": "SALE", "amount": 900.0, "timestamp": _t(1)},
        {"receiving_address": "r2", "transaction_type": "SALE", "amount": 5.0, "timestamp": _t(2)},
        # r3: two sales at the same time; the larger amount wins.
        {"receiving_address": "r3", "transaction_type": "SALE", "amount": 70.0, "timestamp": _t(3)},
        {"receiving_address": "r3", "transaction_type": "SALE", "amount": 80.0, "timestamp": _t(3)},
        # null receivers form one receiver.
        {"receiving_address": None, "transaction_type": "SALE", "amount": 60.0, "timestamp": _t(4)},
        {"receiving_address": None, "transaction_type": "SALE", "amount": 1.0, "timestamp": _t(3)},
        {"receiving_address": "r4", "transaction_type": "sale", "amount": 1e6, "timestamp": _t(9)},
    ]
    got = [tuple(r) for r in gold.top_latest_sales(silver(spark, rows)).orderBy("position").collect()]
    assert [(p, a, amt) for p, a, amt, _ in got] == [(1, "r3", 80.0), (2, None, 60.0), (3, "r1", 50.0)]


def test_top_latest_sales_nan_is_largest_and_ties_by_receiver(spark):
    rows = [
        {"receiving_address": "b", "transaction_type": "SALE", "amount": 10.0, "timestamp": _t(1)},
        {"receiving_address": "a", "transaction_type": "SALE", "amount": 10.0, "timestamp": _t(1)},
        {"receiving_address": "c", "transaction_type": "SALE", "amount": float("nan"), "timestamp": _t(1)},
        {"receiving_address": None, "transaction_type": "SALE", "amount": 10.0, "timestamp": _t(1)},
    ]
    got = gold.top_latest_sales(silver(spark, rows)).orderBy("position").collect()
    assert got[0].receiving_address == "c" and math.isnan(got[0].amount)
    assert [r.receiving_address for r in got[1:]] == ["a", "b"]


def test_latest_per_key_prefers_timestamps_over_nulls(spark):
    df = spark.createDataFrame(
        [("k", None, 5.0), ("k", _t(1), 1.0), ("j", None, 2.0)], "k string, t timestamp, v double"
    )
    got = {r.k: (r.t, r.v) for r in latest_per_key(df, "k", ["t", "v"], ["k", "t", "v"]).collect()}
    assert got["k"][1] == 1.0 and got["j"] == (None, 2.0)


def test_top_k_never_returns_more_than_k_on_ties(spark):
    df = spark.createDataFrame([(5.0,)] * 6 + [(1.0,)], "v double")
    got = top_k(df, [F.col("v").desc()], 3).collect()
    assert sorted(r.position for r in got) == [1, 2, 3] and {r.v for r in got} == {5.0}


def _skewed(spark, n=4000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.4 else (None if rng.random() < 0.05 else f"k{rng.randrange(200)}")
        rows.append((key, rng.randrange(50), float(rng.randrange(10)), i))
    return spark.createDataFrame(rows, "k string, t int, v double, id int")


def test_rank_within_key_matches_row_number(spark):
    df = _skewed(spark)
    order = [F.col("t").desc(), F.col("v").desc()]
    got = rank_within_key(df, "k", order, name="r", partitions=16)
    expected = df.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    # Ranks are unique per key, run 1..n without gaps, and agree with row_number up to ties.
    summary = got.groupBy("k").agg(F.count("*").alias("n"), F.countDistinct("r").alias("d"), F.max("r").alias("m"))
    assert summary.where((F.col("n") != F.col("d")) | (F.col("n") != F.col("m"))).count() == 0
    key = ["k", "t", "v", "r"]
    assert sorted(map(tuple, got.select(*key).collect()), key=str) == sorted(
        map(tuple, expected.select(*key).collect()), key=str
    )


def test_rank_within_key_splits_a_hot_key(spark):
    df = _skewed(spark)
    sort = [F.col("k").asc_nulls_first(), F.col("t").desc()]
    tagged = _sorted_by_range(df, sort, 16)
    # The hot key holds 40% of the rows and spreads over several range partitions.
    assert tagged.where(F.col("k") == "hot").select("__part").distinct().count() >= 4
    got = rank_within_key(df, "k", [F.col("t").desc()], name="r", partitions=16)
    assert got.where(F.col("k") == "hot").agg(F.max("r")).first()[0] == df.where(F.col("k") == "hot").count()


def test_number_rows_matches_a_global_row_number(spark):
    df = _skewed(spark)
    order = [F.col("v").desc(), F.col("t").asc(), F.col("id").asc()]
    got = number_rows(df, order, "pos", partitions=8).select("id", "pos")
    expected = df.select("id", F.row_number().over(Window.orderBy(*order)).alias("pos"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_rank_within_key_carries_far_future_times(spark):
    # Epoch milliseconds read as seconds give times near the year 56,000.
    df = spark.createDataFrame(
        [("a", 1704067200123), ("a", 1704067200), ("b", 1704067300)], "k string, s bigint"
    ).select("k", F.timestamp_seconds("s").alias("t"))
    got = rank_within_key(df, "k", [F.col("t").desc()], name="r", partitions=2)
    assert sorted((r.k, r.r) for r in got.select("k", "r").collect()) == [("a", 1), ("a", 2), ("b", 1)]
    years = {r.r: r.y for r in got.where(F.col("k") == "a").select("r", F.year("t").alias("y")).collect()}
    assert years[1] > 50000 and years[2] == 2024


def test_numbering_is_gapless_with_columns_outside_the_order(spark):
    rows = spark.range(20_000).selectExpr("id % 977 as score", "id as region", "id * 3 as total")
    numbered = number_rows(rows, [F.desc("score"), F.asc("region")], partitions=16)
    found = numbered.select("position", "total").toPandas()
    assert sorted(found["position"]) == list(range(1, 20_001))


def test_numbering_needs_a_checkpoint_folder(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "getCheckpointDir", lambda self: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        number_rows(spark.range(3), [F.col("id")])

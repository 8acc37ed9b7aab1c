"""Histories, bursts, drift, repairs, traits and the anomaly model against direct counts."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import arrow_rows, df_rows, same_rows
from vaultline import jobs
from vaultline import jobs_sql as SQL
from vaultline.operators.timelines import with_neighbours, with_past, with_series
from vaultline.plans import behaviour, drift, repair, traits
from vaultline.schema import CONTRACT_COLUMNS, SILVER_SCHEMA

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def silver(spark, rows):
    """Silver rows from dicts; unnamed columns are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in CONTRACT_COLUMNS) for r in rows], SILVER_SCHEMA)


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("txn_landing", "landing_files"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return folder, con


def _rounded(rows):
    return [tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row) for row in rows]


@pytest.mark.parametrize(("job", "sql"), [(jobs.sale_history, SQL.SALE_HISTORY_SQL), (jobs.wallet_bursts, SQL.WALLET_BURSTS_SQL)])
def test_jobs_equal_their_sql(spark, tables, job, sql):
    folder, con = tables
    assert same_rows(_rounded(df_rows(job(spark, folder))), _rounded(arrow_rows(con.sql(sql).to_arrow_table())))


def test_drift_is_within_a_hundredth_of_the_exact_distance(spark, tables):
    folder, con = tables
    found = drift.delivery_drift(jobs.file_summaries(spark, folder), jobs.landing_files(spark, folder)).collect()
    exact = {row[:2]: row[2:] for row in con.sql(SQL.DELIVERY_DRIFT_SQL).fetchall()}
    assert len(found) == len(exact)
    for r in found:
        own, earlier, distance = exact[r.src_file, r.column_name]
        assert (r.value_count, r.earlier_count) == (own, earlier)
        assert (r.distance is None) == (distance is None) and (distance is None or abs(r.distance - distance) < 0.01)


def test_a_shifted_file_has_drifted_and_a_normal_one_has_not(spark):
    rng = random.Random(4)
    rows = [(f, rng.gauss(50 + shift, 10), None, 3, None if f == "c" else 5) for f, shift in (("a", 0), ("b", 0), ("c", 8)) for _ in range(2000)]
    rows += [("b", float("nan"), float("inf"), 3, 5)]
    table = spark.createDataFrame(rows, "src_file string, amount double, risk_score double, login_frequency long, session_duration long")
    files = spark.createDataFrame([("c", START + dt.timedelta(2)), ("a", START), ("b", START + dt.timedelta(1))], "file_name string, arrived_at timestamp")
    got = {(r.src_file, r.column_name): r.drifted for r in drift.delivery_drift(drift.file_summaries(table), files).collect()}
    assert (got["a", "amount"], got["b", "amount"], got["c", "amount"]) == (None, False, True)
    assert (got["c", "login_frequency"], got["c", "session_duration"], got["c", "risk_score"]) == (False, None, None)


def test_a_busy_key_is_cut_into_spans_without_a_trace(spark):
    rng = random.Random(8)
    rows = [(rng.choice(["hot", "hot", "hot", "x", None]), START + dt.timedelta(seconds=60 * rng.randrange(3000)), rng.random()) for _ in range(600)]
    rows += [("hot", None, 1.0), ("hot", START - dt.timedelta(days=400), 0.5)]
    table = spark.createDataFrame(rows, "k string, t timestamp, v double")
    for span in (300, 3600, 10**9):
        got = with_past(table, "k", "t", {"n": F.col("v") > 0.5}, {"s": F.col("v")}, "last", span_seconds=span)
        for r in got.collect():
            past = [x for x in rows if r.k is not None and r.t is not None and x[0] == r.k and x[1] is not None and x[1] < r.t.replace(tzinfo=dt.timezone.utc)]
            assert (r.n, round(r.s, 9)) == (sum(x[2] > 0.5 for x in past), round(sum(x[2] for x in past), 9))
        series = with_series(table.where("k is not null"), ["k"], "t", 600, span_seconds=span)
        found = {(r.k, r.series): r.n for r in series.groupBy("k", "series").agg(F.count("*").alias("n")).collect()}
        want = {}
        for key in ("hot", "x"):
            times = sorted(x[1] for x in rows if x[0] == key and x[1] is not None)
            number = 0
            for before, now in zip([None, *times], times):
                number += before is None or (now - before).total_seconds() > 600
                want[key, number] = want.get((key, number), 0) + 1
        assert found == want


def test_bursts_may_run_over_midnight(spark):
    times = [START + dt.timedelta(hours=23, minutes=45 + 10 * i) for i in range(4)] + [START + dt.timedelta(days=3, minutes=m) for m in (0, 10, 21)]
    rows = [{"timestamp": t, "sending_address": "0xA", "receiving_address": r, "amount": 1.5} for t, r in zip(times, ["x", "x", "", None, "y", "y", "y"])]
    (burst,) = behaviour.payment_bursts(silver(spark, rows)).collect()
    assert (burst.wallet, burst.transaction_count, burst.total_amount, burst.receivers) == ("0xA", 4, 6.0, 1)


def test_planted_misspellings_are_mapped_and_unknown_values_left_alone(spark):
    want = {"EUROPE": (0, "EUROPE"), "EUROP": (1, "EUROPE"), " ASIA\t": (0, "ASIA"), "NORTH AMERCIA": (2, "NORTH AMERICA"), "XORTH AMERICA": (1, "NORTH AMERICA")}
    want |= {"": (4, None), "ATLANTIS": (6, None), "USOUTH AMERICA": (1, "SOUTH AMERICA"), "ASI": (1, "ASIA"), "AS": (2, None)}
    rows = silver(spark, [{"location_region": v, "age_group": "NWE"} for v in want] + [{"location_region": "EUROP"}, {}])
    got = {(r.column_name, r.value): (r.edits, r.repaired, r.row_count) for r in repair.category_repairs(rows).collect()}
    assert {v: got["location_region", v][:2] for v in want} == want
    assert got["location_region", "EUROP"][2] == 2 and got["age_group", "NWE"] == (2, None, 10)
    fixed = sorted((r.location_region or "-") for r in repair.repaired(rows).collect())
    assert fixed == sorted([(fix or v or "-") for v, (_, fix) in want.items()] + ["EUROPE", "-"])


def test_traits_equal_a_full_count(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        row = {"transaction_type": rng.choice(["SALE", "SALE", "SCAM"]), "anomaly": rng.choice(["HIGH_RISK", "LOW_RISK", None]), "age_group": rng.choice(["NEW", "OLD", "", None])}
        rows.append(row | {"login_frequency": rng.choice([1, 2, 3]), "receiving_address": rng.choice(["hot", f"0x{i}"]), "ip_prefix": "10.0"})
    sales = [(r["anomaly"] == "HIGH_RISK", [f"{c}={r[c]}" for c in traits.COLUMNS if r.get(c) not in (None, "")]) for r in rows if r["transaction_type"] == "SALE"]
    risky, counts = sum(h for h, _ in sales), {}
    for high, found in sales:
        for size in range(2, len(found) + 1):
            for s in itertools.combinations(found, size):
                a, b = counts.get(s, (0, 0))
                counts[s] = a + high, b + 1
    want = {s: (a, b, round(a / risky / (b / len(sales)), 9)) for s, (a, b) in counts.items() if a and 100 * a >= 2 * risky}
    got = {tuple(r.traits): (r.risky_count, r.sale_count, round(r.lift, 9)) for r in traits.risky_traits(silver(spark, rows)).collect()}
    assert got == want
    assert traits.risky_traits(silver(spark, rows[:0])).count() == 0


def test_rows_without_a_neighbour_are_left_out(spark):
    noon = START + dt.timedelta(hours=12)
    # a pair at the gap, one alone, two on either side of midnight, and another wallet between the first two
    at = {"a": [noon, noon + dt.timedelta(minutes=10), noon + dt.timedelta(minutes=21), START - dt.timedelta(minutes=4), START + dt.timedelta(minutes=4)]}
    at["b"] = [noon + dt.timedelta(minutes=5), None]
    rows = spark.createDataFrame([(w, t) for w, times in at.items() for t in times], "wallet string, at timestamp")
    kept = with_neighbours(rows, "wallet", "at", 600)
    assert kept.columns == ["wallet", "at"]
    left = rows.where("at is not null").exceptAll(kept).select("wallet", F.unix_timestamp("at")).collect()
    assert sorted(map(tuple, left)) == [("a", int(at["a"][2].timestamp())), ("b", int(at["b"][0].timestamp()))]


def test_a_past_is_summed_from_the_rows_before_columns_were_added(spark):
    rows = spark.createDataFrame([(k, START + dt.timedelta(hours=h)) for k in "ab" for h in range(0, 90, 7)], "wallet string, at timestamp")
    made = with_past(rows, "wallet", "at", {"first": F.col("wallet") == "a"}, {}, "first_last")
    plain, sourced = (with_past(made, "wallet", "at", {"second": F.lit(True)}, {}, "second_last", source=source) for source in (None, rows))
    assert same_rows(df_rows(plain), df_rows(sourced))
    spans = sourced._jdf.queryExecution().optimizedPlan().toString().count("Join Inner")
    assert spans < plain._jdf.queryExecution().optimizedPlan().toString().count("Join Inner")

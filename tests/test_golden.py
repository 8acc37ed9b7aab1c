"""Ten hand-written transactions through every layer, with exact expected rows in order.

The CSV below is made up for the test; each row pins one rule (see the comments).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vaultline.operators import quality as Q
from vaultline.plans import gold
from vaultline.plans.silver import cleanse
from vaultline.schema import CONTRACT_COLUMNS, to_bronze
from vaultline.sources.landing import read_landing_text

TINY = """timestamp,sending_address,receiving_address,amount,transaction_type,location_region,ip_prefix,login_frequency,session_duration,purchase_pattern,age_group,risk_score,anomaly
1700000000," s1 ",rA,9000,sale,Europe,192.168,3,40,focused,new,20,low
1700000100,s2," rA ",100.456," Sale ",europe1,172.160,4,50," random ",veteran,40.004,low
1700000200,s3,rA,7000,purchase,Asia,10.0,1,20,focused,new,90,high
1700000300,s4,rB,500,sale,0,10.0,2,30,random,new,55,medium
1700000300,s5,rB,600,sale,unknown,10.0,2,30,random,new,35,low
1700000400,s6,rC,none,sale,Asia 2,10.0,5,60,focused,veteran,none,low
1700000500,s7,rD,300,SALE,,10.0,6,70,focused,veteran,70,medium
1700000600,s8,,250,sale,Asia,10.0,7,80,random,new,100,high
1700000700,s9,rE,1.005,,Africa,10.0,8,90,random,new,0,low
1700000800,s10,rF,,scam,"  ",10.0,1,25,focused,new,45,medium
"""


@pytest.fixture()
def tiny(spark, tmp_path):
    root = tmp_path / "landing"
    root.mkdir()
    (root / "tiny.csv").write_text(TINY, encoding="utf-8")
    manifest = [{"file_name": "tiny.csv", "delimiter": ",", "header": list(CONTRACT_COLUMNS)}]
    return cleanse(to_bronze(read_landing_text(spark, str(root), manifest)))


def test_silver_values(tiny):
    rows = tiny.orderBy("sending_address").collect()
    by_sender = {r.sending_address: r for r in rows}
    expected = {
        "s1": (9000.0, "EUROPE", 20.0),
        "s2": (100.46, "EUROPE", 40.0),
        "s3": (7000.0, "ASIA", 90.0),
        "s4": (500.0, "", 55.0),
        "s5": (600.0, "UNKNOWN", 35.0),
        "s6": (0.0, "ASIA ", None),
        "s7": (300.0, None, 70.0),
        "s8": (250.0, "ASIA", 100.0),
        "s9": (1.0, "AFRICA", 0.0),
        "s10": (0.0, "", 45.0),
    }
    assert {k: (r.amount, r.location_region, r.risk_score) for k, r in by_sender.items()} == expected
    assert by_sender["s2"].ip_prefix == "172.160" and by_sender["s2"].receiving_address == "rA"
    assert by_sender["s2"].transaction_type == "SALE" and by_sender["s2"].purchase_pattern == "RANDOM"
    assert by_sender["s9"].transaction_type is None and by_sender["s8"].receiving_address is None


def test_default_metrics_all_pass(tiny):
    scores = Q.score(tiny, Q.default_suite())
    assert [s.metric for s in scores] == [10.0, 0.0, 0.0, 0.0, 0.0, 0.0, 50.56]
    assert all(s.status == Q.PASS for s in scores)


def test_regional_risk_in_order(tiny):
    got = [tuple(r) for r in gold.risk_by_region(tiny).orderBy("position").collect()]
    assert [r[1:] for r in got] == [
        ("ASIA", 95.0, 2),
        ("UNKNOWN", 50.0, 2),
        ("UNKNOWN", 35.0, 1),
        ("EUROPE", 30.0, 2),
        ("AFRICA", 0.0, 1),
        ("ASIA ", None, 1),
    ]


def test_top_latest_sales_in_order(tiny):
    got = gold.top_latest_sales(tiny).orderBy("position").collect()
    utc = dt.timezone.utc
    assert [(r.receiving_address, r.amount, r.timestamp.astimezone(utc)) for r in got] == [
        ("rB", 600.0, dt.datetime(2023, 11, 14, 22, 18, 20, tzinfo=utc)),
        ("rD", 300.0, dt.datetime(2023, 11, 14, 22, 21, 40, tzinfo=utc)),
        (None, 250.0, dt.datetime(2023, 11, 14, 22, 23, 20, tzinfo=utc)),
    ]


def _statuses(df):
    return [s.status for s in Q.score(df, Q.default_suite())]


def test_gate_on_no_rows(tiny):
    assert _statuses(tiny.limit(0)) == [Q.FAIL, Q.PASS, Q.PASS, Q.PASS, Q.PASS, Q.PASS, Q.FAIL]


def test_gate_on_dropped_risk_column(tiny):
    dropped = tiny.drop("risk_score")
    assert _statuses(dropped) == [Q.PASS] * 5 + [Q.ERROR, Q.ERROR]


def test_gate_on_unparsable_risk(tiny):
    none = tiny.withColumn("risk_score", F.lit(None).cast("double"))
    scores = Q.score(none, Q.default_suite())
    assert (scores[5].status, scores[6].status, scores[6].metric) == (Q.PASS, Q.FAIL, 0.0)


@pytest.mark.parametrize("risk, status", [(100.01, Q.FAIL), (100.0, Q.PASS)])
def test_gate_on_upper_risk_bound(tiny, risk, status):
    changed = tiny.withColumn(
        "risk_score", F.when(F.col("sending_address") == "s8", F.lit(risk)).otherwise(F.col("risk_score"))
    )
    assert _statuses(changed)[5] == status


@pytest.mark.parametrize("risk, status", [(60.01, Q.FAIL), (29.99, Q.FAIL), (60.0, Q.PASS), (30.0, Q.PASS)])
def test_gate_on_mean_bounds(tiny, risk, status):
    assert _statuses(tiny.withColumn("risk_score", F.lit(risk)))[6] == status


def test_gate_on_unknown_type_and_negative_amount(tiny):
    changed = tiny.withColumn(
        "transaction_type", F.when(F.col("sending_address") == "s1", "REFUND").otherwise(F.col("transaction_type"))
    ).withColumn("amount", F.when(F.col("sending_address") == "s2", -0.01).otherwise(F.col("amount")))
    assert _statuses(changed)[3:5] == [Q.FAIL, Q.FAIL]

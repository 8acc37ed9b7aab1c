"""Physical plans: silver is one narrow projection, gold reads only what it needs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from vaultline import jobs
from vaultline.plans import deliveries, gold
from vaultline.plans.silver import cleanse
from vaultline.schema import to_bronze


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_adds_no_shuffle_and_no_python(spark, data_root):
    silver = jobs.silver_rows(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(silver)
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_gold_reads_only_needed_columns_and_pushes_the_sale_filter(spark, data_root, tmp_path):
    path = str(tmp_path / "silver")
    jobs.silver_rows(spark, os.path.join(data_root, "sf0.001")).write.parquet(path)
    stored = spark.read.parquet(path)
    plan = _plan(gold.latest_sales(stored))
    assert "PushedFilters: [IsNotNull(transaction_type), EqualTo(transaction_type,SALE)]" in plan
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "location_region" not in scan and "risk_score" not in scan
    region_scan = [line for line in _plan(gold.region_risk(stored)).splitlines() if "FileScan" in line][0]
    assert "receiving_address" not in region_scan


def test_latest_sales_aggregate_partially_before_the_shuffle(spark, data_root):
    plan = _plan(jobs.latest_sale_per_receiver(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("HashAggregate") + plan.count("ObjectHashAggregate") + plan.count("SortAggregate") >= 2


def test_top_k_is_a_distributed_top_k(spark, data_root):
    plan = _plan(jobs.largest_sales(spark, os.path.join(data_root, "sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_bronze_then_silver_is_one_stage(spark):
    df = spark.createDataFrame([], "timestamp bigint").select(
        "timestamp", *[F.lit(None).cast("string").alias(c) for c in (
            "sending_address", "receiving_address", "amount", "transaction_type", "location_region",
            "ip_prefix", "purchase_pattern", "age_group", "risk_score", "anomaly")],
        F.lit(None).cast("bigint").alias("login_frequency"), F.lit(None).cast("bigint").alias("session_duration"),
    )
    assert "Exchange" not in _plan(cleanse(to_bronze(df)))


def test_repeated_lines_are_grouped_only_after_they_are_brought_together(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for df in (jobs.deduplicated_silver(spark, folder), deliveries.transactions_once(jobs.landing(spark, folder))):
        plan = _plan(df).splitlines()
        shuffle = next(i for i, line in enumerate(plan) if "Exchange hashpartitioning(timestamp" in line)
        assert not [line for line in plan[shuffle:] if "Aggregate(key" in line and "risk_score" in line]

"""Each job with a fixed result equals its DuckDB statement (or a brute-force scoring) over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from pyspark.sql import functions as F

from helpers import arrow_rows, df_rows, same_rows
from vaultline import jobs
from vaultline import jobs_sql as SQL
from vaultline.operators import quality as Q
from vaultline.plans.silver import cleanse
from vaultline.schema import to_bronze


def _profiles(spark, folder):
    profiles = jobs.wallet_profile(spark, folder)
    return profiles.withColumns({c: F.round(c, 4) for c in ("sent_amount", "received_amount")})


CASES = {
    "row_count": (jobs.row_count, SQL.ROW_COUNT_SQL),
    "null_timestamp_count": (jobs.null_timestamp_count, SQL.NULL_TIMESTAMP_COUNT_SQL),
    "null_amount_share": (jobs.null_amount_share, SQL.NULL_AMOUNT_SHARE_SQL),
    "unaccepted_type_count": (jobs.unaccepted_type_count, SQL.UNACCEPTED_TYPE_COUNT_SQL),
    "out_of_range_counts": (jobs.out_of_range_counts, SQL.OUT_OF_RANGE_COUNTS_SQL),
    "mean_risk": (jobs.mean_risk, SQL.MEAN_RISK_SQL),
    "region_risk": (jobs.region_risk, SQL.REGION_RISK_SQL),
    "sales": (jobs.sales, SQL.SALES_SQL),
    "regions_by_risk": (jobs.regions_by_risk, SQL.REGIONS_BY_RISK_SQL),
    "check_not_empty": (jobs.check_not_empty, SQL.CHECK_NOT_EMPTY_SQL),
    "check_not_null": (jobs.check_not_null, SQL.CHECK_NOT_NULL_SQL),
    "check_null_fraction": (jobs.check_null_fraction, SQL.CHECK_NULL_FRACTION_SQL),
    "check_accepted_values": (jobs.check_accepted_values, SQL.CHECK_ACCEPTED_VALUES_SQL),
    "check_non_negative": (jobs.check_non_negative, SQL.CHECK_NON_NEGATIVE_SQL),
    "check_range": (jobs.check_range, SQL.CHECK_RANGE_SQL),
    "check_mean_between": (jobs.check_mean_between, SQL.CHECK_MEAN_BETWEEN_SQL),
    "gate_failures": (jobs.gate_failures, SQL.GATE_FAILURES_SQL),
    "bronze_quality_report": (jobs.bronze_quality_report, SQL.BRONZE_QUALITY_REPORT_SQL),
    "contract_projection": (jobs.contract_projection, SQL.CONTRACT_PROJECTION_SQL),
    "event_times": (jobs.event_times, SQL.EVENT_TIMES_SQL),
    "trimmed_addresses": (jobs.trimmed_addresses, SQL.TRIMMED_ADDRESSES_SQL),
    "normalised_categories": (jobs.normalised_categories, SQL.NORMALISED_CATEGORIES_SQL),
    "cleansed_regions": (jobs.cleansed_regions, SQL.CLEANSED_REGIONS_SQL),
    "parsed_risk_scores": (jobs.parsed_risk_scores, SQL.PARSED_RISK_SCORES_SQL),
    "filled_amounts": (jobs.filled_amounts, SQL.FILLED_AMOUNTS_SQL),
    "ip_prefix_text": (jobs.ip_prefix_text, SQL.IP_PREFIX_TEXT_SQL),
    "labelled_regions": (jobs.labelled_regions, SQL.LABELLED_REGIONS_SQL),
    "silver_rows": (jobs.silver_rows, SQL.SILVER_ROWS_SQL),
    "risk_by_region": (jobs.risk_by_region, SQL.RISK_BY_REGION_SQL),
    "top_latest_sales": (jobs.top_latest_sales, SQL.TOP_LATEST_SALES_SQL),
    "raw_null_amounts": (jobs.raw_null_amounts, SQL.RAW_NULL_AMOUNTS_SQL),
    "latest_sale_per_receiver": (jobs.latest_sale_per_receiver, SQL.LATEST_SALE_PER_RECEIVER_SQL),
    "sale_recency": (jobs.sale_recency, SQL.SALE_RECENCY_SQL),
    "deduplicated_silver": (jobs.deduplicated_silver, SQL.DEDUPLICATED_SILVER_SQL),
    "late_rows_per_file": (jobs.late_rows_per_file, SQL.LATE_ROWS_PER_FILE_SQL),
    "repeated_lines_per_file": (jobs.repeated_lines_per_file, SQL.REPEATED_LINES_PER_FILE_SQL),
    "wallet_profile": (_profiles, SQL.WALLET_PROFILE_SQL),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("txn_landing", "landing_files", "landing_lines", "quality_checks"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("case", sorted(CASES))
def test_job_equals_sql(spark, tables, case):
    folder, con = tables
    job, sql = CASES[case]
    got = df_rows(job(spark, folder))
    expected = arrow_rows(con.sql(sql).to_arrow_table())
    assert same_rows(got, expected)


def test_top_three_sales_are_the_largest_amounts(spark, tables):
    folder, con = tables
    got = sorted((r.position, r.amount) for r in jobs.largest_sales(spark, folder).collect())
    expected = con.execute(
        SQL._WITH_SILVER + "SELECT amount FROM silver WHERE transaction_type = 'SALE' ORDER BY amount DESC LIMIT 3"
    ).fetchall()
    assert [a for _, a in got] == [a for (a,) in expected] and [p for p, _ in got] == [1, 2, 3][: len(got)]


def test_stored_suite_scores_every_check(spark, tables):
    folder, _ = tables
    report = jobs.suite_report(spark, folder).orderBy("check_id").collect()
    definitions = spark.read.parquet(f"{folder}/quality_checks.parquet").orderBy("check_id").collect()
    assert [r.check_id for r in report] == [d.check_id for d in definitions]
    for r, d in zip(report, definitions):
        assert r.status in ("PASS", "FAIL", "ERROR")
        if d.column_name is not None and d.column_name not in jobs.silver_rows(spark, folder).columns:
            assert r.status == "ERROR" and r.metric is None


def test_default_report_agrees_with_single_checks(spark, tables):
    folder, _ = tables
    report = jobs.quality_report(spark, folder).orderBy("position").collect()
    singles = [
        jobs.check_not_empty, jobs.check_not_null, jobs.check_null_fraction, jobs.check_accepted_values,
        jobs.check_non_negative, jobs.check_range, jobs.check_mean_between,
    ]
    for r, single in zip(report, singles):
        (one,) = single(spark, folder).collect()
        assert (r.metric, r.status == "PASS") == (one.metric, one.passed)
    verdict = jobs.gate_verdict(spark, folder).collect()[0]
    assert verdict.passed == all(r.status == "PASS" for r in report)
    assert verdict.failures == [r.position for r in report if r.status != "PASS"]


def _suite_metric_sql(kind, column, lo, hi, accepted):
    """Brute-force DuckDB SQL for one stored check: (metric, passed) over silver."""
    c = f'"{column}"' if column else None
    if kind == "not_empty":
        return "count(*)", "m > 0"
    if kind == "not_null":
        return f"count(*) FILTER (WHERE {c} IS NULL)", "m = 0"
    if kind == "null_fraction":
        return f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / NULLIF(count(*), 0)", f"m * 100 < {hi}"
    if kind == "accepted_values":
        values = ", ".join("'" + v.replace("'", "''") + "'" for v in accepted)
        return f"count(*) FILTER (WHERE {c} NOT IN ({values}))", "m = 0"
    if kind == "non_negative":
        return f"count(*) FILTER (WHERE {c} < 0)", "m = 0"
    if kind == "range":
        return f"count(*) FILTER (WHERE {c} < {lo} OR {c} > {hi})", "m = 0"
    if kind == "mean_between":
        return f"round(avg({c}), 2)", f"m >= {lo} AND m <= {hi}"
    raise ValueError(kind)


def test_stored_suite_metrics_match_brute_force(spark, tables):
    folder, con = tables
    silver_columns = jobs.silver_rows(spark, folder).columns
    report = {r.check_id: r for r in jobs.suite_report(spark, folder).collect()}
    for d in spark.read.parquet(f"{folder}/quality_checks.parquet").collect():
        got = report[d.check_id]
        if d.column_name is not None and d.column_name not in silver_columns:
            assert got.status == "ERROR" and got.metric is None
            continue
        metric, rule = _suite_metric_sql(d.kind, d.column_name, d.lo, d.hi, d.accepted)
        m, passed = con.sql(SQL._WITH_SILVER + SQL._check_sql(metric, rule)).fetchall()[0]
        assert got.metric == pytest.approx(m, abs=1e-12), d.check_id
        assert got.status == ("PASS" if passed else "FAIL"), d.check_id


def test_custom_check_equals_a_direct_maximum(spark, tables):
    folder, con = tables
    (row,) = jobs.custom_check(spark, folder).collect()
    (expected,) = con.sql(SQL._WITH_SILVER + "SELECT max(amount) FROM silver WHERE transaction_type = 'SALE'").fetchall()
    expected = 0.0 if expected[0] is None else expected[0]
    assert row.metric == pytest.approx(expected) and row.passed == (expected < 1e9)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_suite_per_file_equals_each_file_scored_alone(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    got = {(r.src_file, r.check_id): (r.metric, r.status) for r in jobs.suite_report_per_file(spark, folder).collect()}
    silver = cleanse(to_bronze(jobs.landing(spark, folder), keep=["src_file"]), keep=["src_file"])
    suite = jobs.stored_suite(spark, folder)
    files = [r.file_name for r in spark.read.parquet(f"{folder}/landing_files.parquet").collect()]
    assert {f for f, _ in got} == set(files)
    for f in files:
        part = silver.where(silver.src_file == f).drop("src_file")
        usable = [(cid, c) for cid, c, _ in suite if isinstance(c, Q.Check)]
        scores = {s.position: s for s in Q.score(part, [c for _, c in usable], [cid for cid, _ in usable])}
        for cid, check, _ in suite:
            if cid in scores and scores[cid].status != Q.ERROR:
                assert got[(f, cid)] == (scores[cid].metric, scores[cid].status), (f, cid)
            else:
                assert got[(f, cid)] == (None, Q.ERROR), (f, cid)


def test_quarantine_names_each_check_as_often_as_the_suite_counts(spark, tables):
    folder, _ = tables
    counted = {r["check_id"]: r["metric"] for r in jobs.suite_report(spark, folder).collect()}
    named = jobs.quarantined_rows(spark, folder).select(F.explode("failed_checks").alias("id")).groupBy("id").count().collect()
    row_level = {number for number, check, _ in jobs.stored_suite(spark, folder) if isinstance(check, Q.Check) and check.breaks}
    found = {r["id"]: r["count"] for r in named}
    assert {i: found.get(i, 0) for i in row_level} == {i: counted[i] for i in row_level}


def test_user_queries_are_scored_beside_the_default_checks(spark, tables):
    folder, con = tables
    got = {r["position"]: (r["metric"], r["status"]) for r in jobs.gate_with_user_queries(spark, folder).collect()}
    top, rows = con.sql(
        f"WITH silver AS ({SQL.SILVER_ROWS_SQL}), n AS (SELECT count(*) AS n FROM silver WHERE receiving_address IS NOT NULL "
        "GROUP BY receiving_address) SELECT max(n), (SELECT count(*) FROM silver) FROM n"
    ).fetchall()[0]
    assert len(got) == 10
    assert got[8] == (pytest.approx(top / rows), "PASS" if top / rows <= 0.25 else "FAIL")
    assert got[9] == (0.0, "PASS")
    assert got[10] == (None, "ERROR")  # no refunds, so the query gives no row


def test_a_query_that_cannot_run_is_an_error_and_closes_the_gate(spark):
    df = spark.createDataFrame([(1.0,)], "amount double")
    suite = [Q.query_check("bad", "SELECT missing FROM {table}", lambda m: m == 0), Q.not_empty()]
    assert [s.status for s in Q.score(df, suite)] == ["ERROR", "PASS"]
    with pytest.raises(Q.QualityGateError):
        Q.enforce(df, suite)

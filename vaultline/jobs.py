"""Ready-to-run jobs over a folder of landing tables.

Each function takes a ``SparkSession`` and the folder that holds ``txn_landing.parquet``
(and, where needed, ``landing_files.parquet`` and ``quality_checks.parquet``), and returns a
lazy DataFrame unless the job has to decide something (the quality jobs score eagerly: one scan,
one row of metrics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions import cleansing as C
from vaultline.operators import quality as Q
from vaultline.operators.ranking import rank_within_key, top_k
from vaultline.plans import behaviour, deliveries, drift, gold, laundering, repair, traits
from vaultline.plans.quarantine import failed_rows
from vaultline.plans.silver import cleanse
from vaultline.plans.wallets import wallet_profiles
from vaultline.schema import project_contract, to_bronze


def landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing rows, one per CSV line as delivered."""
    return spark.read.parquet(f"{tables_dir}/txn_landing.parquet")


def check_definitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored check suite: one row per check (kind, column, limits, accepted values)."""
    return spark.read.parquet(f"{tables_dir}/quality_checks.parquet")


def bronze_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows bound to the 13 contract columns and typed; empty text read as null."""
    return to_bronze(landing(spark, tables_dir))


def silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows with the silver cleansing rules applied."""
    return cleanse(bronze_rows(spark, tables_dir))


# ---- projections and column rules -------------------------------------------------------------


def contract_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows cut to the 13 transaction columns by name; values untouched, extras dropped."""
    return project_contract(landing(spark, tables_dir))


def event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's epoch seconds beside the UTC instant they denote."""
    b = bronze_rows(spark, tables_dir)
    return b.select(
        F.col("timestamp").alias("epoch_seconds"), C.epoch_to_timestamp(F.col("timestamp")).alias("event_time")
    )


def trimmed_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both wallet addresses and the IP prefix with Unicode edge spaces removed."""
    b = bronze_rows(spark, tables_dir)
    return b.select(*[C.trim_spaces(F.col(c)).alias(c) for c in ("sending_address", "receiving_address", "ip_prefix")])


CATEGORY_COLUMNS = ("transaction_type", "location_region", "purchase_pattern", "age_group", "anomaly")


def normalised_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five category columns upper-cased and trimmed."""
    b = bronze_rows(spark, tables_dir)
    return b.select(*[C.upper_trim(F.col(c)).alias(c) for c in CATEGORY_COLUMNS])


def cleansed_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region upper-cased, trimmed and stripped of ASCII digits."""
    b = bronze_rows(spark, tables_dir)
    return b.select(C.region_rule(F.col("location_region")).alias("location_region"))


def parsed_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The risk score text beside its parsed value, rounded to two places (bad text is null)."""
    b = bronze_rows(spark, tables_dir)
    return b.select(
        F.col("risk_score").alias("risk_score_raw"), C.parse_rounded(F.col("risk_score")).alias("risk_score")
    )


def filled_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The amount text beside its parsed, rounded value, with missing or bad amounts as 0."""
    b = bronze_rows(spark, tables_dir)
    return b.select(
        F.col("amount").alias("amount_raw"), C.fill_zero(C.parse_rounded(F.col("amount"))).alias("amount")
    )


def ip_prefix_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The IP prefix kept as text, never read as a number."""
    b = bronze_rows(spark, tables_dir)
    return b.select(C.to_text(F.col("ip_prefix")).alias("ip_prefix"))


def labelled_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-null cleansed region, the empty one shown as UNKNOWN."""
    s = silver_rows(spark, tables_dir)
    return s.where(F.col("location_region").isNotNull()).select(
        C.label_blank(F.col("location_region")).alias("region")
    )


# ---- aggregates over silver -------------------------------------------------------------------


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of silver rows."""
    return silver_rows(spark, tables_dir).agg(F.count(F.lit(1)).alias("row_count"))


def null_timestamp_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of silver rows without an event time."""
    return silver_rows(spark, tables_dir).agg(F.count_if(F.col("timestamp").isNull()).alias("null_timestamps"))


def null_amount_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows with a null amount, and their share of all rows (null on an empty table)."""
    s = silver_rows(spark, tables_dir)
    flagged = F.sum(F.when(F.col("amount").isNull(), 1).otherwise(0)).cast("bigint")
    return s.agg(flagged.alias("null_amounts"), F.count(F.lit(1)).alias("__rows")).select(
        "null_amounts",
        F.try_divide(F.col("null_amounts").cast("double"), F.col("__rows").cast("double")).alias("null_fraction"),
    )


def unaccepted_type_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows whose non-null transaction type is not one of the five accepted types."""
    t = F.col("transaction_type")
    return silver_rows(spark, tables_dir).agg(
        F.count_if(t.isNotNull() & ~t.isin(*Q.ACCEPTED_TRANSACTION_TYPES)).alias("bad_types")
    )


def out_of_range_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows with a negative amount, and with a risk score outside [0, 100] (NaN counts)."""
    a, r = F.col("amount"), F.col("risk_score")
    return silver_rows(spark, tables_dir).agg(
        F.count_if(a < 0).alias("negative_amounts"),
        F.count_if(r.isNotNull() & ((r < 0) | (r > 100))).alias("risk_out_of_range"),
    )


def mean_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean silver risk score, rounded to two places."""
    return silver_rows(spark, tables_dir).agg(C.round_half_away(F.avg("risk_score")).alias("mean_risk"))


def region_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded mean risk and row count per exact silver region, null regions as one group."""
    return gold.region_risk(silver_rows(spark, tables_dir))


def sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows whose transaction type is exactly SALE."""
    return gold.sales(silver_rows(spark, tables_dir))


def largest_sales(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k largest sale amounts, numbered from 1; never more than k rows."""
    best = top_k(
        gold.sales(silver_rows(spark, tables_dir)),
        [F.col("amount").desc(), F.col("receiving_address").asc_nulls_last(), F.col("timestamp").desc_nulls_last()],
        k,
    )
    return best.select("position", "amount", "receiving_address", "timestamp")


def regions_by_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null regions numbered by rounded mean risk, highest first, ties by region."""
    return gold.ranked_regions(silver_rows(spark, tables_dir)).select("position", "location_region", "avg_risk_score")


def risk_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The regional risk gold table: position, labelled region, rounded mean risk, row count."""
    return gold.risk_by_region(silver_rows(spark, tables_dir))


def top_latest_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold table of the three largest of the receivers' latest sales."""
    return gold.top_latest_sales(silver_rows(spark, tables_dir))


def latest_sale_per_receiver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each receiver's latest sale (greatest time, then largest amount)."""
    return gold.latest_sales(silver_rows(spark, tables_dir))


def sale_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale numbered within its receiver, newest first."""
    ranked = rank_within_key(
        gold.sales(silver_rows(spark, tables_dir)).select("receiving_address", "amount", "timestamp"),
        "receiving_address",
        [F.col("timestamp").desc_nulls_last(), F.col("amount").desc()],
        name="sale_rank",
    )
    return ranked


# ---- quality ----------------------------------------------------------------------------------


def _single_check(df: DataFrame, check: Q.Check) -> DataFrame:
    """One check as a lazy one-row DataFrame ``(metric, passed)``; a null metric counts as 0."""
    metric = F.coalesce(check.metric(df).cast("double"), F.lit(0.0))
    return df.agg(metric.alias("metric")).select(
        "metric", F.coalesce(check.rule(F.col("metric")), F.lit(False)).alias("passed")
    )


def check_not_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default check 1 on silver: the table has rows."""
    return _single_check(silver_rows(spark, tables_dir), Q.default_suite()[0])


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default check 2 on silver: no event time is null."""
    return _single_check(silver_rows(spark, tables_dir), Q.default_suite()[1])


def check_null_fraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default check 3 on silver: under 1% of amounts are null."""
    return _single_check(silver_rows(spark, tables_dir), Q.default_suite()[2])


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default check 4 on silver: every non-null transaction type is accepted."""
    return _single_check(silver_rows(spark, tables_dir), Q.default_suite()[3])


def check_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default check 5 on silver: no amount is below 0."""
    return _single_check(silver_rows(spark, tables_dir), Q.default_suite()[4])


def check_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default check 6 on silver: every non-null risk score lies in [0, 100]."""
    return _single_check(silver_rows(spark, tables_dir), Q.default_suite()[5])


def check_mean_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default check 7 on silver: the rounded mean risk score lies in [30, 60]."""
    return _single_check(silver_rows(spark, tables_dir), Q.default_suite()[6])


def raw_null_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of bronze amounts that are missing or unparsable, judged against the 1% limit."""
    b = bronze_rows(spark, tables_dir)
    parsed = C.parse_number(F.col("amount"))
    counts = b.agg(F.count(F.lit(1)).alias("rows"), F.count_if(parsed.isNull()).alias("null_amounts"))
    metric = F.coalesce(F.try_divide(F.col("null_amounts").cast("double"), F.col("rows").cast("double")), F.lit(0.0))
    return counts.select("rows", "null_amounts", metric.alias("metric")).withColumn(
        "status", F.when(F.col("metric") * 100 < 1.0, F.lit(Q.PASS)).otherwise(F.lit(Q.FAIL))
    )


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven default checks scored over silver in one scan, one row per check."""
    return Q.report(silver_rows(spark, tables_dir))


def bronze_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default suite over bronze, with amount and risk score parsed but neither rounded nor filled."""
    b = bronze_rows(spark, tables_dir)
    parsed = b.withColumns(
        {"amount": C.parse_number(F.col("amount")), "risk_score": C.parse_number(F.col("risk_score"))}
    )
    return Q.report(parsed).select("position", "metric", "status")


def stored_suite(spark: SparkSession, tables_dir: str) -> list[tuple[int, Q.Check | Exception, str]]:
    """The check suite stored in ``quality_checks``, ordered by ``check_id``.

    The suite is a handful of definitions, read to the driver to build plan expressions.
    """
    rows = check_definitions(spark, tables_dir).orderBy("check_id").collect()
    out = []
    for r in rows:
        try:
            check: Q.Check | Exception = Q.check_from_definition(
                r["kind"], r["column_name"], r["lo"], r["hi"], r["accepted"], r["check_name"]
            )
        except Exception as error:
            check = error
        out.append((int(r["check_id"]), check, r["check_name"]))
    return out


def suite_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored check scored over silver in one scan; unusable checks are ERROR with a null metric."""
    silver = silver_rows(spark, tables_dir)
    suite = stored_suite(spark, tables_dir)
    usable = [(cid, c) for cid, c, _ in suite if isinstance(c, Q.Check)]
    scores = {s.position: s for s in Q.score(silver, [c for _, c in usable], [cid for cid, _ in usable])}
    rows = []
    for cid, check, name in suite:
        if isinstance(check, Q.Check):
            s = scores[cid]
            rows.append((cid, name, s.metric, s.status, s.message))
        else:
            rows.append((cid, name, None, Q.ERROR, f"{name}: could not be computed ({check})"))
    return spark.createDataFrame(
        rows, "check_id BIGINT, check_name STRING, metric DOUBLE, status STRING, message STRING"
    )


def isolated_suite_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored suite's report without names: (check_id, metric, status, message)."""
    return suite_report(spark, tables_dir).select("check_id", "metric", "status", "message")


def suite_report_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored check scored over each landing file's silver rows: which delivery fails what.

    One grouped aggregate over silver with its source file kept; one row per file and check
    ``(src_file, check_id, check_name, metric, status)``. Unusable checks are ERROR for every file.
    """
    rows = landing(spark, tables_dir)
    silver = cleanse(to_bronze(rows, keep=["src_file"]), keep=["src_file"])
    suite = stored_suite(spark, tables_dir)
    checks = [c if isinstance(c, Q.Check) else Q.unusable_check(name, c) for _, c, name in suite]
    report = Q.report_by(silver, "src_file", checks, [cid for cid, _, _ in suite])
    return report.select(
        "src_file", F.col("position").cast("bigint").alias("check_id"), "check_name", "metric", "status"
    )


#: A fraud team's own gate checks: name, scalar query and pass rule.
USER_QUERIES = (
    (
        "no wallet receives more than a quarter of all transactions",
        "SELECT try_divide(max(n), (SELECT count(*) FROM {table})) FROM "
        "(SELECT count(*) AS n FROM {table} WHERE receiving_address IS NOT NULL GROUP BY receiving_address)",
        lambda m: m <= 0.25,
    ),
    ("refunds have no amount", "SELECT avg(amount) FROM {table} WHERE transaction_type = 'REFUND'", lambda m: m == 0),
    (
        "refunds are delivered",
        "SELECT count(*) FROM {table} WHERE transaction_type = 'REFUND' GROUP BY transaction_type",
        lambda m: m >= 0,
    ),
)


def gate_with_user_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default checks and a team's own scalar queries in one suite, as ``refresh`` can enforce it."""
    suite = [*Q.default_suite(), *[Q.query_check(*definition) for definition in USER_QUERIES]]
    return Q.report(silver_rows(spark, tables_dir), suite).select("position", "metric", "status")


def quarantined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows that break a stored row-level check, with the checks they break."""
    suite = [(number, check) for number, check, _ in stored_suite(spark, tables_dir) if isinstance(check, Q.Check)]
    return failed_rows(silver_rows(spark, tables_dir), suite)


def gate_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the gold tables may be rebuilt, with the failed positions and one line per failure."""
    return Q.gate_verdict(spark, Q.score(silver_rows(spark, tables_dir), Q.default_suite()))


def gate_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The failed or errored default checks, in position order; empty when the gate passes."""
    scores = Q.failures(Q.score(silver_rows(spark, tables_dir), Q.default_suite()))
    return spark.createDataFrame([(s.position, s.status) for s in scores], "position INT, status STRING")


def custom_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user scalar query over silver: the largest sale amount must be finite and under 1e9."""
    return Q.scalar_query_check(
        silver_rows(spark, tables_dir),
        "SELECT max(amount) FROM {table} WHERE transaction_type = 'SALE'",
        lambda m: (m < F.lit(1e9)) & ~F.isnan(m),
    )


# ---- deliveries and wallets -------------------------------------------------------------------


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest: one row per delivered file."""
    return spark.read.parquet(f"{tables_dir}/landing_files.parquet")


def deduplicated_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver with each transaction once, however often its line was repeated or its file resent."""
    return deliveries.deduplicated(landing(spark, tables_dir), landing_files(spark, tables_dir))


def late_rows_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each landing file that are older than the first day the file covers."""
    return deliveries.late_rows(landing(spark, tables_dir), landing_files(spark, tables_dir))


def repeated_lines_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each hand-delivered file that repeat the line before them or the file's first delivery."""
    return deliveries.repeated_lines(spark.read.parquet(f"{tables_dir}/landing_lines.parquet"))


def wallet_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each wallet sent and received, with how many others, and how risky it was."""
    return wallet_profiles(silver_rows(spark, tables_dir))


# ---- wallets over time, categories and anomalies ----------------------------------------------


def sale_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale with what was known of its sender and receiver just before it."""
    return behaviour.sale_history(silver_rows(spark, tables_dir))


def wallet_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of payments from one wallet, each transaction counted once."""
    return behaviour.payment_bursts(deliveries.transactions_once(landing(spark, tables_dir)))


def money_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money that returns to its sender through two to four other wallets within a week."""
    return laundering.money_loops(silver_rows(spark, tables_dir))


def scam_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely each wallet deals with scams and phishing, directly or through others."""
    return laundering.scam_exposure(silver_rows(spark, tables_dir))


def category_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category value of silver with the accepted value that it stands for."""
    return repair.category_repairs(silver_rows(spark, tables_dir))


def risky_sale_traits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of traits that at least 2% of the high-risk sales share, against all sales."""
    return traits.risky_traits(silver_rows(spark, tables_dir))


def file_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One quantile sketch per landing file and number column of silver."""
    return drift.file_summaries(cleanse(to_bronze(landing(spark, tables_dir), keep=["src_file"]), keep=["src_file"]))

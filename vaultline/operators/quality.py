"""Data-quality checks: a scalar metric aggregated over a table and a pass rule over it.

A suite is scored in one aggregate, so the executors compute every metric in a single scan and
only one row of numbers reaches the driver. A check that cannot be computed (a missing column,
an unusable limit, a runtime failure) is reported as ``ERROR`` while the others are still
scored; ``ERROR`` closes the gate just as ``FAIL`` does.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.functions.cleansing import round_half_away

PASS, FAIL, ERROR = "PASS", "FAIL", "ERROR"

# Transaction types the default suite accepts, compared exactly.
ACCEPTED_TRANSACTION_TYPES = ("PURCHASE", "SALE", "TRANSFER", "PHISHING", "SCAM")

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType(), False),
        T.StructField("check_name", T.StringType(), False),
        T.StructField("metric", T.DoubleType(), True),
        T.StructField("status", T.StringType(), False),
        T.StructField("message", T.StringType(), False),
    ]
)


class CheckUnusable(ValueError):
    """A check definition that cannot be turned into a metric (bad kind, limits or column)."""


class QualityGateError(RuntimeError):
    """Raised when any check of a gate fails or errors; the message lists each one per line."""

    def __init__(self, failures: Sequence[str]):
        self.failures = list(failures)
        super().__init__("Quality gate failed:\n" + "\n".join(self.failures))


@dataclass(frozen=True)
class Check:
    """A named metric and its pass rule.

    ``metric`` builds an aggregate ``Column`` for a given table, so a check naming a column the
    table lacks fails when it is bound, not when the suite is defined. ``rule`` maps the metric
    (a null metric read as 0) to a boolean ``Column``. ``describe`` renders the metric for the
    report message. A check that judges single rows has ``breaks``, the condition of a row that
    breaks it. A check on a scalar query has ``query`` (see ``query_check``) instead of a metric.
    """

    name: str
    metric: Callable[[DataFrame], Column]
    rule: Callable[[Column], Column]
    describe: Callable[[float], str] = field(default=lambda m: f"metric {m:g}")
    breaks: Callable[[DataFrame], Column] | None = None
    query: str | None = None


def _col(df: DataFrame, name: str | None) -> Column:
    if name is None:
        raise CheckUnusable("the check names no column")
    if name not in df.columns:
        raise CheckUnusable(f"column {name!r} is not in the table")
    return df[f"`{name}`"]


def _require_numeric(df: DataFrame, name: str) -> None:
    if not isinstance(df.schema[name].dataType, T.NumericType):
        raise CheckUnusable(f"column {name!r} is not numeric")


def _limit(value, what: str) -> float:
    if value is None or (isinstance(value, float) and math.isnan(value)):
        raise CheckUnusable(f"the check has no {what}")
    return float(value)


def _count_if(cond: Column) -> Column:
    # count(*) FILTER (WHERE cond): a BIGINT count that is 0, not null, on an empty table.
    return F.count_if(cond)


def _row_check(name: str, breaks: Callable[[DataFrame], Column], describe: Callable[[float], str]) -> Check:
    """A check that no row may break; its metric is the number of rows that do."""
    return Check(name, lambda df: _count_if(breaks(df)), lambda m: m == 0, describe, breaks)


def not_empty(name: str = "table has rows") -> Check:
    return Check(name, lambda df: F.count(F.lit(1)), lambda m: m > 0, lambda m: f"{m:.0f} rows")


def not_null(column: str, name: str | None = None) -> Check:
    return _row_check(
        name or f"{column} has no nulls",
        lambda df: _col(df, column).isNull(),
        lambda m: f"{m:.0f} null values in {column}",
    )


def null_fraction(column: str, max_percent: float = 1.0, name: str | None = None) -> Check:
    limit = _limit(max_percent, "upper percentage")
    return Check(
        name or f"{column} is under {limit:g}% null",
        lambda df: F.try_divide(
            _count_if(_col(df, column).isNull()).cast("double"), F.count(F.lit(1)).cast("double")
        ),
        lambda m: m * 100 < F.lit(limit),
        lambda m: f"{m * 100:.2f}% of {column} is null (limit {limit:g}%)",
    )


def accepted_values(column: str, values: Sequence[str], name: str | None = None) -> Check:
    if values is None or len(values) == 0:
        raise CheckUnusable("the check lists no accepted values")
    accepted = list(values)

    def breaks(df: DataFrame) -> Column:
        c = _col(df, column)
        if not isinstance(df.schema[column].dataType, T.StringType):
            raise CheckUnusable(f"column {column!r} is not text")
        return c.isNotNull() & ~c.isin(*accepted)

    return _row_check(
        name or f"{column} has accepted values",
        breaks,
        lambda m: f"{m:.0f} values of {column} outside {', '.join(accepted)}",
    )


def non_negative(column: str, name: str | None = None) -> Check:
    def breaks(df: DataFrame) -> Column:
        c = _col(df, column)
        _require_numeric(df, column)
        return c < 0

    return _row_check(
        name or f"{column} is not negative",
        breaks,
        lambda m: f"{m:.0f} negative values in {column}",
    )


def in_range(column: str, lo: float, hi: float, name: str | None = None) -> Check:
    """Non-null values below ``lo`` or above ``hi`` (NaN counts as above) must not occur."""
    lo_, hi_ = _limit(lo, "lower limit"), _limit(hi, "upper limit")

    def breaks(df: DataFrame) -> Column:
        c = _col(df, column)
        _require_numeric(df, column)
        return c.isNotNull() & ((c < F.lit(lo_)) | (c > F.lit(hi_)))

    return _row_check(
        name or f"{column} is within {lo_:g} and {hi_:g}",
        breaks,
        lambda m: f"{m:.0f} values of {column} outside [{lo_:g}, {hi_:g}]",
    )


def mean_between(column: str, lo: float, hi: float, name: str | None = None) -> Check:
    """The mean of non-null values, rounded to two places, must lie in ``[lo, hi]``."""
    lo_, hi_ = _limit(lo, "lower limit"), _limit(hi, "upper limit")

    def metric(df: DataFrame) -> Column:
        c = _col(df, column)
        _require_numeric(df, column)
        return round_half_away(F.avg(c))

    return Check(
        name or f"mean {column} is within {lo_:g} and {hi_:g}",
        metric,
        lambda m: (m >= F.lit(lo_)) & (m <= F.lit(hi_)),
        lambda m: f"mean {column} is {m:.2f} (expected {lo_:g} to {hi_:g})",
    )


def expression_check(
    name: str,
    expression: str,
    rule: Callable[[Column], Column],
    describe: Callable[[float], str] | None = None,
) -> Check:
    """A user-written aggregate SQL expression and pass rule, scored in the suite's single scan.

    ``expression`` is written over the table's columns (for example ``count_if(amount > 1e4)``);
    ``rule`` maps the metric column to a boolean column (for example ``lambda m: m < 50``).
    """
    return Check(name, lambda df: F.expr(expression), rule, describe or (lambda m: f"metric {m:g}"))


def scalar_query_check(df: DataFrame, query: str, rule: Callable[[Column], Column]) -> DataFrame:
    """Run a user's scalar SQL query over ``df`` and judge its first cell with ``rule``.

    The query names the table as ``{table}``, for example
    ``SELECT avg(amount) FROM {table} WHERE transaction_type = 'SALE'``. The result is one row
    ``(metric DOUBLE, passed BOOLEAN)``; a null metric counts as 0, a result without rows
    does not pass, and the plan stays lazy.
    """
    result = df.sparkSession.sql(query, table=df)
    first = result.limit(1).agg(
        F.first(F.col(f"`{result.columns[0]}`").cast("double")).alias("metric"), F.count(F.lit(1)).alias("rows")
    )
    metric = F.coalesce(F.col("metric"), F.lit(0.0))
    passed = (F.col("rows") > 0) & F.coalesce(rule(metric), F.lit(False))
    return first.select(metric.alias("metric"), passed.alias("passed"))


def query_check(
    name: str, query: str, rule: Callable[[Column], Column], describe: Callable[[float], str] | None = None
) -> Check:
    """A user's scalar SQL query as a check of a suite; the query names the table as ``{table}``.

    Its metric is the first value of the first row. A query without rows, or one that cannot run,
    is an ``ERROR``. It runs as a job of its own and is scored over whole tables only.
    """

    def metric(df: DataFrame) -> Column:
        raise CheckUnusable("a query is scored over a whole table only")

    return Check(name, metric, rule, describe or (lambda m: f"metric {m:g}"), query=query)


def default_suite() -> list[Check]:
    """The seven checks that gate the gold tables, in report order."""
    return [
        not_empty("transactions table is not empty"),
        not_null("timestamp", "every transaction has an event time"),
        null_fraction("amount", 1.0, "under 1% of amounts are missing"),
        accepted_values("transaction_type", ACCEPTED_TRANSACTION_TYPES, "transaction types are known"),
        non_negative("amount", "no amount is negative"),
        in_range("risk_score", 0.0, 100.0, "risk scores lie between 0 and 100"),
        mean_between("risk_score", 30.0, 60.0, "mean risk score lies between 30 and 60"),
    ]


def check_from_definition(kind: str, column: str | None, lo, hi, accepted, name: str) -> Check:
    """Build a check from a stored definition (kind, column, limits, accepted values)."""
    if kind == "not_empty":
        return not_empty(name)
    if column is None:
        raise CheckUnusable(f"a {kind} check needs a column")
    if kind == "not_null":
        return not_null(column, name)
    if kind == "null_fraction":
        return null_fraction(column, hi, name)
    if kind == "accepted_values":
        return accepted_values(column, accepted, name)
    if kind == "non_negative":
        return non_negative(column, name)
    if kind == "range":
        return in_range(column, lo, hi, name)
    if kind == "mean_between":
        return mean_between(column, lo, hi, name)
    raise CheckUnusable(f"unknown check kind {kind!r}")


@dataclass(frozen=True)
class Score:
    """The outcome of one check."""

    position: int
    name: str
    metric: float | None
    status: str
    message: str


def _unusable(position: int, name: str, error: Exception) -> Score:
    return Score(position, name, None, ERROR, f"{name}: could not be computed ({_short(error)})")


def _short(error: Exception) -> str:
    text = str(error).strip().splitlines()
    return (text[0] if text else type(error).__name__)[:300]


def _bind(df: DataFrame, check: Check) -> Column:
    """Resolve a check's metric against ``df``, with its pass rule.

    Resolution runs the analyzer only (no job), so missing columns and type errors surface here.
    """
    metric = check.metric(df).cast("double")
    probe = df.agg(metric.alias("m0"))
    probe.select("m0", _status_column(0, check)).schema
    return metric


def _status_column(i: int, check: Check) -> Column:
    value = F.coalesce(F.col(f"m{i}"), F.lit(0.0))
    ok = F.coalesce(check.rule(value), F.lit(False))
    return F.when(ok, F.lit(PASS)).otherwise(F.lit(FAIL)).alias(f"s{i}")


def _scores_from_row(row, bound: Sequence[tuple[int, Check]]) -> list[Score]:
    out = []
    for i, (position, check) in enumerate(bound):
        metric = row[f"m{i}"]
        value = 0.0 if metric is None else float(metric)
        status = row[f"s{i}"]
        verdict = "passed" if status == PASS else "failed"
        out.append(Score(position, check.name, value, status, f"{check.name}: {verdict}, {check.describe(value)}"))
    return out


def _bind_all(
    df: DataFrame, built: Sequence[tuple[int, Check, Column]], results: dict[int, Score]
) -> tuple[list[tuple[int, Check]], list[Column]]:
    """Resolve all metrics in one analysis; if any fails, resolve them one by one.

    Checks that cannot be resolved are recorded in ``results`` as ``ERROR``.
    """
    metrics = [m.alias(f"m{i}") for i, (_, _, m) in enumerate(built)]
    statuses = [_status_column(i, c) for i, (_, c, _) in enumerate(built)]
    try:
        df.agg(*metrics).select("*", *statuses).schema
        return [(p, c) for p, c, _ in built], metrics
    except Exception:
        pass
    bound: list[tuple[int, Check]] = []
    kept: list[Column] = []
    for position, check, metric in built:
        try:
            _bind(df, check)
        except Exception as error:
            results[position] = _unusable(position, check.name, error)
            continue
        kept.append(metric.alias(f"m{len(bound)}"))
        bound.append((position, check))
    return bound, kept


def _score_query(df: DataFrame, position: int, check: Check) -> Score:
    try:
        result = df.sparkSession.sql(check.query, table=df).limit(1)
        value = result.select(F.col(f"`{result.columns[0]}`").cast("double").alias("m0"))
        rows = value.select("m0", _status_column(0, check)).collect()
        if not rows:
            raise CheckUnusable("the query gives no row")
        return _scores_from_row(rows[0], [(position, check)])[0]
    except Exception as error:
        return _unusable(position, check.name, error)


def score(df: DataFrame, checks: Sequence[Check], positions: Sequence[int] | None = None) -> list[Score]:
    """Score every check over ``df`` in one aggregate; errors are isolated per check.

    The metrics are first resolved against ``df`` (analysis only, no job); a check that cannot
    be resolved is an ``ERROR``. All resolved metrics then run in a single ``agg`` - one scan,
    partial aggregation on the executors, one row to the driver. If that job fails at run
    time, its checks are re-run one by one so a single failing metric cannot sink the others.
    Checks on scalar queries run one by one.
    """
    positions = list(positions) if positions is not None else list(range(1, len(checks) + 1))
    results: dict[int, Score] = {}
    built: list[tuple[int, Check, Column]] = []
    for position, check in zip(positions, checks):
        if check.query is not None:
            results[position] = _score_query(df, position, check)
            continue
        try:
            built.append((position, check, check.metric(df).cast("double")))
        except Exception as error:
            results[position] = _unusable(position, check.name, error)
    bound, metrics = _bind_all(df, built, results)

    if bound:
        try:
            one_scan = df.agg(*metrics)
            row = one_scan.select("*", *[_status_column(i, c) for i, (_, c) in enumerate(bound)]).collect()[0]
            for s in _scores_from_row(row, bound):
                results[s.position] = s
        except Exception:  # a run-time failure: score the bound checks one by one
            for position, check in bound:
                try:
                    one = df.agg(_bind(df, check).alias("m0"))
                    row = one.select("*", _status_column(0, check)).collect()[0]
                    results[position] = _scores_from_row(row, [(position, check)])[0]
                except Exception as error:
                    results[position] = _unusable(position, check.name, error)
    return [results[p] for p in positions]


def report(df: DataFrame, checks: Sequence[Check] | None = None) -> DataFrame:
    """Quality report ``(position, check_name, metric, status, message)``, one row per check.

    A null metric (for instance on an empty table) is reported as 0; an ``ERROR`` check keeps a
    null metric.
    """
    checks = default_suite() if checks is None else list(checks)
    scores = score(df, checks)
    return df.sparkSession.createDataFrame(
        [(s.position, s.name, s.metric, s.status, s.message) for s in scores], REPORT_SCHEMA
    )


def unusable_check(name: str, error: Exception) -> Check:
    """A check standing in for a definition that could not be built; it scores as ``ERROR``."""

    def metric(df: DataFrame) -> Column:
        raise CheckUnusable(_short(error))

    return Check(name, metric, lambda m: F.lit(False))


def report_by(
    df: DataFrame, key: str, checks: Sequence[Check], positions: Sequence[int] | None = None
) -> DataFrame:
    """The suite scored per value of ``key``: ``(key, position, check_name, metric, status)``.

    All metrics run in one grouped aggregate - partial aggregation on the executors, then one
    shuffle of a row per key and task - and the result stays distributed, so a key holding a
    large share of the rows costs no more than any other and the number of keys never reaches
    the driver. A null metric is reported as 0, as in ``report``. A check that cannot be
    resolved against ``df`` is an ``ERROR`` row with a null metric for every key; the others are
    still scored. Null keys form one group.
    """
    positions = list(positions) if positions is not None else list(range(1, len(checks) + 1))
    results: dict[int, Score] = {}
    built: list[tuple[int, Check, Column]] = []
    for position, check in zip(positions, checks):
        try:
            built.append((position, check, check.metric(df).cast("double")))
        except Exception as error:
            results[position] = _unusable(position, check.name, error)
    bound, metrics = _bind_all(df, built, results)
    at = {position: i for i, (position, _) in enumerate(bound)}

    group = F.col(f"`{key}`").alias(key)
    if metrics:
        per_key = df.groupBy(group).agg(*metrics)
        statuses = [_status_column(i, c) for i, (_, c) in enumerate(bound)]
        per_key = per_key.select(key, *[f"m{i}" for i in range(len(bound))], *statuses)
    else:
        per_key = df.select(group).distinct()
    cells = []
    for position, check in zip(positions, checks):
        if position in at:
            i = at[position]
            metric, status = F.coalesce(F.col(f"m{i}"), F.lit(0.0)), F.col(f"s{i}")
        else:
            metric, status = F.lit(None).cast("double"), F.lit(ERROR)
        cells.append(
            F.struct(
                F.lit(position).cast("int").alias("position"),
                F.lit(check.name).alias("check_name"),
                metric.alias("metric"),
                status.alias("status"),
            )
        )
    return per_key.select(key, F.inline(F.array(*cells)))


def failures(scores: Sequence[Score]) -> list[Score]:
    return [s for s in scores if s.status != PASS]


def enforce(df: DataFrame, checks: Sequence[Check] | None = None) -> list[Score]:
    """Score the suite and raise one ``QualityGateError`` listing every failed or errored check."""
    scores = score(df, default_suite() if checks is None else list(checks))
    failed = failures(scores)
    if failed:
        raise QualityGateError([f"check {s.position} {s.status}: {s.message}" for s in failed])
    return scores


def gate_verdict(spark: SparkSession, scores: Sequence[Score]) -> DataFrame:
    """One row ``(passed, failed_checks, failures, message)`` summarising a gate's scores."""
    failed = failures(scores)
    message = "\n".join(f"check {s.position} {s.status}: {s.message}" for s in failed)
    schema = T.StructType(
        [
            T.StructField("passed", T.BooleanType(), False),
            T.StructField("failed_checks", T.IntegerType(), False),
            T.StructField("failures", T.ArrayType(T.IntegerType(), False), False),
            T.StructField("message", T.StringType(), False),
        ]
    )
    return spark.createDataFrame(
        [(not failed, len(failed), sorted(s.position for s in failed), message)], schema
    )

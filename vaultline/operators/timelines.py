"""What happened before a row on its key's timeline, and which rows follow each other closely.

A window over a key's whole timeline would put a busy key into one task. Here a timeline is cut into
spans of fixed length. Windows run within a span, and what earlier spans add comes from a table with
one row per key and span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600
_SPAN, _AT = "__span", "__at"


def _placed(df: DataFrame, time: str, span_seconds: int) -> DataFrame:
    at = F.unix_micros(F.col(time))
    return df.withColumns({_AT: at, _SPAN: F.floor(at / F.lit(span_seconds * 1_000_000))})


def with_past(
    df: DataFrame,
    key: str,
    time: str,
    counts: dict[str, Column],
    sums: dict[str, Column],
    latest: str,
    span_seconds: int = 24 * HOUR,
    source: DataFrame | None = None,
) -> DataFrame:
    """``df`` with a summary of the rows of the same ``key`` and a smaller ``time``.

    ``counts`` maps new columns to conditions whose rows are counted, ``sums`` to numbers that are added
    up (nulls as 0), and ``latest`` is the greatest time. Rows of the same instant belong to no past.
    Rows with a null key or time have no past: counts and sums are 0, and ``latest`` is null.

    ``df`` is read twice. If it took work to make, give as ``source`` the same rows as they were before; the
    second reading then uses those.
    """
    added = {**{n: F.coalesce(c, F.lit(False)).cast("bigint") for n, c in counts.items()}, **{n: F.coalesce(c, F.lit(0.0)) for n, c in sums.items()}}

    def prepared(rows: DataFrame) -> DataFrame:
        known = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull())
        return _placed(known, time, span_seconds).withColumns({f"__{n}": c for n, c in added.items()})

    placed = prepared(df)
    spans = (placed if source is None else prepared(source)).groupBy(key, _SPAN).agg(*[F.sum(f"__{n}").alias(f"__{n}") for n in added], F.max(time).alias("__last"))
    earlier = Window.partitionBy(key).orderBy(_SPAN).rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(key, _SPAN, *[F.sum(f"__{n}").over(earlier).alias(f"__earlier_{n}") for n in added], F.max("__last").over(earlier).alias("__earlier_last"))

    within = Window.partitionBy(key, _SPAN).orderBy(_AT).rangeBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumns({**{f"__{n}": F.sum(f"__{n}").over(within) for n in added}, "__last": F.max(time).over(within)})
    zero = F.lit(0)
    past = [(F.coalesce(f"__{n}", zero) + F.coalesce(f"__earlier_{n}", zero)).alias(n) for n in added]
    found = placed.join(spans, [key, _SPAN]).select(*df.columns, *past, F.coalesce("__last", "__earlier_last").alias(latest))
    without = df.where(F.col(key).isNull() | F.col(time).isNull())
    kinds = dict(found.dtypes)
    return found.unionByName(without.select("*", *[F.lit(0).cast(kinds[n]).alias(n) for n in added], F.lit(None).cast(kinds[latest]).alias(latest)))


def with_neighbours(df: DataFrame, key: str, time: str, gap_seconds: int, span_seconds: int = 24 * HOUR) -> DataFrame:
    """The rows of ``df`` that another row of the same ``key`` precedes or follows within ``gap_seconds``.

    Rows that close to the edge of a span stay as well, since their neighbour may lie in the next one.
    Rows with a null time are left out.
    """
    placed = _placed(df.where(F.col(time).isNotNull()), time, span_seconds)
    gap, length = gap_seconds * 1_000_000, span_seconds * 1_000_000
    timeline = Window.partitionBy(key, _SPAN).orderBy(_AT)
    before, after = F.col(_AT) - F.lag(_AT).over(timeline), F.lead(_AT).over(timeline) - F.col(_AT)
    inside = F.pmod(F.col(_AT), F.lit(length))
    near = (before <= gap) | (after <= gap) | (inside <= gap) | (length - inside <= gap)
    return placed.withColumn("__near", near).where("__near").select(*df.columns)


def with_series(df: DataFrame, keys: Sequence[str], time: str, gap_seconds: int, name: str = "series", span_seconds: int = HOUR) -> DataFrame:
    """``df`` with the number of the series that each row belongs to, counted per ``keys``.

    A series goes on while each row comes at most ``gap_seconds`` after the one before it. Rows with a
    null time are left out. A series may last for any time, and over any number of spans.
    """
    placed = _placed(df.where(F.col(time).isNotNull()), time, span_seconds)
    gap = gap_seconds * 1_000_000
    within = Window.partitionBy(*keys, _SPAN).orderBy(_AT)
    # the first row of a span is judged by the spans before it
    placed = placed.withColumn("__starts", (F.col(_AT) - F.lag(_AT).over(within) > gap).cast("bigint"))
    spans = placed.groupBy(*keys, _SPAN).agg(F.min(_AT).alias("__first"), F.max(_AT).alias("__last"), F.sum("__starts").alias("__inner"))
    timeline = Window.partitionBy(*keys).orderBy(_SPAN)
    spans = spans.withColumn("__opens", F.coalesce((F.col("__first") - F.lag("__last").over(timeline) > gap).cast("bigint"), F.lit(1)))
    so_far = F.sum(F.col("__opens") + F.coalesce("__inner", F.lit(0))).over(timeline.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.select(*keys, _SPAN, (F.coalesce(so_far, F.lit(0)) + F.col("__opens")).alias("__before"))
    running = F.coalesce(F.sum("__starts").over(within.rangeBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0))
    return placed.withColumn(name, running).join(spans, [*keys, _SPAN]).select(*df.columns, (F.col(name) + F.col("__before")).alias(name))

"""Ordering operators: latest row per key, top-k, positions and within-key ranks.

All of them avoid moving one key's rows, or the whole input, into a single task:

* ``latest_per_key`` is an aggregate (``max`` of a struct), so map-side partial aggregation
  shrinks a hot key to one row per input partition before the shuffle.
* ``top_k`` plans as ``TakeOrderedAndProject``: each partition keeps its own k best rows.
* ``number_rows`` and ``rank_within_key`` sort with range partitioning, which splits a hot
  key over many tasks, then add per-partition offsets taken from a table with one row per
  partition (a size bound known before it is broadcast).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.sources.checkpoints import materialised

_PART = "__part"
_LOCAL = "__local"


def latest_per_key(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per distinct ``key`` (nulls form one key): the row greatest by ``order``.

    ``order`` columns are compared left to right, each descending; a null loses to any value and
    NaN beats every number. ``values`` are the columns carried from the chosen row.
    """
    carried = [c for c in values if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carried])).alias("__best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"__best.{c}").alias(c) for c in values])


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` (never more on ties), numbered from 1 in ``position``.

    ``orderBy().limit()`` plans as a distributed top-k; only k rows per partition move, and the
    numbering window sees at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _partition_offsets(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Running row totals of earlier partitions, per key; ``counts`` has one row per partition and key."""
    w = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        _PART, *keys, F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__offset")
    )


def _key_run_numbers(key: str):
    """A mapInPandas function numbering the rows of each key-sorted partition from 1 per key.

    The numbering restarts whenever the key changes (nulls equal each other) and carries over
    Arrow batch boundaries within the partition. Everything it uses is defined inside it, so it
    ships to the executors by value.
    """

    def number(batches):
        import pandas as pd

        last_key = None
        have_last = False
        running = 0
        for pdf in batches:
            if pdf.empty:
                continue
            k = pdf[key]
            prev = k.shift(1)
            same = (k == prev) | (k.isna() & prev.isna())
            first = k.iloc[0]
            first_same = have_last and (
                (pd.isna(first) and pd.isna(last_key))
                or (not pd.isna(first) and not pd.isna(last_key) and first == last_key)
            )
            same.iloc[0] = first_same
            run_id = (~same).cumsum()
            local = pdf.groupby(run_id).cumcount() + 1
            if first_same:
                local = local.where(run_id != 0, local + running)
            running = int(local.iloc[-1])
            last_key, have_last = k.iloc[-1], True
            out = pdf.copy()
            out[_LOCAL] = local.astype("int64").values
            yield out

    return number


def _plain_times(df: DataFrame):
    """Date and time columns as plain numbers for a pandas step, and a function restoring them.

    pandas holds times only between the years 1677 and 2262, while Spark's range is far wider
    (epoch milliseconds read as seconds land near the year 56,000). Integers carry any value.
    """
    restores: dict[str, Column] = {}
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c, back = F.unix_micros(c), F.timestamp_micros(c)
        elif isinstance(f.dataType, T.TimestampNTZType):
            c, back = c.cast("string"), c.cast("timestamp_ntz")
        elif isinstance(f.dataType, T.DateType):
            c, back = F.unix_date(c), F.date_from_unix_date(c)
        else:
            back = None
        if back is not None:
            restores[f.name] = back.alias(f.name)
        cols.append(c.alias(f.name))

    def restore(out: DataFrame) -> DataFrame:
        if not restores:
            return out
        return out.select(*[restores.get(c, F.col(f"`{c}`")) for c in out.columns])

    return (df.select(*cols) if restores else df), restore


def _sorted_by_range(df: DataFrame, sort: Sequence[Column], partitions: int) -> DataFrame:
    ordered = df.repartitionByRange(partitions, *sort).sortWithinPartitions(*sort)
    return ordered.withColumn(_PART, F.spark_partition_id())


def _default_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_rows(
    df: DataFrame, order: Sequence[Column], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """Number all rows from 1 in ``order``; rows equal in ``order`` get consecutive numbers.

    The sort is range partitioned, so no task holds more than its share of the rows. Within a
    sorted partition the monotonically increasing id counts rows in order; each partition then
    adds the row count of all earlier partitions, read from a table with one row per partition.
    """
    partitions = partitions or _default_partitions(df)
    tagged = _sorted_by_range(df, order, partitions)
    # Both branches below must read the same partitions; a second range sort could cut elsewhere.
    local = materialised(
        tagged.withColumn(
            _LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33) + F.lit(1)
        )
    )
    counts = local.groupBy(_PART).agg(F.max(_LOCAL).alias("__n"))
    offsets = _partition_offsets(counts, [])
    joined = local.join(F.broadcast(offsets), _PART, "left")
    return joined.select(
        *[F.col(f"`{c}`") for c in df.columns],
        (F.col(_LOCAL) + F.col("__offset")).cast("int").alias(name),
    )


def rank_within_key(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    name: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Number each key's rows from 1 in ``order`` (no gaps; equal rows take consecutive numbers).

    Equivalent to ``row_number() OVER (PARTITION BY key ORDER BY order)``, but a key holding
    a large share of all rows is spread over several range partitions instead of one task.
    Only the first key of each partition can continue a run from earlier partitions, so the
    correction table has at most one row per partition and is broadcast.
    """
    partitions = partitions or _default_partitions(df)
    sort = [F.col(key).asc_nulls_first(), *order]
    # Three branches read the sorted partitions; sort once and let every branch read the result.
    tagged = materialised(_sorted_by_range(df, sort, partitions))
    plain, restore = _plain_times(tagged)
    schema = T.StructType(plain.schema.fields + [T.StructField(_LOCAL, T.LongType(), False)])
    local = restore(plain.mapInPandas(_key_run_numbers(key), schema))

    # The first key of every partition: nulls sort first, so order by (key is not null, key).
    first_keys = tagged.groupBy(_PART).agg(
        F.min(F.struct(F.col(key).isNotNull().alias("__has"), F.col(key).alias("__k"))).alias("__f")
    ).select(_PART, F.col("__f.__k").alias(key))
    # Rows per (partition, key), only for keys that start some partition: any other key of a
    # partition cannot occur in an earlier one, so its offset is 0.
    counts = (
        tagged.join(
            F.broadcast(first_keys.select(F.col(key).alias("__fk")).distinct()),
            F.col(key).eqNullSafe(F.col("__fk")),
            "left_semi",
        )
        .groupBy(_PART, key)
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    offsets = _partition_offsets(counts, [key]).withColumnRenamed(key, "__ok").withColumnRenamed(_PART, "__op")
    joined = local.join(
        F.broadcast(offsets),
        (F.col(_PART) == F.col("__op")) & F.col(key).eqNullSafe(F.col("__ok")),
        "left",
    )
    return joined.select(
        *[F.col(f"`{c}`") for c in df.columns],
        (F.col(_LOCAL) + F.coalesce(F.col("__offset"), F.lit(0))).cast("int").alias(name),
    )

"""Joins on keys that a few values crowd, such as a wallet with a tenth of all transactions.

``crowded_keys`` finds them, ``dealt_out`` splits their rows over several tasks, and ``repeated`` gives
each of these tasks the matching rows of the other side. Join on the keys and ``part``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.sources.checkpoints import materialised


def crowded_keys(rows: DataFrame, keys: list[str], slices: int = 1000, least: int = 10_000) -> DataFrame:
    """The keys with more than one in ``slices`` of all rows (and more than ``least``), with the ``parts`` to deal them into.

    There are fewer than ``slices`` such keys however many rows there are, so the result may be broadcast.
    ``rows`` is read twice; give it written rows.
    """
    limit = max(rows.count() // slices, least)
    counted = rows.groupBy(*keys).agg(F.count("*").alias("n")).where(F.col("n") > limit)
    return materialised(counted.select(*keys, F.ceil(F.col("n") / limit).cast("int").alias("parts")))


def _with_parts(rows: DataFrame, crowded: DataFrame) -> DataFrame:
    keys = [c for c in crowded.columns if c != "parts"]
    return rows.join(F.broadcast(crowded), keys, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))


def dealt_out(rows: DataFrame, crowded: DataFrame) -> DataFrame:
    """``rows`` with a ``part``, which differs among the rows of a crowded key and is 0 for all others."""
    part = F.pmod(F.xxhash64(*rows.columns), F.col("parts")).cast("int")
    return _with_parts(rows, crowded).withColumn("part", part).drop("parts")


def repeated(rows: DataFrame, crowded: DataFrame) -> DataFrame:
    """``rows`` once for each ``part`` of their key."""
    return _with_parts(rows, crowded).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")

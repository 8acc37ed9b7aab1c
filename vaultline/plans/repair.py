"""Category values that are misspelt, mapped to the accepted value that they stand for."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPTED: dict[str, tuple[str, ...]] = {
    "location_region": ("AFRICA", "ASIA", "EUROPE", "NORTH AMERICA", "SOUTH AMERICA"),
    "transaction_type": ("PURCHASE", "SALE", "TRANSFER", "PHISHING", "SCAM"),
    "purchase_pattern": ("FOCUSED", "RANDOM", "HIGH_VALUE"),
    "age_group": ("NEW", "ESTABLISHED", "VETERAN"),
    "anomaly": ("LOW_RISK", "MODERATE_RISK", "HIGH_RISK"),
}


def nearest_accepted(value: Column, accepted: tuple[str, ...]) -> Column:
    """``edits`` and ``repaired`` of a category value, as a struct.

    ``edits`` is the smallest number of characters to insert, delete or replace that makes the value an
    accepted one; white space at its edges does not count. ``repaired`` is that accepted value if no other is
    as near and the edits are at most a quarter of its length, else null.
    """
    bare = F.regexp_replace(value, r"(?U)^\s+|\s+$", "")
    distances = [F.levenshtein(bare, F.lit(a)) for a in accepted]
    edits = reduce(F.least, distances) if len(distances) > 1 else distances[0]
    ties = F.size(F.array_compact(F.array(*[F.when(d == edits, 1) for d in distances])))
    chosen = F.coalesce(*[F.when((d == edits) & (4 * d <= len(a)), F.lit(a)) for d, a in zip(distances, accepted, strict=True)])
    return F.struct(edits.alias("edits"), F.when(ties == 1, chosen).alias("repaired"))


def category_repairs(silver: DataFrame) -> DataFrame:
    """One row per category column and distinct value: ``column_name``, ``value``, ``row_count``, ``edits``, ``repaired``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in ACCEPTED])
    counted = silver.select(F.inline(pairs)).where("value is not null").groupBy("column_name", "value").agg(F.count("*").alias("row_count"))
    nearest = F.coalesce(*[F.when(F.col("column_name") == c, nearest_accepted(F.col("value"), accepted)) for c, accepted in ACCEPTED.items()])
    return counted.withColumn("nearest", nearest).select("column_name", "value", "row_count", "nearest.edits", "nearest.repaired")


def repaired(silver: DataFrame) -> DataFrame:
    """``silver`` with every misspelt category value replaced; accepted and unknown values stay. One narrow pass."""

    def value(column: str) -> Column:
        found, accepted = F.col(column), ACCEPTED[column]
        return F.when(found.isin(*accepted), found).otherwise(F.coalesce(nearest_accepted(found, accepted)["repaired"], found))

    return silver.withColumns({c: value(c) for c in ACCEPTED})

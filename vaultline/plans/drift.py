"""Whether the numbers of a landing file are spread unlike those of all files before it.

Each file is summed up in one quantile sketch per column. Sketches merge, so a new file is compared with
the stored sketches of earlier files, and their rows are not read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUMBERS = ("amount", "risk_score", "login_frequency", "session_duration")
#: Size of a sketch; it puts ranks within about 0.002 of their true value.
SKETCH_SIZE = 2048
#: Steps between the quantiles that stand for a spread.
GRID = 1000


def file_summaries(silver: DataFrame, file: str = "src_file") -> DataFrame:
    """``file``, ``column_name``, ``value_count`` and ``sketch`` per file and number column of silver rows.

    A column without values in a file has a null sketch. One grouped aggregate, summed up before its shuffle.
    """
    # sketches hold no NaN, which lies above all numbers
    largest = F.lit(1.7976931348623157e308)
    pairs = []
    for name in NUMBERS:
        x = F.col(name).cast("double")
        placed = F.when(F.isnan(x), F.lit(float("inf"))).when(x > largest, largest).otherwise(x)
        pairs.append(F.struct(F.lit(name).alias("column_name"), placed.alias("x")))
    cells = silver.select(file, F.inline(F.array(*pairs)))
    counted = cells.groupBy(file, "column_name").agg(F.count("x").alias("value_count"), F.kll_sketch_agg_double("x", SKETCH_SIZE).alias("sketch"))
    return counted.withColumn("sketch", F.when(F.col("value_count") > 0, F.col("sketch")))


def _distances(pairs: DataFrame, by: list[str]) -> DataFrame:
    """``distance`` per row of ``pairs``: the greatest difference between the shares of values up to any number.

    Each sketch stands for evenly spaced quantiles, so a share is the part of the quantiles up to a number.
    """
    ranks = F.array(*[F.lit(i / GRID) for i in range(GRID + 1)])
    own, earlier = (pairs.select(*by, F.explode(F.kll_sketch_get_quantile_double(side, ranks)).alias("x")) for side in ("sketch", "earlier"))
    points = own.withColumn("sign", F.lit(1)).unionByName(earlier.withColumn("sign", F.lit(-1)))
    lead = F.sum("sign").over(Window.partitionBy(*by).orderBy("x"))
    return points.select(*by, F.abs(lead).alias("lead")).groupBy(*by).agg((F.max("lead") / (GRID + 1)).alias("distance"))


def delivery_drift(summaries: DataFrame, files: DataFrame, file: str = "src_file") -> DataFrame:
    """Each file's ``distance`` from all earlier files per column, and whether it has ``drifted``.

    ``files`` gives the arrival (``file_name``, ``arrived_at``); files that it does not list come last. A file has
    drifted when the distance is above ``0.05 + 2 * sqrt(1 / value_count + 1 / earlier_count)``, which leaves room
    for chance in small files. Both are null when one side has no values. Distances are off by less than 0.01.
    """
    arrivals = files.groupBy(F.col("file_name").alias(file)).agg(F.min("arrived_at").alias("arrived"))
    # one row per file and column; the sketches before a file are merged one by one
    before = Window.partitionBy("column_name").orderBy(F.col("arrived").asc_nulls_last(), file).rowsBetween(Window.unboundedPreceding, -1)
    placed = summaries.join(arrivals, file, "left").withColumns(
        {"earlier_count": F.coalesce(F.sum("value_count").over(before), F.lit(0)), "earlier": F.kll_merge_agg_double("sketch").over(before)}
    )
    both = placed.where("value_count > 0 and earlier_count > 0")
    judged = placed.join(_distances(both, [file, "column_name"]), [file, "column_name"], "left")
    limit = F.expr("0.05D + 2 * sqrt(1 / value_count + 1 / earlier_count)")
    drifted = F.when(F.col("distance").isNotNull(), F.col("distance") > limit)
    return judged.select(file, "column_name", "value_count", "earlier_count", "distance", drifted.alias("drifted"))

"""Traits that high-risk sales often have together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.plans.gold import sales

COLUMNS = ("age_group", "ip_prefix", "location_region", "login_frequency", "purchase_pattern", "receiving_address", "sending_address", "session_duration")


def risky_traits(silver: DataFrame, percent: int = 2) -> DataFrame:
    """Sets of two or more traits that at least ``percent`` hundredths of the risky sales share.

    A trait is ``column=value``; null and empty values are none. ``risky_count`` and ``sale_count`` count the risky
    sales (``HIGH_RISK``) and all sales with the whole set, and ``lift`` is its share of the former over its share
    of the latter. A set can only be frequent if each of its traits is, so sales keep their frequent traits first,
    of which there are at most ``100 / percent`` per column. Sets are then counted within tasks before they move.
    """
    traits = [F.when(F.col(c).cast("string") != "", F.concat(F.lit(f"{c}="), F.col(c).cast("string"))) for c in COLUMNS]
    risky = F.coalesce(F.col("anomaly") == "HIGH_RISK", F.lit(False))
    rows = sales(silver).select(F.array_compact(F.array(*traits)).alias("traits"), risky.alias("risky"))
    totals = rows.agg(F.count("*").alias("n"), F.count_if("risky").alias("r")).first()
    often = f"100 * risky_count >= {percent} * {totals['r']} and risky_count > 0"
    single = rows.where("risky").select(F.explode("traits").alias("trait")).groupBy("trait").agg(F.count("*").alias("risky_count"))
    frequent = F.array(*[F.lit(row["trait"]) for row in single.where(often).select("trait").collect()]).cast("array<string>")

    kept = rows.select(F.filter("traits", lambda t: F.array_contains(frequent, t)).alias("traits"), "risky")
    # every subset, as the traits whose bit is set in a number
    chosen = F.expr("transform(sequence(0, shiftleft(1, size(traits)) - 1), m -> filter(traits, (t, i) -> getbit(m, i) = 1))")
    sets = kept.select(F.explode(chosen).alias("traits"), "risky").where(F.size("traits") > 1)
    counted = sets.groupBy("traits").agg(F.count_if("risky").alias("risky_count"), F.count("*").alias("sale_count")).where(often)
    lift = F.expr(f"(risky_count / {totals['r']}D) / (sale_count / {totals['n']}D)") if totals["r"] else F.lit(None).cast("double")
    return counted.select("traits", "risky_count", "sale_count", lift.alias("lift"))

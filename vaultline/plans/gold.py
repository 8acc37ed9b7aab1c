"""Gold layer: small published summaries of the silver transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.cleansing import label_blank, round_half_away
from vaultline.operators.ranking import latest_per_key, number_rows, top_k

SALE = "SALE"


def sales(silver: DataFrame) -> DataFrame:
    """Rows whose transaction type is exactly ``SALE`` (null is not a sale)."""
    return silver.where(F.col("transaction_type") == F.lit(SALE))


def region_risk(silver: DataFrame) -> DataFrame:
    """Mean risk score (unrounded) and row count per exact region value; null regions form one group."""
    return silver.groupBy("location_region").agg(
        F.avg("risk_score").alias("mean_risk"), F.count(F.lit(1)).alias("row_count")
    )


def rank_regions(grouped: DataFrame) -> DataFrame:
    """Regions with their rounded mean risk, numbered highest first (nulls last, ties by region)."""
    return number_rows(
        grouped, [F.col("avg_risk_score").desc_nulls_last(), F.col("location_region").asc()]
    )


def ranked_regions(silver: DataFrame) -> DataFrame:
    """The non-null regions of silver, ranked."""
    grouped = (
        silver.where(F.col("location_region").isNotNull())
        .groupBy("location_region")
        .agg(
            round_half_away(F.avg("risk_score")).alias("avg_risk_score"),
            F.count(F.lit(1)).alias("total_transactions"),
        )
    )
    return rank_regions(grouped)


def labelled(ranked: DataFrame) -> DataFrame:
    """Ranked regions as the gold table shows them."""
    return ranked.select(
        "position",
        label_blank(F.col("location_region")).alias("location_region"),
        "avg_risk_score",
        "total_transactions",
    )


def risk_by_region(silver: DataFrame) -> DataFrame:
    """Regional risk table: ``(position, location_region, avg_risk_score, total_transactions)``.

    Groups are formed on the cleansed value first and labelled afterwards, so a blank region and
    a literal ``UNKNOWN`` stay two rows that share one label.
    """
    return labelled(ranked_regions(silver))


def latest_sales(silver: DataFrame) -> DataFrame:
    """Each receiver's latest sale: greatest timestamp, ties by the larger amount (NaN largest)."""
    return latest_per_key(sales(silver), "receiving_address", ["timestamp", "amount"], ["amount", "timestamp"])


def top_latest_sales(silver: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest of the receivers' latest sales: ``(position, receiving_address, amount, timestamp)``.

    Sales are filtered first, so a receiver's later non-sale does not hide its latest sale;
    then each receiver keeps one sale; then the largest amounts win, ties by receiver.
    """
    return largest(latest_sales(silver), k)


def largest(latest: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest amounts among receivers' latest sales, ties by receiver."""
    best = top_k(
        latest,
        [F.col("amount").desc(), F.col("receiving_address").asc_nulls_last()],
        k,
    )
    return best.select("position", "receiving_address", "amount", "timestamp")

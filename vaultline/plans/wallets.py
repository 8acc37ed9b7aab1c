"""Profiles of wallets for fraud analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def wallet_profiles(silver: DataFrame) -> DataFrame:
    """One row per wallet that sent or received: counts, amounts, counterparties, times and risk.

    A transaction from a wallet to itself counts as sent and as received, but once for risk. Rows are
    first summed per wallet and counterparty, which shrinks a busy wallet before its profile is made
    and turns the distinct count of counterparties into a plain one.
    """
    sender, receiver = F.col("sending_address"), F.col("receiving_address")
    itself = sender.eqNullSafe(receiver)

    def side(wallet, other, sent, received):
        return F.struct(wallet.alias("wallet"), other.alias("other"), sent.alias("sent"), received.alias("received"))

    yes, no = F.lit(True), F.lit(False)
    sides = F.when(itself, F.array(side(sender, receiver, yes, yes))).otherwise(
        F.array(side(sender, receiver, yes, no), side(receiver, sender, no, yes))
    )
    rows = silver.select("timestamp", "amount", "risk_score", "anomaly", F.inline(sides)).where("wallet != ''")
    per_pair = rows.groupBy("wallet", "other").agg(
        F.count_if("sent").alias("sent_count"),
        F.sum(F.when(F.col("sent"), F.col("amount")).otherwise(0.0)).alias("sent_amount"),
        F.count_if("received").alias("received_count"),
        F.sum(F.when(F.col("received"), F.col("amount")).otherwise(0.0)).alias("received_amount"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.sum("risk_score").alias("risk"),
        F.count("risk_score").alias("scored"),
        F.count_if(F.col("anomaly") == "HIGH_RISK").alias("high_risk_count"),
    )
    return per_pair.groupBy("wallet").agg(
        F.sum("sent_count").alias("sent_count"),
        F.sum("sent_amount").alias("sent_amount"),
        F.sum("received_count").alias("received_count"),
        F.sum("received_amount").alias("received_amount"),
        F.count_if((F.col("other") != "") & (F.col("other") != F.col("wallet"))).alias("counterparties"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.try_divide(F.sum("risk"), F.sum("scored")).alias("mean_risk_score"),
        F.sum("high_risk_count").alias("high_risk_count"),
    )

"""How wallets behave over time: what was known before a sale, and bursts of payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.operators.timelines import with_neighbours, with_past, with_series
from vaultline.plans.gold import SALE
from vaultline.sources.checkpoints import materialised


def sale_history(silver: DataFrame) -> DataFrame:
    """Each sale with what its sender and its receiver had sent and received before it.

    ``sender_count``, ``sender_amount``, ``sender_high_risk`` and ``sender_last`` describe all earlier rows with
    the same sender, the ``receiver_`` columns those with the same receiver. Rows of the same instant count for
    neither. A null or empty address has no past.
    """
    rows = silver.select("timestamp", "sending_address", "receiving_address", "amount", "transaction_type", "anomaly")
    rows = rows.withColumns({side: F.nullif(F.col(f"{verb}_address"), F.lit("")) for side, verb in (("sender", "sending"), ("receiver", "receiving"))})
    rows = rows.withColumn("sale", F.coalesce(F.col("transaction_type") == SALE, F.lit(False)))
    # of other transactions, each side needs only what it counts
    found = rows.withColumns({c: F.when(F.col("sale"), F.col(c)) for c in ("sending_address", "receiving_address", "receiver")})
    others = rows.where(~F.col("sale")).select("receiver", "timestamp", "amount", "anomaly", "sale")
    for side in ("sender", "receiver"):
        if side == "receiver":
            found = found.unionByName(others, allowMissingColumns=True)
        counts = {f"{side}_count": F.lit(True), f"{side}_high_risk": F.col("anomaly") == "HIGH_RISK"}
        found = with_past(found, side, "timestamp", counts, {f"{side}_amount": F.col("amount")}, f"{side}_last", source=rows).where("sale")
    past = [f"{side}_{what}" for side in ("sender", "receiver") for what in ("count", "amount", "high_risk", "last")]
    return found.select("timestamp", "sending_address", "receiving_address", "amount", *past)


def payment_bursts(silver: DataFrame, gap_seconds: int = 600, least: int = 3) -> DataFrame:
    """Series of one sender's transactions, each at most ``gap_seconds`` after the one before: at least ``least`` of them.

    One row per burst with its first and last time, number of transactions, total amount and number of
    distinct receivers. Give each transaction once, or repeated lines make bursts. Rows without a time or
    a sender are left out.
    """
    sent = silver.where("sending_address != ''").select(F.col("sending_address").alias("wallet"), "timestamp", "amount", "receiving_address")
    if least > 1:
        # most transactions stand alone; written once, since the steps below read the others several times
        sent = materialised(with_neighbours(sent, "wallet", "timestamp", gap_seconds))
    series = with_series(sent, ["wallet"], "timestamp", gap_seconds)
    # summed per receiver first: the distinct count of a busy wallet becomes a plain one
    per_receiver = series.groupBy("wallet", "series", "receiving_address").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("n"), F.sum("amount").alias("amount")
    )
    bursts = per_receiver.groupBy("wallet", "series").agg(
        F.min("first").alias("started_at"),
        F.max("last").alias("ended_at"),
        F.sum("n").alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        F.count_if(F.col("receiving_address") != "").alias("receivers"),
    )
    return bursts.where(F.col("transaction_count") >= least).drop("series")

"""Gold tables that follow the landing files as they arrive.

Landing lines are read as a stream and cleansed. What the gold tables and the quality gate need is kept
as streaming state: sums per region and the latest sale per receiver. A new file only changes the state
of the regions and receivers in it, and rows are never read again. Spark's checkpoint ties the state to
the files that it holds, so a restart counts each file once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultline.functions.cleansing import round_half_away
from vaultline.operators import quality as Q
from vaultline.plans import gold
from vaultline.plans.refresh import GOLD_RISK, GOLD_TOP
from vaultline.plans.silver import cleanse
from vaultline.schema import CONTRACT_COLUMNS, to_bronze
from vaultline.sources.dropped import fields
from vaultline.sources.landing import source_file
from vaultline.sources.tables import TableStore

STATE = "gold_state"
_REGION, _RECEIVER = "region", "receiver"


def landing_rows(spark: SparkSession, landing_root: str, manifest: DataFrame, files_per_batch: int = 256) -> DataFrame:
    """The silver rows of the landing files under ``landing_root``, as a stream.

    ``manifest`` gives each file's ``delimiter`` and ``header`` and must list a file before it arrives. A file may be
    a folder of parts, each with the header. A line that does not fit the header stops the stream.
    Every batch rewrites what is kept per receiver, so a long backlog is best taken in few large batches.
    """
    lines = (
        spark.readStream.option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        # copies can keep old modification times; by default the stream would skip them
        .option("maxFileAge", "36500d")
        .text(landing_root)
        .where("value != ''")
        .select("value", source_file(landing_root).alias("file_name"))
    )
    # what a file's lines need to know of its header is worked out once per file
    places = F.array(*[F.array_position("header", F.lit(c)).cast("int") for c in CONTRACT_COLUMNS])
    layouts = manifest.select("file_name", "delimiter", F.size("header").alias("width"), F.expr("array_join(header, delimiter)").alias("header_line"), places.alias("places"))
    rows = lines.join(layouts, "file_name").where("value != header_line")
    split = rows.withColumn("fields", fields(F.col("value"), F.col("delimiter")))
    fits = F.coalesce(F.size("fields") == F.col("width"), F.lit(False))
    values = F.when(fits, F.col("fields")).otherwise(F.raise_error(F.concat(F.lit("line does not fit its header: "), "value")))
    split = split.withColumn("fields", values)
    return cleanse(to_bronze(split.select(*[F.get("fields", F.col("places")[i] - 1).alias(c) for i, c in enumerate(CONTRACT_COLUMNS)])))


def _kept(silver: DataFrame) -> DataFrame:
    """The state: one row per region (sums and broken checks) and per receiver (its latest sale)."""
    broken = [F.coalesce(c.breaks(silver), F.lit(False)).cast("bigint") if c.breaks else F.lit(0).cast("bigint") for c in Q.default_suite()]
    latest = F.when(F.col("transaction_type") == gold.SALE, F.struct("timestamp", "amount"))
    nothing = F.lit(None)
    region = F.struct(
        F.lit(_REGION).alias("kind"), F.col("location_region").alias("name"), F.col("risk_score").alias("risk"),
        F.col("amount").isNull().cast("bigint").alias("no_amount"), F.array(*broken).alias("broken"), F.lit(None).cast("struct<timestamp:timestamp,amount:double>").alias("latest"),
    )
    receiver = F.struct(
        F.lit(_RECEIVER).alias("kind"), F.col("receiving_address").alias("name"), nothing.cast("double").alias("risk"),
        nothing.cast("bigint").alias("no_amount"), nothing.cast("array<bigint>").alias("broken"), latest.alias("latest"),
    )
    rows = silver.select(F.inline(F.when(latest.isNotNull(), F.array(region, receiver)).otherwise(F.array(region))))
    return rows.groupBy("kind", "name").agg(
        F.count("*").alias("rows"),
        F.sum("risk").alias("risk"),
        F.count("risk").alias("scored"),
        F.sum("no_amount").alias("no_amount"),
        F.array(*[F.sum(F.col("broken")[i]) for i in range(len(broken))]).alias("broken"),
        F.max("latest").alias("latest"),
    )


def _gate_passes(state: DataFrame) -> bool:
    """Whether all default checks pass on the rows that the state holds."""
    suite = Q.default_suite()
    totals = state.where(F.col("kind") == _REGION).agg(
        F.sum("rows").alias("rows"),
        F.sum("no_amount").alias("no_amount"),
        (F.sum("risk") / F.sum("scored")).alias("mean_risk"),
        F.array(*[F.sum(F.col("broken")[i]) for i in range(len(suite))]).alias("broken"),
    )
    metrics = [F.col("broken")[i] for i in range(len(suite))]
    metrics[0], metrics[2], metrics[6] = F.col("rows"), F.col("no_amount") / F.col("rows"), round_half_away(F.col("mean_risk"))
    passed = [F.coalesce(c.rule(F.coalesce(m.cast("double"), F.lit(0.0))), F.lit(False)) for c, m in zip(suite, metrics, strict=True)]
    return totals.select(F.forall(F.array(*passed), lambda p: p)).first()[0]


def gold_tables(state: DataFrame) -> dict[str, DataFrame]:
    """Both gold tables from the state."""
    regions = state.where((F.col("kind") == _REGION) & F.col("name").isNotNull()).select(
        F.col("name").alias("location_region"), round_half_away(F.try_divide("risk", "scored")).alias("avg_risk_score"), F.col("rows").alias("total_transactions")
    )
    latest = state.where(F.col("kind") == _RECEIVER).select(F.col("name").alias("receiving_address"), "latest.amount", "latest.timestamp")
    return {GOLD_RISK: gold.labelled(gold.rank_regions(regions)), GOLD_TOP: gold.largest(latest)}


def start_live_gold(silver: DataFrame, store: TableStore, checkpoint_path: str, processing_time: str | None = None) -> StreamingQuery:
    """Keep both gold tables in ``store`` current; they are replaced after each batch that leaves the gate open.

    Without ``processing_time`` the query stops when it has seen every file that is there.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        # written once, because several results are read from it
        store.replace(STATE, batch)
        state = store.read(STATE)
        if _gate_passes(state):
            for name, table in gold_tables(state).items():
                store.replace(name, table)

    writer = _kept(silver).writeStream.outputMode("complete").option("checkpointLocation", checkpoint_path).foreachBatch(publish)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def current_gold(store: TableStore) -> DataFrame:
    """Both tables as the files seen so far give them, whether or not the gate lets them pass, in one table."""
    state = store.read(STATE)
    passes = _gate_passes(state)
    regions, top = (table.withColumn("gold_table", F.lit(name)) for name, table in gold_tables(state).items())
    columns = ["gold_table", "position", "location_region", "avg_risk_score", "total_transactions", "receiving_address", "amount", "timestamp"]
    return regions.unionByName(top, allowMissingColumns=True).select(*columns, F.lit(passes).alias("gate_passed"))

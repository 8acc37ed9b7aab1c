"""Incremental silver: cleanse landing files as their arrival records stream in.

Arrival records (``file_name``, ``arrived_at``, ``delimiter``, ``header``) are read as a
Structured Streaming file source. Each micro-batch reads the files it names with their own
delimiter and header, cleanses them exactly as the batch silver job does, and writes them into
the silver folder's partition for that batch id. The checkpoint fixes which arrival records
belong to each batch id, and a replayed batch overwrites its own partition, so a restart at any
point neither loses a file nor writes one twice. Rows are never dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vaultline.plans.silver import cleanse
from vaultline.schema import CONTRACT_COLUMNS, to_bronze
from vaultline.sources.landing import read_landing_text

BATCH_COLUMN = "batch_id"

ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("arrived_at", T.TimestampType(), False),
        T.StructField("delimiter", T.StringType(), False),
        T.StructField("header", T.ArrayType(T.StringType(), False), False),
    ]
)


def arrivals_stream(spark: SparkSession, arrivals_dir: str, files_per_batch: int = 256) -> DataFrame:
    """Arrival records as a stream, oldest files first, at most ``files_per_batch`` record files per batch."""
    return (
        spark.readStream.schema(ARRIVAL_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        # Copies can keep old modification times; by default the stream would skip such records.
        .option("maxFileAge", "36500d")
        .json(arrivals_dir)
    )


def _cleanse_batch(landing_root: str, silver_path: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        # One record per arrived file: the batch's file list is small and plans the CSV scan.
        manifest = batch.orderBy("arrived_at", "file_name").collect()
        if not manifest:
            return
        spark = batch.sparkSession
        silver = cleanse(to_bronze(read_landing_text(spark, landing_root, manifest)))
        (
            silver.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(silver_path)
        )

    return process


def start_landing_to_silver(
    arrivals: DataFrame,
    landing_root: str,
    silver_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the incremental cleansing query; returns the running ``StreamingQuery``."""
    writer = arrivals.writeStream.foreachBatch(_cleanse_batch(landing_root, silver_path)).option(
        "checkpointLocation", checkpoint_path
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """The streamed silver table, without its batch partition column."""
    return spark.read.parquet(silver_path).select(*[F.col(f"`{c}`") for c in CONTRACT_COLUMNS])

"""A training corpus in five stages: good documents, without boilerplate lines, near copies or
benchmark passages, packed into fixed-length sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that it keeps; the last
returns their packed pieces. ``run`` writes what every stage returns, so that the next one reads
finished rows and a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.decontamination import find_benchmark_passages
from vaultline.llm.jaccard_join import similar_components
from vaultline.llm.jobs import vocabulary_file
from vaultline.llm.packing import pack_documents
from vaultline.llm.quality import score_quality, train_quality_model
from vaultline.llm.shared_lines import drop_shared_lines


def _bundled(docs: DataFrame, used: list[str]) -> DataFrame:
    """``docs`` with all columns but ``used`` in one, so that their names cannot clash with added columns."""
    return docs.select(*used, F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in used]).alias("others"))


def _unbundled(bundled: DataFrame, used: list[str], columns: list[str]) -> DataFrame:
    return bundled.select(*[F.col(c) if c in used else F.col("others").getField(c).alias(c) for c in columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts, unchanged.

    Null and blank texts go. Equal texts share their fate.
    """
    used = ["doc_id", "text"]
    scored = score_quality(_bundled(docs, used), train_quality_model(docs))
    return _unbundled(scored.where("keep"), used, docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that many sites share. ``n_chars`` follows the text; a null text stays null."""
    used = ["doc_id", "text", "source"]
    cleaned = _unbundled(drop_shared_lines(_bundled(docs, used)), used, docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies. Null and blank texts have no copies and stay."""
    first = similar_components(docs).where("component_id = doc_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi")


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that repeat no benchmark item; null and blank texts repeat none."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return docs.join(find_benchmark_passages(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 1,024 tokens. An empty text has an end mark alone."""
    return pack_documents(docs.select("doc_id", "text"), vocabulary_file())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_shared_lines),
    ("near-copy removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated_documents),
    ("sequence packing", pack_into_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; results lie in a new folder under the session's checkpoint folder."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    target = os.path.join(folder, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs

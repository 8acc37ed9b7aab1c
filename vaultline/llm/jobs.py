"""Ready-to-run training-data jobs over a folder of tables (``documents``, ``pages``, ``embeddings``, ...)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm import language, quality, shared_lines
from vaultline.llm.collocations import collocations
from vaultline.llm.decontamination import find_benchmark_passages
from vaultline.llm.jaccard_join import similar_components
from vaultline.llm.neighbours import nearest_neighbours
from vaultline.llm.odd_sketches import near_copies
from vaultline.llm.packing import pack_documents
from vaultline.llm.page_text import extract_text
from vaultline.llm.repeated_text import remove_repeated_text
from vaultline.llm.url_model import UrlRule, judge_urls
from vaultline.llm.vector_codes import codebook_digest, encode_vectors, train_codebooks
from vaultline.sources.checkpoints import materialised


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled two thirds of the corpus."""
    docs = _table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = language.train_language_model(docs.where("not held_out"))
    return language.identify_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    return shared_lines.drop_shared_lines(_table(spark, folder, "documents"))


#: Hosts and paths with a fixed verdict; the language model judges all other URLs.
URL_RULES = [
    UrlRule("allow", "org/"),
    UrlRule("block", "example.org/es/"),
    UrlRule("block", "example.org/en/1"),
    UrlRule("allow", "com/fr/"),
    UrlRule("block", "com/de/"),
]


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).drop("url")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the item and the similarity."""
    return find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document and whether it is good enough to keep."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return quality.score_quality(docs, quality.train_quality_model(docs)).drop("text")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces packed into sequences of 1,024 tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pack_documents(docs, vocabulary_file())


def vocabulary_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 four-word shingles, directly or by way of others."""
    return similar_components(_table(spark, folder, "documents"), shingle=4, percent=85)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), "vec_id % 50 = 0")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(_table(spark, folder, "pages"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 100-byte strings that occur earlier, as counts and a digest."""
    left = remove_repeated_text(_table(spark, folder, "documents"))
    return left.withColumn("kept_sha256", F.sha2("remaining", 256)).drop("remaining")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """An eight-part code for every embedding, with its error and the error of all embeddings of its label."""
    vectors = _table(spark, folder, "embeddings")
    codebooks = train_codebooks(vectors)
    coded = materialised(encode_vectors(vectors, codebooks, keep=["label"]))
    per_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    with_label = coded.join(per_label, F.col("label").eqNullSafe(F.col("of_label")))
    return with_label.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 five-word shingles, and the one to keep of each."""
    return near_copies(_table(spark, folder, "documents"), shingle=5, percent=85)


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return collocations(_table(spark, folder, "documents")).withColumnRenamed("grp", "lang")

"""Benchmark decontamination: find passages of documents that repeat benchmark items.

1. Every five-word shingle of every document (and shorter runs, if items are that short) is looked up among the items' shingles. A hit at word
   ``p`` with the item's shingle ``q`` proposes the item-sized window that starts at ``p - q``. A
   window without a common shingle has similarity 0, so none is missed.
2. A window is compared with the items of its size that share one of their rarest shingles with it.
   These shingles hold so much of an item's weight that no window without them is similar enough.
   Each window and each item gets a 64-bit SimHash of its words; pairs whose fingerprints are further
   apart than similar texts ever get are dropped.
3. The other pairs are verified by exact similarity: the share of the item's shingle weight that the
   window has. Shingles that several items share weigh less.

Only Spark's own functions run.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.sources.checkpoints import materialised

SHINGLE = 5
#: Tables of at most this many rows (under 100 MB) are broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of the words (runs of letters and digits, lower-cased) of a text."""
    hashes = F.transform(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: F.xxhash64(w))
    return F.array_remove(hashes, F.xxhash64(F.lit("")))  # before a leading mark and after a last one


def _shingles(words: Column, length: int = SHINGLE) -> Column:
    """Hash of each run of ``length`` words; fewer words are one run, and none have none."""
    last = F.greatest(F.size(words) - length, F.lit(0))
    # words beyond the end are null, which leaves a hash as it is
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(length)]))
    return F.when(F.size(words) > 0, runs).otherwise(F.array().cast("array<long>"))


def _simhash(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Fingerprint of the ``words`` array of each row: each bit is that of most words.

    Thirty-two sums count the 64 bits, two counters of 32 bits in each; no array has more words than
    such a counter holds.
    """
    lanes = [F.sum(F.shiftrightunsigned("word", k).bitwiseAND(F.lit(0x0000000100000001))).alias(f"lane{k}") for k in range(32)]
    counted = rows.select(*keys, F.explode("words").alias("word")).groupBy(*keys).agg(F.count("*").alias("n"), *lanes)
    print_ = F.lit(0).cast("long")
    for k in range(32):
        for lane in range(2):
            ones = F.shiftrightunsigned(f"lane{k}", 32 * lane).bitwiseAND(F.lit(0xFFFFFFFF))
            bit = F.when(ones * 2 > F.col("n"), F.shiftleft(F.lit(1).cast("long"), k + 32 * lane)).otherwise(F.lit(0).cast("long"))
            print_ = print_.bitwiseOR(bit)
    return counted.select(*keys, print_.alias("fingerprint"))


def bits_apart(similarity: float) -> int:
    """How many bits the fingerprints of texts with this share of common words may differ.

    Each bit differs with probability ``acos(similarity) / pi``. Five standard deviations above the
    mean leave out fewer than one similar text in 100,000.
    """
    share = math.acos(similarity) / math.pi
    return math.ceil(64 * share + 5 * math.sqrt(64 * share * (1 - share)))


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    item_text: str = "text",
    item_key: str = "item_id",
    similarity: float = 0.8,
) -> DataFrame:
    """One row per document and benchmark item that the document repeats.

    Returns ``key``, ``item_key``, ``start`` (word number in the document, from 0) and ``similarity``
    of the best window. Texts and items that are null or have no words match nothing; an item of fewer than
    five words is one shingle, found only as a whole. Of items with the same text, each is reported. Extra columns of both tables are ignored.
    """
    benchmark = items.select(F.col(item_key).alias("item"), word_hashes(F.col(item_text)).alias("words"))
    benchmark = benchmark.where(F.size("words") > 0).dropDuplicates(["item", "words"])
    benchmark = materialised(benchmark.withColumn("size", F.size("words")).withColumn("item_hash", F.xxhash64("words")))
    placed = benchmark.select("item", "item_hash", "size", F.posexplode(_shingles(F.col("words"))).alias("at", "shingle"))
    total = benchmark.select("item_hash").distinct().count()
    frequency = placed.groupBy("shingle").agg(F.countDistinct("item_hash").alias("df"))
    weights = (
        placed.select("item_hash", "shingle").distinct().join(frequency, "shingle")
        .select("item_hash", "shingle", F.log1p(F.lit(float(total)) / F.col("df")).alias("weight"))
    )
    weights = materialised(weights)
    small = placed.count() <= BROADCAST_ROWS
    hint = F.broadcast if small else (lambda df: df)

    # 1. windows that share a shingle with an item of their size
    source = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("body"), word_hashes(F.col(text)).alias("words"))
    runs = source.select("doc", "body", F.posexplode(_shingles(F.col("words"))).alias("pos", "shingle"))
    for row in benchmark.where(F.col("size") < SHINGLE).select("size").distinct().collect():
        runs = runs.union(source.select("doc", "body", F.posexplode(_shingles(F.col("words"), row["size"]))))
    hits = (
        runs.join(hint(placed.select("shingle", "at", "size").distinct()), "shingle")
        .select("doc", "body", F.greatest(F.col("pos") - F.col("at"), F.lit(0)).alias("start"), "size")
        .groupBy("doc", "body")
        .agg(F.collect_set(F.struct("start", "size")).alias("windows"))
    )
    hits = materialised(hits)
    near = F.broadcast if hits.count() <= BROADCAST_ROWS // 10 else (lambda df: df)
    windows = (
        source.join(near(hits), ["doc", "body"])
        .dropDuplicates(["doc", "body"])
        .select("doc", "body", "words", F.explode("windows").alias("w"))
        .select("doc", "body", "w.start", "w.size", F.slice("words", F.col("w.start") + 1, F.col("w.size")).alias("words"))
    )
    windows = materialised(windows)

    # 2. items that share a rare shingle and have a near fingerprint
    window_keys = ["doc", "body", "start", "size"]
    parts = windows.select(*window_keys, F.explode(F.array_distinct(_shingles(F.col("words")))).alias("shingle"))
    item = Window.partitionBy("item_hash")
    rarer = F.sum("weight").over(item.orderBy(F.desc("weight"), "shingle").rowsBetween(Window.unboundedPreceding, 0)) - F.col("weight")
    rare = (
        weights.withColumn("needed", rarer <= (1 - similarity + 1e-6) * F.sum("weight").over(item))
        .where("needed")
        .join(benchmark.select("item_hash", "size").distinct(), "item_hash")
        .select("item_hash", "size", "shingle")
    )
    item_prints = _simhash(benchmark.dropDuplicates(["item_hash"]), ["item_hash"]).withColumnRenamed("fingerprint", "item_print")
    pairs = (
        parts.join(hint(rare), ["size", "shingle"])
        .select(*window_keys, "item_hash")
        .distinct()
        .join(_simhash(windows, window_keys), window_keys)
        .join(hint(item_prints), "item_hash")
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= bits_apart(similarity))
        .select(*window_keys, "item_hash")
    )

    # 3. exact weighted similarity
    whole = weights.groupBy("item_hash").agg(F.sum("weight").alias("all_weight"))
    scored = (
        pairs.join(parts, window_keys)
        .join(hint(weights), ["item_hash", "shingle"])
        .groupBy("doc", "body", "start", "item_hash")
        .agg(F.sum("weight").alias("weight"))
        .join(hint(whole), "item_hash")
        .withColumn("similarity", F.round(F.col("weight") / F.col("all_weight"), 9))
        .where(F.col("similarity") >= similarity)
    )
    best = scored.groupBy("doc", "item_hash").agg(F.max(F.struct("similarity", -F.col("start"))).alias("best"))
    return best.join(hint(benchmark.select("item_hash", "item").distinct()), "item_hash").select(
        F.col("doc").alias(key), F.col("item").alias(item_key), (-F.col("best")["col2"]).alias("start"), F.col("best.similarity").alias("similarity")
    )

"""Near copies of texts, found by MinHash bands and odd sketches.

Each set of shingles gets MinHash samples, cut into bands; sets that agree in a whole band are
candidates. The samples are also folded into an odd sketch, a small bitmap in which each sample flips
one bit. Where two sketches differ, an odd number of differing samples fell on the bit, so the bits of
their XOR count how far the sets are apart, and most precisely so for similar sets. A second, larger
sketch holds the shingles themselves. Its XOR never has more bits than there are shingles that only one
of the sets has, so too many bits rule a pair out for certain. Candidates whose sketches are close are
then confirmed on their full sets.

Texts with the same set form one class, and only classes are compared. The classes of a band meet the
most central class among them first, each being confirmed with the one that its sketch is closest to.
Later only classes that are still in different components are compared, so a large group of near copies
costs a comparison per member and not one per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.components import connected_components
from vaultline.llm.jaccard_join import set_print, shingle_sets
from vaultline.llm.text_arrays import mixed
from vaultline.sources.checkpoints import materialised

#: Two sets that share 85 of 100 shingles agree in none of the bands once in a million pairs.
BANDS, BAND_SAMPLES = 24, 5
SAMPLES = BANDS * BAND_SAMPLES
#: Bits of the sketch of the samples, and of the sketch of all shingles.
SAMPLE_BITS, SHINGLE_BITS = 256, 2048
#: Up to this many document keys (some tens of MB) are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000

_rng = np.random.default_rng(1123581321)
_ADDED, _FACTORS = (_rng.integers(0, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1) for _ in range(2))


def minhashes(tokens: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each of the sample hashes."""
    least = np.full(SAMPLES, np.iinfo(np.uint64).max)
    for first in range(0, len(tokens), 1024):
        values = (tokens[first : first + 1024] ^ _ADDED[:, None]) * _FACTORS[:, None]
        np.minimum(least, (values ^ (values >> np.uint64(32))).min(1), out=least)
    return least


def odd_sketch(values: np.ndarray, bits: int) -> np.ndarray:
    """``bits`` bits, each flipped by the hashed values that fall on it, as 64-bit words."""
    flips = np.bincount((values >> np.uint64(65 - bits.bit_length())).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def most_odd_bits(percent: int) -> int:
    """In how many bits the sample sketches of sets with this Jaccard index differ at most, but for one pair in a million."""
    apart = 1 - percent / 100
    samples = SAMPLES * apart + 5 * math.sqrt(SAMPLES * apart * (1 - apart))
    return math.ceil(SAMPLE_BITS / 2 * (1 - (1 - 2 / SAMPLE_BITS) ** (2 * samples)))


def _summarise(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc``, ``class`` and ``n`` per document; the first of a class in a task also has ``bands`` and ``sketch``."""
    schema = f"doc {docs.schema['doc'].dataType.simpleString()}, class long, n int, bands array<long>, sketch array<long>"

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = {0}
        for batch in batches:
            classes, sizes = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int32)
            bands: list = [None] * batch.num_rows
            sketches: list = [None] * batch.num_rows
            for row, tokens in shingle_sets(batch.column(1), shingle):
                name = classes[row] = set_print(tokens)
                sizes[row] = len(tokens)
                if name not in done:
                    done.add(name)
                    samples = minhashes(tokens)
                    banded = mixed((samples * _FACTORS).reshape(BANDS, -1).sum(1) + _ADDED[:BANDS])
                    bands[row] = banded.view(np.int64)
                    sketches[row] = np.concatenate([odd_sketch(mixed(samples + _ADDED), SAMPLE_BITS), odd_sketch(tokens, SHINGLE_BITS)])
            lists = [pa.array(c, pa.list_(pa.int64())) for c in (bands, sketches)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(classes), pa.array(sizes), *lists], names=["doc", "class", "n", "bands", "sketch"])

    return docs.mapInArrow(summarise, schema)


def _odd_bits(a: str, b: str, first: int, bits: int) -> str:
    return "(" + " + ".join(f"bit_count({a}[{i}] ^ {b}[{i}])" for i in range(first, first + bits // 64)) + ")"


def _close(a: str, b: str, percent: int) -> str:
    """Whether the sets ``a`` and ``b`` (structs of ``n`` and ``sketch``) can be similar enough."""
    samples = _odd_bits(f"{a}.sketch", f"{b}.sketch", 0, SAMPLE_BITS)
    shingles = _odd_bits(f"{a}.sketch", f"{b}.sketch", SAMPLE_BITS // 64, SHINGLE_BITS)
    return f"{samples} <= {most_odd_bits(percent)} and (100 + {percent}) * {shingles} <= (100 - {percent}) * ({a}.n + {b}.n)"


def _sets(classes: DataFrame, docs: DataFrame, shingle: int) -> DataFrame:
    """``class`` and its ``tokens``, computed from one document (``doc``) of each of the given classes."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(set_print(tokens), tokens.tobytes()) for _, tokens in shingle_sets(batch.column(0), shingle)]
            yield pa.RecordBatch.from_arrays([pa.array([s[i] for s in sets], t) for i, t in enumerate((pa.int64(), pa.binary()))], names=["class", "tokens"])

    bearers = materialised(classes.select("doc"))
    near = F.broadcast(bearers) if bearers.count() <= BROADCAST_ROWS else bearers
    return docs.join(near, "doc", "left_semi").select("text").mapInArrow(build, "class long, tokens binary")


def _confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of classes whose full sets are similar."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = np.zeros(batch.num_rows, bool)
            for i, both in enumerate(zip(*batch.columns[2:], strict=True)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in both)
                union = len(np.union1d(x, y))
                good[i] = 100 * (len(x) + len(y) - union) >= percent * union
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(good)) for c in batch.columns[:2]], names=["a", "b"])

    sets = _sets(pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(classes, "class"), docs, shingle)
    of_a, of_b = (sets.select(F.col("class").alias(c), F.col("tokens").alias(f"of_{c}")) for c in "ab")
    return pairs.select("a", "b").join(of_b, "b").join(of_a, "a").select("a", "b", "of_a", "of_b").mapInArrow(confirm, "a long, b long")


def near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Two documents are linked when their sets of distinct ``shingle``-word runs (words split at ASCII white
    space, A-Z lower-cased) have a Jaccard index of at least ``percent`` hundredths; links are confirmed on
    the full sets. ``component_id`` is the smallest key that can be reached over links, and only the document
    with that key is ``kept``. A text with fewer words has its whole word sequence as its one shingle; a null
    or blank text has none and stands alone. Repeated rows get equal results. Other columns are ignored.
    """
    docs = docs.select(F.col(f"`{key}`").alias("doc"), F.col(f"`{text}`").alias("text"))
    summary = materialised(_summarise(docs, shingle))
    documents = summary.select("doc", "class", "n")
    classes = summary.where("n > 0").groupBy("class").agg(F.min("doc").alias("doc"))
    marked = summary.where("bands is not null")
    sketches = marked.groupBy("class").agg(F.any_value(F.struct("n", "sketch")).alias("set"))

    # classes that agree in a band, each with the most central of them; classes alone in their bands drop out
    banded = marked.select(F.explode("bands").alias("band"), "class").distinct()
    sizes = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = materialised(banded.join(sizes, "band"))
    central = shared.groupBy("class").agg(F.sum("size").alias("agreements"))
    leaders = shared.join(central, "class").groupBy("band").agg(F.max(F.struct("agreements", "class")).alias("most")).select("band", "most.class")
    pairs = shared.join(leaders.withColumnRenamed("class", "a"), "band").where("a != class").select("a", F.col("class").alias("b")).distinct()
    for side in "ab":
        pairs = pairs.join(sketches.select(F.col("class").alias(side), F.col("set").alias(f"of_{side}")), side)
    pairs = pairs.where(_close("of_a", "of_b", percent)).selectExpr("a", "b", f"{_odd_bits('of_a.sketch', 'of_b.sketch', 0, SAMPLE_BITS)} as odd")
    closest = materialised(pairs.groupBy("b").agg(F.min(F.struct("odd", "a")).alias("best")).select("best.a", "b"))
    groups = connected_components(_confirmed(closest, classes, docs, shingle, percent))

    # classes that agree in a band and are not yet in one component
    placed = shared.join(groups.withColumnRenamed("node", "class"), "class", "left").select("band", "class", F.coalesce("component", "class").alias("component"))
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("band")
    open_ones = materialised(placed.join(split, "band").join(sketches, "class"))
    x, y = (open_ones.select("band", *[F.col(c).alias(f"{side}_{c}") for c in ("class", "component", "set")]) for side in "xy")
    apart = f"x_component != y_component and x_class < y_class and {_close('x_set', 'y_set', percent)}"
    rest = x.join(y, "band").where(apart).selectExpr("x_class as a", "y_class as b").distinct()
    tested = closest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = materialised(rest.join(tested, ["a", "b"], "left_anti"))
    if not rest.isEmpty():
        # the components found so far go on as one link per member
        more = _confirmed(rest, classes, docs, shingle, percent)
        groups = connected_components(groups.selectExpr("component as a", "node as b").unionByName(more))

    # a class stands for all of its documents; documents without words stay alone
    members = classes.join(groups.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    lowest = members.groupBy("component").agg(F.min("doc").alias("lowest"))
    named = members.join(lowest, "component").select("class", "lowest")
    return documents.join(named, "class", "left").select(
        F.col("doc").alias(key),
        F.col("n").cast("long").alias("n_shingles"),
        F.coalesce("lowest", "doc").alias("component_id"),
        (F.coalesce("lowest", "doc") == F.col("doc")).alias("kept"),
    )

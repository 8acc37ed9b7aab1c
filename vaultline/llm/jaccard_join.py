"""Similarity join of documents on the Jaccard index of their word shingles, as linked components.

Documents with the same shingle set form one class, and only classes are compared. Two sets that
are similar enough share a token among the first few of each, whatever common order the tokens are
sorted in. Candidates must pass this test under several orders, all of which put rare tokens first
and break ties differently:

* under the first order, the leading tokens of all classes are shuffled and meet;
* under the others, the leading tokens of a candidate pair are compared before the whole sets are.

Frequencies come from a sketch of fixed size that counts every shingle of the corpus. An error in it
only changes the order, and any order gives the same result.

Classes that share a token are first compared with one leader, the class where the token stands
first. Later only classes that are still in different components are compared, so a large group of
near copies costs a comparison per member and not one per pair.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructType

from vaultline.llm.components import connected_components
from vaultline.llm.text_arrays import BYTE_CODES, MULTIPLIERS, mixed, span_hashes, text_blocks, token_spans
from vaultline.sources.checkpoints import materialised

CELLS, SLICES = 1 << 21, 64
#: Number of orders besides the first.
EXTRA_ORDERS = 2
#: Up to this many document keys (some tens of MB) are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000

_codes = BYTE_CODES.copy()
_codes[65:91] = BYTE_CODES[97:123]  # A-Z count as a-z
_is_word = np.ones(256, bool)
_is_word[[32, *range(9, 14)]] = False


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingle hashes of each text. A text with fewer words has one shingle."""
    for block in text_blocks(column):
        begins, ends = token_spans(_is_word[block.data], block.starts)
        words = span_hashes(block.data, begins, ends, _codes)
        first = np.searchsorted(begins, block.starts)
        count = max(len(words) - size + 1, 0)
        runs = np.full(count, size, np.uint64)
        for i in range(size):
            runs += words[i : i + count] * MULTIPLIERS[i + 4]
        runs = mixed(runs)
        for row, (start, stop) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True), block.first):
            if stop - start >= size:
                yield row, np.unique(runs[start : stop - size + 1])
            elif stop > start:
                yield row, mixed((words[start:stop] * MULTIPLIERS[4 : 4 + stop - start]).sum(keepdims=True) + np.uint64(stop - start))
            else:
                yield row, words[:0]


def set_print(tokens: np.ndarray) -> int:
    """A signed 64-bit hash of a set."""
    return int((mixed(tokens + MULTIPLIERS[40]).sum() + np.uint64(len(tokens))).astype(np.int64)) if len(tokens) else 0


def _cells(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(43)).astype(np.int64)


def _summarise(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """A row per document (``doc``, ``class``, ``n``), and rows with the task's token counts per slice."""
    schema = StructType().add("doc", docs.schema[key].dataType).add("class", LongType()).add("n", IntegerType())
    schema = schema.add("slice", IntegerType()).add("counts", BinaryType())

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, kind = np.zeros(CELLS, np.int32), None
        for batch in batches:
            prints, sizes, kind = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int32), batch.schema.types[0]
            held: list[np.ndarray] = []
            for row, tokens in shingle_sets(batch.column(1), size):
                prints[row], sizes[row] = set_print(tokens), len(tokens)
                held.append(_cells(tokens))
                if len(held) == 512:
                    counts += np.bincount(np.concatenate(held), minlength=CELLS).astype(np.int32)
                    held = []
            if held:
                counts += np.bincount(np.concatenate(held), minlength=CELLS).astype(np.int32)
            nothing = pa.nulls(batch.num_rows, pa.int32()), pa.nulls(batch.num_rows, pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints), pa.array(sizes), *nothing], names=schema.names)
        if kind is not None:
            parts = [zlib.compress(part.tobytes(), 1) for part in np.minimum(counts, 65535).astype(np.uint16).reshape(SLICES, -1)]
            nothing = [pa.nulls(SLICES, t) for t in (kind, pa.int64(), pa.int32())]
            yield pa.RecordBatch.from_arrays([*nothing, pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], names=schema.names)

    return docs.select(key, text).mapInArrow(summarise, schema)


def _frequency_classes(summary: DataFrame) -> np.ndarray:
    """Twice the binary logarithm of the count of each cell, added up slice by slice."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, part in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total[number] = total.get(number, 0) + np.frombuffer(zlib.decompress(part.as_buffer()), np.uint16).astype(np.int64)
        classes = [(2 * np.log2(t + 1)).astype(np.uint8).tobytes() for t in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(classes, pa.binary())], names=["slice", "counts"])

    rows = summary.where("slice is not null").select("slice", "counts").repartition(SLICES, "slice")
    table = {row["slice"]: row["counts"] for row in rows.mapInArrow(add, "slice int, counts binary").collect()}
    width = CELLS // SLICES
    return np.concatenate([np.frombuffer(table.get(i, bytes(width)), np.uint8) for i in range(SLICES)])


def prefix(tokens: np.ndarray, frequency: np.ndarray, order: int, percent: int) -> np.ndarray:
    """The first tokens of a set under one of the orders: as many as a similar set cannot all lack."""
    length = len(tokens) - -(-percent * len(tokens) // 100) + 1
    value = tokens if order == 0 else tokens * MULTIPLIERS[order + 50]
    rank = (frequency[_cells(tokens)].astype(np.uint64) << np.uint64(56)) | (value >> np.uint64(8))
    if length < len(tokens):
        chosen = np.argpartition(rank, length - 1)[:length]
        return tokens[chosen[np.argsort(rank[chosen])]]
    return tokens[np.argsort(rank)]


def _entries(docs: DataFrame, text: str, size: int, frequency: np.ndarray, percent: int) -> DataFrame:
    """Leading tokens of each class under the first order, with their positions.

    A task emits each class once, so copies in any number cost one set of rows per task.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = {0}
        for batch in batches:
            parts: list[tuple] = []
            held = 0
            for _, tokens in shingle_sets(batch.column(0), size):
                name = set_print(tokens)
                if name not in done:
                    done.add(name)
                    leading = prefix(tokens, frequency, 0, percent)
                    parts.append((leading, name, len(tokens)))
                    held += len(leading)
                if held > 500_000:
                    yield _entry_batch(parts)
                    parts, held = [], 0
            if parts:
                yield _entry_batch(parts)

    return docs.select(text).mapInArrow(spread, "token long, class long, n int, position int")


def _entry_batch(parts: list[tuple]) -> pa.RecordBatch:
    lengths = np.array([len(p[0]) for p in parts])
    columns = [
        np.concatenate([p[0] for p in parts]).view(np.int64),
        np.repeat(np.array([p[1] for p in parts], np.int64), lengths),
        np.repeat(np.array([p[2] for p in parts], np.int32), lengths),
        np.concatenate([np.arange(n, dtype=np.int32) for n in lengths]),
    ]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["token", "class", "n", "position"])


def _possible(percent: int) -> str:
    """Whether sets x and y that share a token at these positions (and none before) can be similar."""
    return f"(100 + {percent}) * least(x_n - x_position, y_n - y_position) >= {percent} * (x_n + y_n)"


def _sets(docs: DataFrame, text: str, size: int) -> DataFrame:
    """The shingle set of each document."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(set_print(tokens), tokens.tobytes()) for _, tokens in shingle_sets(batch.column(0), size)]
            columns = [pa.array([name for name, _ in sets], pa.int64()), pa.array([tokens for _, tokens in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["class", "tokens"])

    return docs.select(text).mapInArrow(build, "class long, tokens binary")


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    short, long = (a, b) if len(a) < len(b) else (b, a)
    at = np.searchsorted(long, short)
    at[at == len(long)] = 0
    return int((long[at] == short).sum())


def _linked(
    pairs: DataFrame, documents: DataFrame, build: Callable[[DataFrame], DataFrame], frequency: np.ndarray, percent: int
) -> DataFrame:
    """The pairs (``a``, ``b``) of classes whose sets are similar.

    ``build`` makes the sets of the documents whose keys it is given: one for each class in a pair.
    """

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = np.zeros(batch.num_rows, bool)
            for i, both in enumerate(zip(*batch.columns[2:], strict=True)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in both)
                leading = ([np.sort(prefix(v, frequency, order, percent)) for v in (x, y)] for order in range(1, EXTRA_ORDERS + 1))
                if all(_common(p, q) for p, q in leading):
                    common = _common(x, y)
                    good[i] = 100 * common >= percent * (len(x) + len(y) - common)
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(good)) for c in batch.columns[:2]], names=["a", "b"])

    involved = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    sets = build(documents.join(involved, "class").groupBy("class").agg(F.min("doc").alias("doc")).select("doc"))
    # both joins read one shuffle of the sets
    with_b = pairs.join(sets, F.col("b") == F.col("class")).select("a", "b", F.col("tokens").alias("tokens_b"))
    with_both = with_b.join(sets, F.col("a") == F.col("class")).select("a", "b", "tokens", "tokens_b")
    return with_both.mapInArrow(verify, "a long, b long")


def similar_components(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two documents are linked when their sets of distinct ``shingle``-word runs (words split at ASCII
    white space, A-Z lower-cased) have a Jaccard index of at least ``percent`` hundredths.
    ``component_id`` is the smallest key that can be reached over links. A text with fewer words has
    its whole word sequence as its one shingle; a null or blank text has none and stands alone.
    Sets are compared by 64-bit hashes of their shingles. Other columns are ignored.
    """
    summary = materialised(_summarise(docs, key, text, shingle))
    frequency = _frequency_classes(summary)
    documents = summary.where("slice is null").select("doc", "class", "n")

    # classes that share a leading token under the first order
    token = Window.partitionBy("token")
    entries = _entries(docs, text, shingle, frequency, percent).repartition("token").distinct()
    shared = (
        entries.withColumn("leader", F.min(F.struct("position", "n", "class")).over(token))
        .withColumn("last", F.max("class").over(token))
        .withColumn("first", F.min("class").over(token))
        .where("first != last")
    )
    shared = materialised(shared.select("token", "class", "n", "position", "leader"))
    x_y = ["leader.class a", "class b", "leader.n x_n", "leader.position x_position", "n y_n", "position y_position"]
    with_leader = materialised(shared.selectExpr(*x_y).where("a != b").where(_possible(percent)).select("a", "b").distinct())

    def build(bearers: DataFrame) -> DataFrame:
        bearers = materialised(bearers.withColumnRenamed("doc", key))
        near = F.broadcast(bearers) if bearers.count() <= BROADCAST_ROWS else bearers
        return _sets(docs.select(key, text).join(near, key, "left_semi"), text, shingle)

    links = materialised(_linked(with_leader, documents, build, frequency, percent))
    groups = connected_components(links)

    # members of a token's group that are not yet in one component
    named = shared.join(groups.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    named = named.withColumn("low", F.min("component").over(token)).withColumn("high", F.max("component").over(token)).where("low != high")
    named = materialised(named.select("token", "class", "n", "position", "component"))
    x = named.selectExpr("token", "class x", "n x_n", "position x_position", "component x_component")
    y = named.selectExpr("token", "class y", "n y_n", "position y_position", "component y_component")
    apart = (F.col("x_component") != F.col("y_component")) & (F.col("x") < F.col("y")) & F.expr(_possible(percent))
    rest = x.join(y, (x["token"] == y["token"]) & apart).select(F.col("x").alias("a"), F.col("y").alias("b")).distinct()
    tested = with_leader.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = materialised(rest.join(tested, ["a", "b"], "left_anti"))
    more = materialised(_linked(rest, documents, build, frequency, percent).distinct())
    if not more.isEmpty():
        # the components found so far go on as one link per member
        groups = connected_components(groups.selectExpr("component as a", "node as b").unionByName(more))

    # a class stands for all of its documents; documents without words stay alone
    placed = documents.join(groups.withColumnRenamed("node", "class"), "class", "left")
    placed = placed.withColumn("component", F.coalesce("component", "class"))
    smallest = placed.where("n > 0").groupBy("component").agg(F.min("doc").alias("lowest"))
    return placed.join(smallest, "component", "left").select(
        F.col("doc").alias(key),
        F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("lowest")).otherwise(F.col("doc")).alias("component_id"),
    )

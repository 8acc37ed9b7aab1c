"""Removal of long byte strings that occur earlier in the corpus, with a sparse suffix array.

A string of ``length`` bytes is filed under its anchor: the leftmost of its shorter runs with the
smallest hash. Equal strings have equal anchors, so only suffixes at anchors need to meet.

1. Each document gives one row per anchor, with a hash of all text that its strings cover. Anchors
   that occur once are done, and so are repeats of the same covered text: all but the first repeat.
2. Where the text around equal anchors differs, the strings themselves are compared. Sampled
   splitters deal the suffixes out by their leading bytes; each bucket sorts its strings by multikey
   quicksort, eight bytes at a time, and goes on only with those that still tie. Equal leading bytes
   never part, so no pair of equal strings lies across a boundary.
   Strings of an anchor that very many places share are dealt out one by one, by all their bytes and
   then by place. A string may then span buckets, so the first copies at their edges are compared again.
3. The strings found cover the bytes that are removed.

Anchors that hold a large share of all rows are found in a sample of texts. What must be known of such
an anchor is then aggregated over all texts and broadcast, so that its rows need not meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from vaultline.llm.text_arrays import Block, span_hashes, text_blocks, window_hashes
from vaultline.sources.checkpoints import materialised

#: Bytes of an anchor. Strings must be longer, by at most 127 bytes.
ANCHOR = 32
#: Bytes of strings that a bucket sorts at a time, if their leading bytes allow a cut.
SORT_BYTES = 8 << 20
#: Anchors with more rows than this to compare are crowded: their strings do not go to one bucket together.
CROWDED_ROWS = 32768
#: Texts sampled to find hot anchors. The sample only decides how rows are dealt out.
SAMPLED_TEXTS = 10_000
#: An anchor is hot with more than a thousandth of the sampled rows, and more than this many.
HOT_ROWS = 100
#: Marks the strings of a crowded anchor.
CROWDED = 1 << 62


def anchors(block: Block, length: int) -> tuple[np.ndarray, ...]:
    """For each anchor: its text, hash, first string (place in the block), number of strings and offset."""
    hashed = window_hashes(block.data, ANCHOR)
    if len(block.data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    # upper half: hash; lower half: place, so that the leftmost of equal hashes is smallest
    least = (hashed & np.uint64(0xFFFFFFFF << 32)) | np.arange(len(hashed), dtype=np.uint64)
    width, span = 1, length - ANCHOR + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    text_of = np.repeat(np.arange(len(block.starts) - 1), np.diff(block.starts))
    inside = np.flatnonzero(text_of[: len(least)] == text_of[length - 1 :])
    place = (least[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    if not len(place):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    change = np.r_[True, (np.diff(place) != 0) | (np.diff(text_of[inside]) != 0)]
    at = np.flatnonzero(change)
    first = inside[at]
    return text_of[first], hashed[place[at]].view(np.int64), first, np.diff(np.r_[at, len(place)]), place[at] - first


def _anchor_rows(docs: DataFrame, key: str, text: str, length: int, only: np.ndarray | None = None) -> DataFrame:
    """One row per anchor, or per anchor in ``only``.

    ``mark`` packs the first string's start, the number of strings and the anchor's offset.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(1)):
                found = anchors(block, length)
                text_of, hashed, first, count, offset = found if only is None else (c[np.isin(found[1], only)] for c in found)
                if len(first):
                    covered = span_hashes(block.data, first, first + count + length - 1) + offset.astype(np.uint64)
                    mark = ((first - block.starts[text_of]) << 14) | (count << 7) | offset
                    columns = [hashed, covered.view(np.int64), keys[block.first + text_of], mark]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor", "covered", "doc", "mark"])

    return docs.select(F.col(key).cast("long"), text).mapInArrow(rows, "anchor long, covered long, doc long, mark long")


def _hot_anchors(docs: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """Exact facts on hot anchors, at most a thousand rows: whether their covered texts differ, whether
    they are crowded, and the first place of each covered text that is hot itself."""
    share = min(1.0, SAMPLED_TEXTS / max(docs.count(), 1))
    sampled = materialised(_anchor_rows(docs.sample(share, seed=1), key, text, length).groupBy("anchor", "covered").count())
    limit = max((sampled.agg(F.sum("count")).first()[0] or 0) // 1000, HOT_ROWS)
    hot = sampled.groupBy("anchor").agg(F.sum("count").alias("rows")).where(F.col("rows") > limit).toPandas()["anchor"].to_numpy(np.int64)
    hot_texts = [row["covered"] for row in sampled.where(F.col("count") > limit).select("covered").collect()]
    counted = (
        _anchor_rows(docs, key, text, length, only=hot)
        .groupBy("anchor", F.when(F.col("covered").isin(hot_texts), F.col("covered")).alias("hot_text"))
        .agg(F.min(F.struct("doc", "mark")).alias("first"), F.min("covered").alias("low"), F.max("covered").alias("high"), F.count("*").alias("rows"))
    )
    first = F.when(F.col("hot_text").isNotNull(), F.struct("hot_text", "first"))
    facts = counted.groupBy("anchor").agg(
        (F.min("low") != F.max("high")).alias("hot_differs"),
        (F.sum("rows") > CROWDED_ROWS).alias("hot_crowded"),
        F.map_from_entries(F.collect_list(first)).alias("firsts"),
    )
    return materialised(facts)


def equal_strings(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Multikey quicksort: the strings that have an equal one (indexes into ``at``) and their class numbers."""
    padded = np.r_[data, np.zeros(8, np.uint8)]
    words = np.zeros(len(data), np.uint64)
    for i in range(8):
        words = (words << np.uint64(8)) | padded[i : i + len(data)]
    tied, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    for depth in [*range(0, length - 8, 8), length - 8]:
        if not len(tied):
            break
        word = words[at[tied] + depth]
        order = np.lexsort((word, group))
        tied, group, word = tied[order], group[order], word[order]
        new = np.r_[True, (np.diff(group) != 0) | (word[1:] != word[:-1])]
        group = np.cumsum(new)
        several = np.bincount(group)[group] > 1
        tied, group = tied[several], group[several]
    return tied, group


def _spans(columns: list, edge: list[bytes] | None = None) -> pa.RecordBatch:
    """A batch of ``doc``, ``start``, ``stop``, and the string itself where other buckets may have earlier copies."""
    arrays = [pa.array(c, pa.int64()) for c in columns]
    arrays.append(pa.array(edge, pa.binary()) if edge else pa.nulls(len(arrays[0]), pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, names=["doc", "start", "stop", "edge"])


def _later_strings(rows: list[tuple], length: int) -> pa.RecordBatch:
    """Spans of the strings in ``rows`` (doc, start, bytes) that an earlier row or place also has."""
    sizes = np.array([len(r[2]) for r in rows])
    data = np.frombuffer(b"".join(r[2] for r in rows), np.uint8)
    begins, counts = np.cumsum(sizes) - sizes, sizes - length + 1
    row = np.repeat(np.arange(len(rows)), counts)
    within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    docs, starts = (np.array([r[i] for r in rows], np.int64) for i in (0, 1))
    tied, group = equal_strings(data, begins[row] + within, length)
    place = starts[row[tied]] + within[tied]
    order = np.lexsort((place, docs[row[tied]], group))
    tied, group = tied[order], group[order]
    later = np.sort(tied[np.r_[False, group[1:] == group[:-1]]]) if len(tied) else tied
    # neighbouring strings of a row make one span
    first = np.r_[True, (np.diff(later) != 1) | (np.diff(row[later]) != 0)] if len(later) else np.zeros(0, bool)
    last = np.r_[first[1:], True] if len(later) else first
    begin, end = later[first], later[last]
    columns = [docs[row[begin]], starts[row[begin]] + within[begin], starts[row[end]] + within[end] + length]
    return _spans(columns)


def remove_repeated_text(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = 100) -> DataFrame:
    """Every document without the bytes covered by a ``length``-byte string that also starts earlier.

    Earlier means in a document with a smaller integer key, or before in the same one; strings are
    judged on the input and never cross documents. Returns ``key``, ``remaining`` (bytes), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (removed runs). A null text counts as empty. Rows that repeat a key
    must repeat its text; they count as one document and give equal rows. Other columns are ignored.
    """
    # rows of a hot anchor are dealt out by covered text, and those of a hot covered text by place
    around, anchor = Window.partitionBy("anchor", "part", "covered"), Window.partitionBy("anchor", "part")
    place = F.struct("doc", "mark")
    hot_earlier = F.try_element_at("firsts", F.col("covered")) != place
    part = F.when(hot_earlier.isNotNull(), F.pmod(F.xxhash64("doc", "mark"), F.lit(1024))).when(F.col("hot_differs").isNotNull(), F.col("covered"))
    judged = (
        _anchor_rows(docs, key, text, length)
        .join(F.broadcast(_hot_anchors(docs, key, text, length)), "anchor", "left")
        .select("anchor", "covered", "doc", "mark", "hot_differs", "hot_crowded", hot_earlier.alias("hot_earlier"), part.alias("part"))
        .withColumn("earlier", F.coalesce("hot_earlier", F.min(place).over(around) != place))
        .withColumn("differs", F.coalesce("hot_differs", F.min("covered").over(anchor) != F.max("covered").over(anchor)))
        .withColumn("crowded", F.coalesce("hot_crowded", F.count("*").over(anchor) > CROWDED_ROWS))
        .where("earlier or differs")
    )
    compared_mark = -F.when(F.col("crowded"), F.col("mark") + CROWDED).otherwise(F.col("mark"))
    marked = judged.groupBy("doc").agg(F.collect_set(F.when(F.col("earlier"), F.col("mark")).otherwise(compared_mark)).alias("marks"))
    marked = materialised(marked)
    source = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, value, marks in zip(*batch.columns, strict=True):
                compared = [mark for mark in marks.as_py() or () if mark < 0]
                if compared:
                    doc, value = doc.as_py(), value.as_buffer().to_pybytes()
                    for mark in compared:
                        crowded, mark = divmod(-mark, CROWDED)
                        start, count, offset = mark >> 14, (mark >> 7) & 127, mark & 127
                        if crowded:
                            # the whole string leads, so nothing else needs comparing
                            rows += [(value[s : s + length], doc, s, None) for s in range(start, start + count)]
                            continue
                        rows.append((value[start + offset : start + offset + ANCHOR], doc, start, value[start : start + count + length - 1]))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.binary(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["leading", "doc", "start", "covered"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size, leading, before = 0, None, None
        opening: tuple | None = None  # first copy of the whole string at hand
        edges: list[tuple] = []
        for batch in batches:
            repeats = []
            for lead, doc, start, covered in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (lead, doc, start) == before:
                    continue  # a row that repeats its key
                before = lead, doc, start
                if covered is None:
                    # sorted by place, so that only the first of equal strings is not a repeat
                    if opening and lead == opening[3]:
                        repeats.append((doc, start, start + length))
                    else:
                        opening = doc, start, start + length, lead
                        edges = edges or [opening]
                    continue
                if size > SORT_BYTES and lead != leading:
                    yield _later_strings(rows, length)
                    rows, size = [], 0
                rows.append((doc, start, covered))
                size += len(covered)
                leading = lead
            if repeats:
                yield _spans(list(zip(*repeats, strict=True)))
        if rows:
            yield _later_strings(rows, length)
        if edges:
            *columns, strings = zip(*(edges if opening is edges[0] else [*edges, opening]), strict=True)
            yield _spans(columns, list(strings))

    # joined in the same way for both uses, so that the texts are shuffled once
    beside = source.join(marked, "doc", "left").select("doc", "text", "marks")
    spread = beside.mapInArrow(suffixes, "leading binary, doc long, start long, covered binary")
    whole = F.col("covered").isNull()
    buckets = spread.repartitionByRange("leading", F.when(whole, F.col("doc")), F.when(whole, F.col("start")))
    later = buckets.sortWithinPartitions("leading", "doc", "start").mapInArrow(compare, "doc long, start long, stop long, edge binary")
    copies = Window.partitionBy("edge", F.when(F.col("edge").isNull(), F.col("doc")))
    place = F.struct("doc", "start")
    # of a string that spans buckets, the first copy of all stays
    later = later.withColumn("stays", F.col("edge").isNotNull() & (F.min(place).over(copies) == place)).where("not stays")
    spans = later.groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, value, marks, found in zip(*batch.columns, strict=True):
                data = np.frombuffer(value.as_buffer(), np.uint8) if value.is_valid else np.zeros(0, np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                pieces = [(m >> 14, (m >> 14) + ((m >> 7) & 127) + length - 1) for m in marks.as_py() or () if m >= 0]
                pieces += [(s["start"], s["stop"]) for s in found.as_py() or ()]
                if pieces:
                    begin, end = np.array(pieces).T
                    np.add.at(edges, begin, 1)
                    np.add.at(edges, end, -1)
                gone = np.cumsum(edges[:-1]) > 0
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((doc.as_py(), data[~gone].tobytes(), len(data), int(gone.sum()), runs))
            if rows:
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), arrow, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    arrow = pa.schema([(key, pa.int64()), ("remaining", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])
    schema = StructType().add(key, LongType()).add("remaining", "binary")
    for name in arrow.names[2:]:
        schema = schema.add(name, LongType())
    joined = beside.join(spans, "doc", "left").select("doc", "text", "marks", "spans")
    return joined.mapInArrow(cut, schema)

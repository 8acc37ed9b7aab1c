"""Phrases whose words stand together more often than their parts would by themselves.

Words get 64-bit ids, under which no two words of the corpus meet (this is checked), so a phrase of
words is a row of ids. Phrases are counted in counting quotient filters. An invertible step mixes a
phrase's ids into one number. Its leading bits, the quotient, say which slice of the filter the phrase
belongs to; all other bits are kept in full as its remainder. Nothing is lost: two phrases never share
a counter, and the ids can be computed back. Each task fills a filter of bounded size with its texts,
and the sorted slices of all tasks are then merged.

A long phrase can only be frequent if its shorter parts are. So each length is counted in a pass of its
own that leaves out phrases whose parts cannot be frequent. A bitmap of fixed size tells this. It may
let a rare part pass, which costs time and changes no result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.text_arrays import BLOCK_BYTES, BYTE_CODES, MULTIPLIERS, mixed, span_hashes, text_blocks, token_spans
from vaultline.sources.checkpoints import materialised

NO_GROUP = "und"
#: Phrases that a task's filter holds before it is passed on, and words of the corpus per slice.
FILTER_ENTRIES, SLICE_WORDS = 1 << 20, 1 << 20
#: Bytes of text taken at a time beside a filter. The arrays made of them are many times as large.
FILTER_BLOCK_BYTES = 1 << 19
#: Bits of the bitmap of frequent parts.
SIEVE_BITS = 26

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ends_piece = np.zeros(256, bool)
_ends_piece[[*b".,;:!?", *range(10, 14)]] = True
_in_word = ~_ends_piece
_in_word[[9, 32]] = False


def _group_code(name: str) -> int:
    return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest())


class _Words:
    """The words of a block of texts: their ids, rows and bytes, and whether the next word follows directly."""

    def __init__(self, block, groups: list[str], seed: int):
        self.data = _LOWER[block.data]
        self.begins, self.ends = token_spans(_in_word[self.data], block.starts)
        self.rows = block.first + np.searchsorted(block.starts, self.begins, "right") - 1
        codes = {name: _group_code(name) for name in set(groups)}
        group = np.array([codes[name] for name in groups], np.uint64)
        spelling = span_hashes(self.data, self.begins, self.ends, BYTE_CODES[np.arange(256) ^ seed])
        self.ids = mixed(spelling + group[self.rows] * MULTIPLIERS[8])
        # pieces of text between the characters that end one; the row keeps texts apart
        piece = np.cumsum(_ends_piece[self.data])[self.begins] + self.rows if len(self.begins) else self.begins
        self.joined = piece[1:] == piece[:-1]

    def spellings(self, chosen: np.ndarray) -> pa.Array:
        begins, lengths = self.begins[chosen], self.ends[chosen] - self.begins[chosen]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        data = self.data[np.repeat(begins - offsets[:-1], lengths) + np.arange(offsets[-1])]
        return pa.LargeStringArray.from_buffers(len(chosen), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _blocks(batches: Iterator[pa.RecordBatch], seed: int, limit: int = BLOCK_BYTES) -> Iterator[tuple[_Words, list[str]]]:
    for batch in batches:
        groups = batch.column(0).fill_null(NO_GROUP).to_pylist()
        for block in text_blocks(batch.column(1), limit):
            yield _Words(block, groups, seed), groups


def _vocabulary(texts: DataFrame, seed: int) -> DataFrame:
    """Every word of every group: ``id``, ``named`` (group and word), ``other`` (the same, unless two share the id), ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, groups in _blocks(batches, seed):
            ids, chosen, n = np.unique(words.ids, return_index=True, return_counts=True)
            names = pa.array([groups[row] for row in words.rows[chosen].tolist()], pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), names, words.spellings(chosen), pa.array(n)], names=["id", "grp", "word", "n"])

    seen = texts.mapInArrow(count, "id long, grp string, word string, n long")
    named = F.struct("grp", "word")
    return seen.groupBy("id").agg(F.min(named).alias("named"), F.max(named).alias("other"), F.sum("n").alias("n"))


def quotients(phrases: list[np.ndarray]) -> np.ndarray:
    """One number per phrase (given as columns of word ids). With the ids but the first, it gives back the first."""
    mix = np.zeros(len(phrases[0]), np.uint64)
    for i, ids in enumerate(phrases[1:]):
        mix += ids * MULTIPLIERS[10 + i]
    return phrases[0] + mixed(mix)


def first_ids(numbers: np.ndarray, rest: list[np.ndarray]) -> np.ndarray:
    """The first word ids of phrases, from their numbers and their other ids."""
    return numbers - quotients([np.zeros(len(numbers), np.uint64), *rest])


def merge(columns: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Sorted distinct phrases (number, then the ids but the first) with their counts added up."""
    order = np.argsort(columns[0])
    ordered = [c[order] for c in columns]
    equal = ordered[0][1:] == ordered[0][:-1]
    same = np.logical_and.reduce([equal, *[c[1:] == c[:-1] for c in ordered[1:]]])
    if (equal != same).any():  # different phrases with one number: sort by all ids
        order = np.lexsort(columns[::-1])
        ordered = [c[order] for c in columns]
        same = np.logical_and.reduce([c[1:] == c[:-1] for c in ordered])
    starts = np.flatnonzero(np.concatenate([[True], ~same])) if len(order) else order
    return [c[starts] for c in ordered], np.add.reduceat(counts[order], starts) if len(order) else counts


def fold(columns: list[np.ndarray], counts: np.ndarray, more: list[np.ndarray], more_counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """``merge`` of two results of ``merge``, of which the second is small. The first is copied column by column, not sorted again.

    Different phrases with one number may leave a phrase with two counts, which a later ``merge`` adds up.
    """
    at = np.searchsorted(columns[0], more[0])
    known = at < len(counts)
    for column, added in zip(columns, more, strict=True):
        known[known] = column[at[known]] == added[known]
    counts[at[known]] += more_counts[known]
    at, new = at[~known], ~known
    for i, added in enumerate(more):
        columns[i] = np.insert(columns[i], at, added[new])
    return columns, np.insert(counts, at, more_counts[new])


def _sieve(numbers: DataFrame) -> np.ndarray:
    """A bitmap of the leading bits of ``number``; its size does not depend on the table's."""
    place = F.shiftrightunsigned("number", 64 - SIEVE_BITS)
    bits = numbers.groupBy(F.shiftright(place, 15).alias("chunk")).agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit(32767))).alias("bits"))
    sieve = np.zeros((1 << (SIEVE_BITS - 15), 4096), np.uint8)
    for chunk, found in bits.collect():
        sieve[chunk] = np.frombuffer(found, np.uint8)
    return sieve.ravel()


def _may_be_frequent(numbers: np.ndarray, sieve: np.ndarray) -> np.ndarray:
    place = numbers >> np.uint64(64 - SIEVE_BITS)
    return (sieve[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _counted(texts: DataFrame, length: int, sieve: np.ndarray, words: int, least: int, seed: int) -> DataFrame:
    """Phrases of ``length`` words that occur at least ``least`` times: ``number``, ids ``w1``, ``w2``, ..., ``n``."""
    slice_bits = max(words // SLICE_WORDS, 1).bit_length() - 1

    def phrases(words: _Words) -> list[np.ndarray]:
        """Number and ids but the first of all phrases whose parts may be frequent."""
        ids, count = words.ids, max(len(words.ids) - length + 1, 0)
        parts = quotients([ids[i : i + count + 1] for i in range(length - 1)]) if count else ids[:0]
        good = _may_be_frequent(parts, sieve)
        chosen = good[:-1] & good[1:]
        for i in range(length - 1):
            chosen &= words.joined[i : i + count]
        at = np.flatnonzero(chosen)
        columns = [ids[at + i] for i in range(length)]
        return [quotients(columns), *columns[1:]]

    def slices(columns: list[np.ndarray], counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        """A filter as one row per slice. Its number is the quotient; the row has remainders and counts."""
        where = (columns[0] >> np.uint64(64 - slice_bits)).astype(np.int64) if slice_bits else np.zeros(len(counts), np.int64)
        numbers, starts = np.unique(where, return_index=True)
        stops = [*starts[1:].tolist(), len(counts)]
        mask = np.uint64((1 << (64 - slice_bits)) - 1)
        # a few batches, so that no second copy of the whole filter is made
        step = -(-len(numbers) // 8)
        for first in range(0, len(numbers), step):
            rows = []
            for start, stop in zip(starts[first : first + step].tolist(), stops[first : first + step], strict=True):
                rows.append(b"".join([(columns[0][start:stop] & mask).tobytes(), *[c[start:stop].tobytes() for c in (*columns[1:], counts)]]))
            yield pa.RecordBatch.from_arrays([pa.array(numbers[first : first + step]), pa.array(rows, pa.binary())], names=["slice", "entries"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.uint64)] * length, np.zeros(0, np.int64)
        fresh: list[list[np.ndarray]] = []
        size = 0
        for words, _ in _blocks(batches, seed, FILTER_BLOCK_BYTES):
            if len(words.ids) >= length:
                fresh.append(phrases(words))
                size += len(fresh[-1][0])
            if size > FILTER_ENTRIES // 4:
                held = fold(*held, *merge([np.concatenate(c) for c in zip(*fresh, strict=True)], np.ones(size, np.int64)))
                fresh, size = [], 0
                if len(held[1]) > FILTER_ENTRIES:
                    yield from slices(*held)
                    held = [np.zeros(0, np.uint64)] * length, np.zeros(0, np.int64)
        if size:
            held = fold(*held, *merge([np.concatenate(c) for c in zip(*fresh, strict=True)], np.ones(size, np.int64)))
        if len(held[1]):
            yield from slices(*held)

    names = ["number", *[f"w{i + 1}" for i in range(length)], "n"]

    def merge_slices(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        filters = [np.frombuffer(e.as_buffer(), np.uint64).reshape(length + 1, -1) for e in table["entries"]]
        entries = np.concatenate(filters, axis=1)
        top = np.uint64(key[0].as_py() << (64 - slice_bits)) if slice_bits else np.uint64(0)
        columns, counts = merge([entries[0] | top, *entries[1:-1]], entries[-1].view(np.int64))
        frequent = counts >= least
        number, *rest = (c[frequent] for c in columns)
        ids = [number, first_ids(number, rest), *rest]
        return pa.table([*[pa.array(c.view(np.int64)) for c in ids], pa.array(counts[frequent])], names=names)

    sliced = texts.mapInArrow(fill, "slice long, entries binary")
    return sliced.groupBy("slice").applyInArrow(merge_slices, ", ".join(f"{c} long" for c in names))


def _score(a: str, left: str, right: str) -> str:
    """``floor(1000000 * a * a / (left * right))``; 38 digits hold the products of counts up to 10 ** 16."""
    a, left, right = (f"cast({c} as decimal(19,0))" for c in (a, left, right))
    return f"1000000BD * {a} * {a} div ({left} * {right})"


def collocations(
    docs: DataFrame, text: str = "text", group: str = "lang", least: int = 10, covered: int = 50, top: int = 2000, seeds: int = 8
) -> DataFrame:
    """The ``top`` phrases of two or three words per group: ``grp``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are lower-cased (A-Z), split into pieces at ``.,;:!?`` and line ends, and those into words at
    spaces and tabs. ``n`` counts the group's words. A phrase must occur ``a >= least`` times within pieces.
    It is cut into two parts, which occur ``l`` and ``r`` times; its score is ``floor(1000000 * a * a / (l * r))``
    under the cut that scores lowest (ties: the earlier cut). A phrase of two words is left out if ``covered``
    hundredths of its occurrences or more belong to one phrase of three. Ranks go by score, then ``a``, both
    descending, then by the phrase's bytes.

    A null text counts as empty, a null group as ``und``. Repeated rows count each time. A group without
    such phrases has no rows. Other columns are ignored.
    """
    texts = docs.select(F.col(f"`{group}`").cast("string").alias("grp"), F.col(f"`{text}`").alias("text"))
    for seed in range(seeds):
        words = materialised(_vocabulary(texts, seed))
        if words.where("named != other").isEmpty():
            break
    else:
        raise RuntimeError("words of the corpus share an id under every seed")
    sizes = words.groupBy("named.grp").agg(F.sum("n").alias("words"))
    total = sizes.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    words = words.where(f"n >= {least}").selectExpr("id", "named.grp", "named.word", "n")

    pairs = materialised(_counted(texts, 2, _sieve(words.select(F.col("id").alias("number"))), total, least, seed))
    triples = materialised(_counted(texts, 3, _sieve(pairs), total, least, seed))

    first = words.selectExpr("id as w1", "grp", "word as word1", "n as n1")
    second = words.selectExpr("id as w2", "word as word2", "n as n2")
    two = pairs.drop("number").join(first, "w1").join(second, "w2")
    left = two.selectExpr("w1", "w2", "grp", "word1", "word2", "n1", "n as n12")
    right = two.selectExpr("w1 as w2", "w2 as w3", "word2 as word3", "n2 as n3", "n as n23")
    three = triples.drop("number").join(left, ["w1", "w2"]).join(right, ["w2", "w3"])

    within = three.select("w1", "w2", "n").unionByName(three.selectExpr("w2 as w1", "w3 as w2", "n"))
    longer = within.groupBy("w1", "w2").agg(F.max("n").alias("longer"))
    two = two.join(longer, ["w1", "w2"], "left").where(f"longer is null or 100 * longer < {covered} * n")
    scored = two.selectExpr("grp", "concat_ws(' ', word1, word2) as phrase", "n as a", "n1 as l", "n2 as r", f"{_score('n', 'n1', 'n2')} as score")
    cuts = [f"struct({_score('n', l, r)} as score, {k} as cut, {l} as l, {r} as r)" for k, l, r in ((1, "n1", "n23"), (2, "n12", "n3"))]
    lowest = three.selectExpr("grp", "concat_ws(' ', word1, word2, word3) as phrase", "n as a", f"least({', '.join(cuts)}) as low")
    scored = scored.unionByName(lowest.selectExpr("grp", "phrase", "a", "low.l", "low.r", "low.score"))

    # the best of each of many shares of a group first, so that no task sorts all phrases of a large one
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(256))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("grp", share).orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("grp").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.join(sizes.withColumnRenamed("words", "n"), "grp").select("grp", "rank", "phrase", "a", "l", "r", "n", "score")

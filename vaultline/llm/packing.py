"""Packing of tokenised documents into as few fixed-length sequences as possible.

Documents are tokenised in one narrow pass; only the lengths and checksums of their pieces travel
on. Pieces are dealt over chunks of bounded size. Each chunk is packed by a grouping genetic
algorithm on several islands: crossover copies whole well-filled sequences from one parent, drops
the other parent's sequences that hold the same pieces, and puts displaced pieces back by best fit.
The best packing of every island then migrates to a last island, which starts from these elites.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same without look-ahead, which is slow; equal for texts without two white-space characters in a row.
SPLIT_SINGLE_SPACES = SPLIT.replace(r"\s+(?!\S)|\s+", r"\s")
#: Added token of the vocabulary; it stands for its text wherever that occurs.
ADDED_TOKENS = {"<|endoftext|>": 50256}
SPACE_RUN = re.compile(r"\s\s")


def tokenised_pieces(docs: DataFrame, ranks_file: str, text: str = "text", capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """The pieces of each document's token ids, which end with ``end_id``.

    Up to ``capacity`` ids stay whole. Longer documents are cut into pieces of ``capacity`` ids, of
    which the first may be shorter. A null text counts as empty. The other columns of ``docs`` are
    repeated on every piece. ``ranks_file`` is read here, not by the tasks.
    """
    with open(ranks_file, "rb") as file:
        vocabulary = file.read()
    kept = [c for c in docs.columns if c != text and c not in ("piece", "start", "length", "ids_crc32")]
    place = len(kept)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
        general = tiktoken.Encoding("general", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=ADDED_TOKENS)
        quick = tiktoken.Encoding("quick", pat_str=SPLIT_SINGLE_SPACES, mergeable_ranks=ranks, special_tokens=ADDED_TOKENS)
        for batch in batches:
            rows, pieces = [], []
            for row, value in enumerate(batch.column(place)):
                value = value.as_py() or ""
                encoding = general if SPACE_RUN.search(value) else quick
                ids = np.array([*encoding.encode(value, allowed_special="all"), end_id], "<u4")
                first = len(ids) % capacity or capacity
                edges = [0, *range(min(first, len(ids)), len(ids) + 1, capacity)]
                for number, (start, stop) in enumerate(zip(edges, edges[1:], strict=False)):
                    rows.append(row)
                    pieces.append((number, start, stop - start, zlib.crc32(ids[start:stop].tobytes())))
            if rows:
                columns = [c.take(pa.array(rows)) for c in batch.columns[:place]]
                values = [pa.array(v, t) for v, t in zip(zip(*pieces, strict=True), (pa.int32(), *[pa.int64()] * 3), strict=True)]
                yield pa.RecordBatch.from_arrays([*columns, *values], names=[*kept, "piece", "start", "length", "ids_crc32"])

    schema = docs.select(*kept).schema
    for name, kind in (("piece", "integer"), ("start", "long"), ("length", "long"), ("ids_crc32", "long")):
        schema = schema.add(name, kind)
    return docs.select(*kept, text).mapInArrow(cut, schema)


def best_fit(lengths: list[int], pieces: list[int], bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Add ``pieces``, longest first, each to the fullest sequence that has room for it."""
    room = sorted((capacity - sum(lengths[p] for p in b), i) for i, b in enumerate(bins))
    for piece in sorted(pieces, key=lambda p: -lengths[p]):
        at = bisect_left(room, (lengths[piece], -1))
        if at == len(room):
            free, i = capacity, len(bins)
            bins.append([])
        else:
            free, i = room.pop(at)
        bins[i].append(piece)
        insort(room, (free - lengths[piece], i))
    return bins


def crossover(lengths: list[int], giver: list[list[int]], taker: list[list[int]], capacity: int, rng: np.random.Generator) -> list[list[int]]:
    """``taker`` with about half of the well-filled sequences of ``giver`` put in whole."""
    fill = [sum(lengths[p] for p in b) for b in giver]
    full = float(np.median(fill))
    child = [list(b) for b, f, pick in zip(giver, fill, rng.random(len(giver)) < 0.5, strict=True) if f >= full and pick]
    placed = {p for b in child for p in b}
    displaced: list[int] = []
    for b in taker:
        if placed.isdisjoint(b):
            child.append(list(b))
        else:
            displaced += [p for p in b if p not in placed]
    return best_fit(lengths, displaced, child, capacity)


def evolve(
    lengths: list[int], elites: list[list[list[int]]], capacity: int, seed: int, population: int = 6, generations: int = 10
) -> list[list[int]]:
    """The best packing found, starting from ``elites``; ends early at the lower bound of sequences.

    Pieces that fill a sequence alone have only one place, so the search leaves them out.
    """
    rng = np.random.default_rng(seed)
    alone = [[p] for p, length in enumerate(lengths) if length >= capacity]
    loose = np.array([p for p, length in enumerate(lengths) if length < capacity], np.int64)
    least = -(-sum(lengths[p] for p in loose) // capacity)

    def costed(bins: list[list[int]]) -> tuple[int, int, list[list[int]]]:
        # fewer sequences first, then room gathered in few of them
        return len(bins), -sum(sum(lengths[p] for p in b) ** 2 for b in bins), bins

    people = [costed([b for b in elite if lengths[b[0]] < capacity]) for elite in elites]
    people = people or [costed(best_fit(lengths, loose.tolist(), [], capacity))]
    while len(people) < population and min(person[0] for person in people) > least:
        # a random half is packed first, so that the packings differ
        half = rng.permutation(loose).tolist()
        start = best_fit(lengths, half[: len(half) // 2], [], capacity)
        people.append(costed(best_fit(lengths, half[len(half) // 2 :], start, capacity)))
    for _ in range(generations):
        people.sort(key=lambda person: person[:2])
        if people[0][0] <= least:
            break
        a, b = people[int(rng.integers(len(people) // 2))][2], people[int(rng.integers(len(people)))][2]
        people[-2:] = [costed(crossover(lengths, a, b, capacity, rng)), costed(crossover(lengths, b, a, capacity, rng))]
    return alone + min(people, key=lambda person: person[:2])[2]


def _bins_of(numbers: np.ndarray) -> list[list[int]]:
    order = np.argsort(numbers, kind="stable")
    cuts = np.flatnonzero(np.diff(numbers[order])) + 1
    return [part.tolist() for part in np.split(order, cuts)]


def pack_pieces(pieces: DataFrame, rows: int, capacity: int = 1024, chunk_rows: int = 16384, islands: int = 2) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    ``rows`` is about how many documents there are; it sets the number of chunks, not what is packed.
    The pieces of a sequence lie side by side from offset 0. Equal pieces are packed like any other.
    """
    chunks = max(1, -(-rows // chunk_rows))
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset", "_chunk", "_row", "_island", "_bin")]
    dealt = pieces.select(*kept, (F.monotonically_increasing_id() % chunks).alias("_chunk"))

    def isolated(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].tolist()
        found = evolve(lengths, [], capacity, int(group["_island"].iloc[0]))
        return group.assign(_bin=_numbers(found, len(group)))

    def migrated(group: pd.DataFrame) -> pd.DataFrame:
        # every island returned all pieces of the chunk; their common order matches them up
        group = group.sort_values(["_island", "_row"], kind="stable")
        parts = [part for _, part in group.groupby("_island", sort=True)]
        base = parts[0].reset_index(drop=True)
        lengths = base["length"].tolist()
        bins = evolve(lengths, [_bins_of(part["_bin"].to_numpy()) for part in parts], capacity, len(parts))
        number = _numbers(bins, len(base))
        order = np.lexsort((base["_row"], number))
        sizes = base["length"].to_numpy()[order]
        ends = np.cumsum(sizes) - sizes
        first = np.r_[True, np.diff(number[order]) > 0]
        offset = np.empty(len(base), np.int64)
        offset[order] = ends - np.repeat(ends[first], np.diff(np.r_[np.flatnonzero(first), len(base)]))
        base["sequence_id"] = number * chunks + int(base["_chunk"].iloc[0])
        base["offset"] = offset
        return base[[*kept, "sequence_id", "offset"]]

    spread = dealt.withColumn("_row", F.monotonically_increasing_id()).withColumn(
        "_island", F.explode(F.array(*[F.lit(i) for i in range(islands)]))
    )
    evolved = spread.groupBy("_chunk", "_island").applyInPandas(isolated, spread.select("*").schema.add("_bin", "long"))
    result = pieces.select(*kept).schema.add("sequence_id", "long").add("offset", "long")
    return evolved.groupBy("_chunk").applyInPandas(migrated, result)


def _numbers(bins: list[list[int]], count: int) -> np.ndarray:
    number = np.empty(count, np.int64)
    for i, b in enumerate(bins):
        number[b] = i
    return number


def pack_documents(docs: DataFrame, ranks_file: str, text: str = "text", capacity: int = 1024) -> DataFrame:
    """Every piece of every document with its place in a sequence; no rows for an empty table."""
    return pack_pieces(tokenised_pieces(docs, ranks_file, text, capacity), docs.count(), capacity)

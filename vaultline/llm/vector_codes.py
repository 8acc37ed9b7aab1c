"""Short codes for vectors: each part of a vector is named by the nearest entry of that part's codebook.

Components are scaled to integers, so training and coding give the same result however the rows are
dealt out. The nearest entry is found by Orchard's search. Every entry keeps a list of all entries
by distance from it. A search walks the list of the best entry so far, jumps to the list of a
better one when it meets it, skips entries that it has seen, and stops where the list passes twice
the current distance: by the triangle inequality, nothing beyond can be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

#: Vectors that are searched for together.
BLOCK_ROWS = 8192


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``points``, the index of the nearest row of ``entries`` and the squared distance.

    Both hold integers. Of equally near entries the one with the lower index is taken.
    """
    between = ((entries[:, None] - entries[None]) ** 2).sum(2)
    lists = np.argsort(between, axis=1, kind="stable")
    lengths = np.take_along_axis(between, lists, 1)
    best = np.zeros(len(points), np.int64)
    distance = ((points - entries[0]) ** 2).sum(1)
    seen = np.zeros((len(points), len(entries)), bool)
    seen[:, 0] = True
    place = np.zeros(len(points), np.int64)
    searching = np.arange(len(points))
    while len(searching):
        searching = searching[place[searching] < len(entries)]
        # squared distances: four times stands for twice
        searching = searching[lengths[best[searching], place[searching]] <= 4 * distance[searching]]
        entry = lists[best[searching], place[searching]]
        place[searching] += 1
        fresh = ~seen[searching, entry]
        rows, entry = searching[fresh], entry[fresh]
        seen[rows, entry] = True
        found = ((points[rows] - entries[entry]) ** 2).sum(1)
        better = (found < distance[rows]) | ((found == distance[rows]) & (entry < best[rows]))
        rows = rows[better]
        best[rows], distance[rows], place[rows] = entry[better], found[better], 0
    return best, distance


def _scaled(column: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are sound, and those as rows of ``floor(scale * component)``.

    A sound vector is neither null nor empty and has only finite components.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    parts = column.filter(pa.array(lengths > 0))
    values = pc.fill_null(parts.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    sound = lengths > 0
    if len(values):
        starts = np.concatenate([[0], np.cumsum(lengths[sound])[:-1]])
        finite = np.logical_and.reduceat(np.isfinite(values), starts)
        values = values[np.repeat(finite, lengths[sound])]
        sound[sound] = finite
    sizes = np.unique(lengths[sound])
    if len(sizes) > 1:
        raise ValueError(f"vectors differ in length: {sizes.tolist()}")
    width = int(sizes[0]) if len(sizes) else 0
    values = np.floor(scale * values)
    # the search needs four times a squared distance over all components to fit 64 bits
    if len(values) and np.abs(values).max() >= 2 ** ((61 - int(width).bit_length()) // 2 - 1):
        raise ValueError("components are too large for exact distances; use a smaller scale")
    return sound, values.astype(np.int64).reshape(-1, max(width, 1))


def _coded(rows: np.ndarray, codebooks: Sequence[np.ndarray]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block and part: first row, part, the rows' pieces, their entries and squared distances."""
    width = codebooks[0].shape[1]
    if rows.shape[1] != width * len(codebooks):
        raise ValueError(f"vectors of {rows.shape[1]} components do not fit codebooks for {width * len(codebooks)}")
    for first in range(0, len(rows), BLOCK_ROWS):
        for part, entries in enumerate(codebooks):
            points = rows[first : first + BLOCK_ROWS, part * width : (part + 1) * width]
            yield first, part, points, *nearest_entries(points, entries)


def train_codebooks(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> list[np.ndarray]:
    """One codebook per part, each an array of up to ``entries`` rows of integers.

    A codebook starts as that part of the vectors with the smallest keys (repeated keys: the smaller
    vector first). Each round replaces every entry by the componentwise floor of the mean of the parts
    that are nearest to it; an entry without any stays. All vectors take part in every round, but only
    sums per entry leave the tasks. Null and empty vectors and those with null or non-finite components
    are left out; without any other, the result is an empty list. All vectors must have one length,
    which ``parts`` divides.
    """
    table = vectors.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").alias("vector"))

    def sound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scaled(batch.column(1), scale)[0]))

    first = table.mapInArrow(sound, table.schema).orderBy("key", "vector").limit(entries).select("vector").toArrow()
    if not first.num_rows:
        return []
    start = _scaled(first.column(0).combine_chunks(), scale)[1]
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components cannot be cut into {parts} equal parts")
    codebooks = np.split(start, parts, axis=1)

    for _ in range(rounds):

        def add(batches: Iterator[pa.RecordBatch], codebooks: list[np.ndarray] = codebooks) -> Iterator[pa.RecordBatch]:
            # the last column counts the parts of an entry
            sums = np.zeros((parts, len(codebooks[0]), codebooks[0].shape[1] + 1), np.int64)
            for batch in batches:
                _, rows = _scaled(batch.column(0), scale)
                for _, part, points, nearest, _ in _coded(rows, codebooks) if len(rows) else ():
                    np.add.at(sums[part], (nearest, slice(0, -1)), points)
                    sums[part, :, -1] += np.bincount(nearest, minlength=sums.shape[1])
            at = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at])], names=["at", "total"])

        found = table.select("vector").mapInArrow(add, "at long, total long")
        sums = np.zeros((parts, *codebooks[0].shape), object), np.zeros((parts, len(codebooks[0])), object)
        shape = parts, len(codebooks[0]), codebooks[0].shape[1] + 1
        for at, total in found.groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
            part, entry, place = np.unravel_index(at, shape)
            if place == shape[2] - 1:
                sums[1][part, entry] = int(total)
            else:
                sums[0][part, entry, place] = int(total)
        codebooks = [
            np.array([total // n if n else old for total, n, old in zip(*part, strict=True)]).astype(np.int64)
            for part in zip(*sums, codebooks, strict=True)
        ]
    return codebooks


def encode_vectors(
    vectors: DataFrame, codebooks: Sequence[np.ndarray], key: str = "vec_id", vector: str = "embedding", keep: Sequence[str] = (), scale: int = 4096
) -> DataFrame:
    """``key``, the columns in ``keep``, ``code`` and ``error`` for every sound vector; others have no row.

    ``code`` holds the index of each part's nearest entry as two hexadecimal digits, ``error`` the squared
    distances to these entries, added up over the parts. Equal vectors get equal codes, and repeated rows
    stay. One narrow pass over the table.
    """
    names = [key, *keep]
    table = vectors.select(*[F.col(f"`{c}`") for c in names], F.col(f"`{vector}`"))
    schema = StructType([*table.schema.fields[:-1]]).add("code", StringType()).add("error", LongType())
    if not codebooks:
        return vectors.sparkSession.createDataFrame([], schema)
    digits = np.array([f"{i:02x}" for i in range(256)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sound, rows = _scaled(batch.columns[-1], scale)
            codes, errors = np.zeros((len(rows), len(codebooks)), np.int64), np.zeros(len(rows), np.int64)
            for first, part, points, nearest, distance in _coded(rows, codebooks) if len(rows) else ():
                codes[first : first + len(points), part] = nearest
                errors[first : first + len(points)] += distance
            texts = pa.array(["".join(row) for row in digits[codes]], pa.string())
            kept = [c.filter(pa.array(sound)) for c in batch.columns[:-1]]
            yield pa.RecordBatch.from_arrays([*kept, texts, pa.array(errors)], names=schema.names)

    return table.mapInArrow(encode, schema)


def codebook_digest(codebooks: Sequence[np.ndarray]) -> str:
    """SHA-256 of all entries' components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(str(x) for entries in codebooks for x in entries.ravel().tolist()).encode()).hexdigest()

"""Vector codes against plain k-means over whole numbers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from vaultline.llm.vector_codes import codebook_digest, encode_vectors, nearest_entries, train_codebooks

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def expected(rows, parts, entries, rounds, scale=4096):
    """Codes, errors and codebooks by comparing every part with every entry."""
    sound = [(k, [math.floor(scale * x) for x in v]) for k, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(sound[0][1]) // parts
    cut = [(k, [v[i * width : (i + 1) * width] for i in range(parts)]) for k, v in sound]
    books = [[pieces[p] for _, pieces in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(piece, book):
        return min((sum((a - b) ** 2 for a, b in zip(piece, entry, strict=True)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for _, pieces in cut:
                groups.setdefault(nearest(pieces[p], book)[1], []).append(pieces[p])
            books[p] = [[sum(c) // len(groups[i]) for c in zip(*groups[i], strict=True)] if i in groups else old for i, old in enumerate(book)]
    found = {}
    for k, pieces in cut:
        best = [nearest(piece, book) for piece, book in zip(pieces, books, strict=True)]
        found[k] = "".join(f"{i:02x}" for _, i in best), sum(d for d, _ in best)
    return found, books


def test_codes_equal_plain_clustering(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 0.3, (300, 8)).round(2).astype(np.float32)
    vectors[50:90] = vectors[7]  # a large group of copies
    vectors[:4] = vectors[0]  # equal first entries
    rows = [(i, v.tolist(), i % 3, "own column") for i, v in enumerate(vectors)]
    rows += [(900, None, 1, None), (901, [0.0] * 7 + [None], 1, None), (902, [0.0] * 7 + [math.nan], None, None)]
    rows += [(903, [math.inf] + [0.0] * 7, 1, None), (904, [], 1, None), (905, [0.0] * 8, None, None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want, books = expected(rows, parts=4, entries=6, rounds=3)
    codebooks = train_codebooks(table, parts=4, entries=6, rounds=3)
    assert [b.tolist() for b in codebooks] == books
    got = {r.vec_id: (r.code, r.error) for r in encode_vectors(table, codebooks).collect()}
    assert got == want
    assert encode_vectors(table, codebooks, keep=["label"]).columns == ["vec_id", "label", "code", "error"]
    assert len(codebook_digest(codebooks)) == 64


def test_no_sound_vectors(spark):
    table = spark.createDataFrame([(1, None, 1, None), (2, [math.nan], 1, None)], SCHEMA)
    assert train_codebooks(table) == []
    assert encode_vectors(table, []).count() == 0
    assert train_codebooks(table.limit(0)) == []


def test_fewer_vectors_than_entries(spark):
    table = spark.createDataFrame([(1, [0.5, 0.25], 1, None), (2, [0.5, 0.75], 1, None), (2, [0.5, 0.75], 1, None)], SCHEMA)
    codebooks = train_codebooks(table, parts=2)
    assert sorted((r.vec_id, r.code, r.error) for r in encode_vectors(table, codebooks).collect()) == [(1, "0000", 0), (2, "0001", 0), (2, "0001", 0)]


def test_vectors_that_cannot_be_coded_exactly_are_refused(spark):
    with pytest.raises(Exception, match="too large"):
        train_codebooks(spark.createDataFrame([(1, [1e30, 0.0], 1, None)], SCHEMA), parts=2)
    with pytest.raises(ValueError, match="equal parts"):
        train_codebooks(spark.createDataFrame([(1, [1.0, 0.0, 0.5], 1, None)], SCHEMA), parts=2)


def test_search_finds_the_lowest_of_equally_near_entries():
    rng = np.random.default_rng(6)
    entries = rng.integers(-3, 4, (16, 2))
    points = rng.integers(-5, 6, (2000, 2))
    distances = ((points[:, None] - entries) ** 2).sum(2)
    best, distance = nearest_entries(points, entries)
    assert (best == distances.argmin(1)).all() and (distance == distances.min(1)).all()

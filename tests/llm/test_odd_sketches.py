"""Near copies against comparing all pairs of shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np

from vaultline.llm.odd_sketches import SAMPLE_BITS, SHINGLE_BITS, minhashes, most_odd_bits, near_copies, odd_sketch
from vaultline.llm.text_arrays import mixed

SCHEMA = "doc_id long, text string, sketch string, component string"


def expected(rows, shingle, percent):
    sets = {}
    for key, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i : i + shingle]) for i in range(max(len(words) - shingle + 1, 1))} if words else set()
    component = {key: key for key in sets}

    def top(key):
        while component[key] != key:
            key = component[key]
        return key

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                component[high] = low
    return {key: (len(sets[key]), top(key), top(key) == key) for key in keys}


def test_components_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    rows, key = [], 0
    for size in (1, 1, 1, 5, 30, 60):
        base = [rng.choice(words) for _ in range(rng.choice([3, 40, 200, 600]))]
        for _ in range(size):
            text = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 60))):
                text[rng.randrange(len(text))] = rng.choice(words)
            key += 1
            rows.append((key, " ".join(text), "own", None))
    # a chain whose ends are not alike: each text drops one more word of the first
    chain = [rng.choice(words) for _ in range(100)]
    rows += [(500 + i, " ".join(chain[i * 6 :] + chain[: i * 2]), None, None) for i in range(10)]
    rows += [(700, None, None, None), (701, "", None, None), (702, " \t\n", None, None), (703, "Two Words", None, None), (704, "two\twords", None, None)]
    rows += [(800 + i, "the same long text " * 3000, None, None) for i in range(3)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(table, shingle=5, percent=85).collect()}
    assert got == expected(rows, 5, 85)


def test_no_texts(spark):
    assert near_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    repeated = near_copies(spark.createDataFrame([(1, None, None, None), (2, "a b", None, None), (2, "a b", None, None)], SCHEMA))
    assert sorted(map(tuple, repeated.collect())) == [(1, 0, 1, True), (2, 1, 2, True), (2, 1, 2, True)]


def _apart(x, y):
    return int(np.bitwise_count((x ^ y).view(np.uint64)).sum())


def test_sketches_of_similar_sets_are_close():
    rng = np.random.default_rng(1)
    limit = most_odd_bits(85)
    for _ in range(300):
        tokens = rng.integers(0, 1 << 63, 1085, dtype=np.uint64) * np.uint64(2)
        a, b = (np.unique(t) for t in (tokens[:1004], tokens[81:]))  # 923 of 1085 in common
        assert _apart(*(odd_sketch(mixed(minhashes(t)), SAMPLE_BITS) for t in (a, b))) <= limit
        assert 100 < _apart(odd_sketch(a, SHINGLE_BITS), odd_sketch(b, SHINGLE_BITS)) <= 162
    other = np.unique(rng.integers(0, 1 << 63, 1000, dtype=np.uint64) * np.uint64(2))
    assert _apart(*(odd_sketch(mixed(minhashes(t)), SAMPLE_BITS) for t in (a, other))) > limit

"""Phrase scores against a direct count over Python strings."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from vaultline.llm import collocations as C
from vaultline.llm.text_arrays import BLOCK_BYTES, powers

SCHEMA = "doc_id long, text string, lang string, n string, word string"
COLUMNS = ["grp", "rank", "phrase", "a", "l", "r", "n", "score"]


def expected(rows, least, covered, top):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        group = lang if lang is not None else "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            found = re.findall(r"[^ \t]+", piece)
            words[group] += len(found)
            for size in (1, 2, 3):
                counts[group].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for group, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = defaultdict(int)
        for p, a in frequent.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    longer[part] = max(longer[part], a)
        scored = []
        for p, a in frequent.items():
            if 100 * longer[p] >= covered * a:
                continue
            score, _, l, r = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((group, rank, phrase.decode(), -a, l, r, words[group], -score))
    return sorted(out)


def test_phrases_equal_a_direct_count(spark, monkeypatch):
    # small filters and slices, so that many are merged
    monkeypatch.setattr(C, "FILTER_ENTRIES", 64)
    monkeypatch.setattr(C, "SLICE_WORDS", 128)
    rng = random.Random(3)
    vocabulary = ["New", "new", "york", "é", "ÄB", "of", "the", "x-1", " ", "日本", "a"]
    marks = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", "? "]
    rows = []
    for i in range(150):
        text = "".join(rng.choice(vocabulary) + rng.choice(marks) for _ in range(rng.randint(0, 60)))
        rows.append((i, text, rng.choice(["en", "en", "fr", None, "und", ""]), "n", None))
    rows += [(1000, None, "en", None, None), (1001, "", None, None, None), (1002, " .\t", "de", None, None)]
    rows += [(1003, "over and over " * 4000, "de", None, None)] * 2  # long, and repeated
    rows += [(1004, "x" * 200_000 + " once", "de", None, None)]
    got = C.collocations(spark.createDataFrame(rows, SCHEMA).repartition(4), least=5, top=40)
    assert got.columns == COLUMNS
    want = expected(rows, 5, 50, 40)
    assert sorted(map(tuple, got.collect())) == want
    assert {row[0] for row in want} == {"en", "fr", "und", "", "de"}


def test_no_texts(spark):
    assert C.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert C.collocations(spark.createDataFrame([(1, None, None, None, None)], SCHEMA)).count() == 0


def test_numbers_give_back_the_first_word():
    ids = [np.random.default_rng(i).integers(0, 1 << 63, 100, dtype=np.uint64) for i in range(3)]
    assert (C.first_ids(C.quotients(ids), ids[1:]) == ids[0]).all()


def test_different_phrases_with_one_number_stay_apart():
    number = np.array([7, 7, 7, 7, 2], np.uint64)
    second = np.array([1, 2, 1, 2, 5], np.uint64)
    (numbers, rest), counts = C.merge([number, second], np.array([1, 10, 100, 1000, 5]))
    assert (numbers.tolist(), rest.tolist(), counts.tolist()) == ([2, 7, 7], [5, 1, 2], [5, 101, 1010])


def test_a_small_result_is_folded_into_a_large_one():
    rng = np.random.default_rng(5)
    parts = [[rng.integers(0, 50, n, dtype=np.uint64) for _ in range(2)] for n in (900, 90)]
    # each number belongs to one phrase here
    parts = [[number, number * np.uint64(3)] for number, _ in parts]
    one, two = (C.merge(columns, np.ones(len(columns[0]), np.int64)) for columns in parts)
    columns, counts = C.fold(*one, *two)
    want, want_counts = C.merge([np.concatenate(c) for c in zip(*parts, strict=True)], np.ones(990, np.int64))
    assert [c.tolist() for c in columns] == [c.tolist() for c in want]
    assert counts.tolist() == want_counts.tolist()


def test_phrases_with_one_number_are_folded_without_loss():
    first = C.merge([np.array([7, 7], np.uint64), np.array([1, 2], np.uint64)], np.array([1, 10]))
    (numbers, second), counts = C.fold(*first, [np.array([7, 9], np.uint64), np.array([2, 4], np.uint64)], np.array([100, 5]))
    (numbers, second), counts = C.merge([numbers, second], counts)
    assert (numbers.tolist(), second.tolist(), counts.tolist()) == ([7, 7, 9], [1, 2, 4], [1, 110, 5])


def test_folding_takes_little_memory_beside_the_filter():
    size = 1 << 20
    numbers = np.arange(0, 2 * size, 2, dtype=np.uint64)
    held = [numbers, numbers.copy(), numbers.copy()], np.ones(size, np.int64)
    more = np.arange(1, size // 2, 4, dtype=np.uint64)
    tracemalloc.start()
    C.fold(*held, [more, more, more], np.ones(len(more), np.int64))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # the new filter takes 36 MB; sorting old and new entries together would take over 100 MB
    assert peak < 60 << 20


def test_texts_take_little_memory_beside_a_filter():
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * 1000), pa.array(["some words of a text " * 200] * 1000)], names=["grp", "text"])
    powers(BLOCK_BYTES + 1)  # kept for all blocks of a process
    tracemalloc.start()
    for _ in C._blocks(iter([batch]), 0, C.FILTER_BLOCK_BYTES):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # 4 MB of text; blocks of the usual size would take over 60 MB
    assert peak < 30 << 20

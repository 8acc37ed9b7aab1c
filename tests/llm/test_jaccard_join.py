"""Similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from vaultline.llm.jaccard_join import similar_components


def shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def expected(rows: list[tuple], size: int, percent: int) -> dict:
    sets = {doc: shingles(text, size) for doc, text in rows}
    component = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {d: low if c == high else c for d, c in component.items()}
    return {doc: (len(sets[doc]), component[doc]) for doc in sets}


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_components_are_those_of_all_pairs(spark, size, percent):
    rng = random.Random(size)
    words = [f"w{i}" for i in range(40)]
    rows = []
    for group in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([3, 6, 30, 90]))]
        for _ in range(rng.randrange(1, 7)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows) * 7 % 211 - 20, rng.choice([" ", "\t", "\n "]).join(copy)))
    rows += [(500, None), (501, ""), (502, " \n\t"), (503, "One"), (504, "one "), (505, "ONE two"), (506, "Été été"), (507, "été été")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as class", "1 as n", "2 as token").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_components(docs, shingle=size, percent=percent).collect()}
    assert found == expected(rows, size, percent)


def test_an_empty_table_gives_no_rows(spark):
    assert similar_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0

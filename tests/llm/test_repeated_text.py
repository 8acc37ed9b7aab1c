"""Removal of repeated text against a direct search for repeated strings."""

from __future__ import annotations

import random

from vaultline.llm import repeated_text
from vaultline.llm.repeated_text import remove_repeated_text


def expected(rows: list[tuple], length: int) -> dict:
    first: dict[bytes, tuple] = {}
    texts = {doc: (text or "").encode() for doc, text in rows}
    for doc, data in sorted(texts.items()):
        for start in range(len(data) - length + 1):
            first.setdefault(data[start : start + length], (doc, start))
    result = {}
    for doc, data in texts.items():
        gone = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first[data[start : start + length]] != (doc, start):
                gone[start : start + length] = b"\1" * length
        runs = sum(g and not before for g, before in zip(gone, bytes(1) + gone, strict=False))
        result[doc] = (bytes(b for b, g in zip(data, gone, strict=True) if not g), len(data), sum(gone), runs)
    return result


def found(docs) -> dict:
    return {r.doc_id: (bytes(r.remaining), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeated_text(docs).collect()}


def test_removes_exactly_the_strings_that_start_earlier(spark):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice("abcdefgh é ") for _ in range(n))
    shared, other = text(400), text(130)
    rows = [(i, text(rng.randrange(300)) + shared[rng.randrange(200) : rng.randrange(200, 400)] + text(40)) for i in range(30)]
    rows += [(40, None), (41, ""), (42, "a" * 350), (43, "ab" * 300 + "a" * 120), (44, other + "." + other), (45, other[:99]), (46, other[:100])]
    rows += [(-5, shared), (47, shared), (48, text(20) + shared + shared), (49, "é" * 80)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as anchor", "'x' as marks", "2 as doc").repartition(5)
    assert found(docs) == expected(rows, 100)


def test_strings_of_a_crowded_anchor_are_dealt_out_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "CROWDED_ROWS", 5)
    sorted_rows = spark.sparkContext.accumulator(0)
    compare = repeated_text._later_strings

    def counted(rows, length):
        sorted_rows.add(len(rows))
        return compare(rows, length)

    monkeypatch.setattr(repeated_text, "_later_strings", counted)
    rng = random.Random(6)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    line, longer = text(60), text(130)
    rows = [(i, text(150) + (line if i % 3 else longer) + text(150)) for i in range(60)]
    assert found(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)) == expected(rows, 100)
    assert sorted_rows.value < 40  # the line alone is in 40 texts


def test_hot_anchors_and_strings_that_span_buckets(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "CROWDED_ROWS", 5)
    monkeypatch.setattr(repeated_text, "HOT_ROWS", 3)
    rng = random.Random(8)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    longer, copied = text(150), text(260)
    rows = [(i, (text(20) if i % 4 else "") + longer + text(20)) for i in range(80)]  # most strings are in all 80
    rows += [(100 + i, copied) for i in range(40)] + [(200, "x" * 900), (201, "y" + "x" * 150)]
    rng.shuffle(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert found(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)) == expected(rows, 100)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_rows_that_repeat_a_key_count_once(spark, monkeypatch):
    rng = random.Random(9)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    line = text(60)
    rows = [(i, text(90) + line + text(90)) for i in range(12)]
    docs = spark.createDataFrame([*rows, *rows[:6], rows[3]], "doc_id long, text string").repartition(3)
    for crowded in (5, 1000):
        monkeypatch.setattr(repeated_text, "CROWDED_ROWS", crowded)
        assert found(docs) == expected(rows, 100)
        assert remove_repeated_text(docs).count() == 19


def test_an_empty_table_gives_no_rows(spark):
    assert remove_repeated_text(spark.createDataFrame([], "doc_id long, text string")).count() == 0

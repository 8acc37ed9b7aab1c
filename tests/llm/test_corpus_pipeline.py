"""What each stage of the corpus pipeline keeps, on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline as P
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, quality string, keep string, n_lines int, left_chars int, others string"
EXTRA = ("own", "own", 7, 8, "own")
FOOTER = "Subscribe to our newsletter for weekly updates"
WORDS = "the river was cold and old boats lay on its bank while children ran along a narrow path to see what had come in with spring water".split()


def _prose(rng, sentences):
    return " ".join(" ".join(rng.choice(WORDS) for _ in range(rng.randint(8, 14))).capitalize() + "." for _ in range(sentences))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Sound texts, junk, near copies, a line on many sites and a benchmark item inside a text."""
    rng = random.Random(5)
    texts = {i: _prose(rng, 12) for i in range(60)}
    item = " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(30))
    texts[60] = f"{texts[0]} {_prose(rng, 1)}"  # near copy of 0
    texts[61] = f"{_prose(rng, 6)} {item} {_prose(rng, 6)}"
    texts |= {i: f"{texts[i]}\n{FOOTER}" for i in range(10, 40)}
    junk = {100 + i: "".join(rng.choice("#$%0123456789{}<>| ") for _ in range(400)) for i in range(25)}
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", f"site{i % 15}", len(t), *EXTRA) for i, t in (texts | junk).items()]
    rows += [(200, None, None, None, None, *EXTRA), (201, "", "en", "site1", 0, *EXTRA)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_stages_keep_what_they_should(spark, tables):
    folder, texts = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")

    good = P.keep_good_documents(spark, docs, folder)
    assert {r.doc_id for r in good.collect()} == set(texts)

    cleaned = {r.doc_id: r for r in P.remove_shared_lines(spark, docs, folder).collect()}
    assert len(cleaned) == docs.count() and cleaned[200].text is None and cleaned[201].text == ""
    assert [i for i, r in cleaned.items() if FOOTER in (r.text or "")] == [10]
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in cleaned.values())

    alone = {r.doc_id for r in P.keep_one_of_near_copies(spark, docs, folder).collect()}
    assert {r.doc_id for r in docs.collect()} - alone == {60}

    clean = {r.doc_id for r in P.drop_contaminated_documents(spark, docs, folder).collect()}
    assert {r.doc_id for r in docs.collect()} - clean == {61}

    for stage in (P.keep_good_documents, P.remove_shared_lines, P.keep_one_of_near_copies, P.drop_contaminated_documents):
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns
        assert {tuple(r)[5:] for r in left.collect()} == {EXTRA}


def test_all_stages_pack_what_is_left(spark, tables):
    folder, texts = tables
    packed = P.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == set(texts) - {60, 61}

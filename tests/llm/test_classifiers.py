"""Language, quality and URL models on rows that were not learned from, and on odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vaultline.llm.language import identify_language, train_language_model
from vaultline.llm.quality import score_quality, train_quality_model
from vaultline.llm.url_model import UrlRule, judge_urls

ODD = [(1, None), (2, ""), (3, " \n "), (4, "12 34 !"), (5, "word"), (5, "word"), (6, "lorem ipsum " * 100_000)]


@pytest.fixture(scope="module")
def docs(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")


def test_language_of_held_out_documents(spark, docs):
    held_out = F.col("doc_id") % 3 == 1
    model = train_language_model(docs.where(~held_out))
    judged = identify_language(docs.where(held_out & F.col("lang").isNotNull()), model)
    right, total, low, high = judged.select(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*"), F.min("score"), F.max("score")).first()
    assert right >= 0.97 * total
    assert 0 <= low <= high <= 1

    odd = identify_language(spark.createDataFrame(ODD, "doc_id long, text string").selectExpr("*", "'x' as score"), model).collect()
    assert len(odd) == len(ODD)
    assert all((r.lang_pred == "und") == (r.doc_id < 5) for r in odd)


def test_language_without_labels_is_undetermined(spark, docs):
    model = train_language_model(docs.withColumn("lang", F.lit(None).cast("string")))
    assert [r.lang_pred for r in identify_language(docs, model).select("lang_pred").distinct().collect()] == ["und"]


def test_quality_agrees_with_hand_made_labels(spark, docs, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").withColumnRenamed("quality", "label")
    model = train_quality_model(docs)
    judged = score_quality(docs, model).join(labels, "doc_id")
    right, total = judged.select(F.count_if(F.col("keep") == (F.col("label") == 1)), F.count("*")).first()
    assert right >= 0.97 * total

    odd = score_quality(spark.createDataFrame(ODD, "doc_id long, text string").selectExpr("*", "1 as keep"), model).collect()
    assert len(odd) == len(ODD)
    assert all(r.quality == 0 and not r.keep for r in odd if r.doc_id < 4)


def test_quality_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert score_quality(empty, train_quality_model(empty)).count() == 0


def test_url_rules_and_model(spark):
    rules = [UrlRule("allow", "org/"), UrlRule("block", "example.org/es/"), UrlRule("block", "com/ads/")]
    rows = [(i, f"https://news{i}.org/articles/story-{i * 37 % 101}") for i in range(60)]
    rows += [(100 + i, f"http://x{i}.com/ads/click?banner={i}") for i in range(60)]
    judged_by_hand = {
        200: ("HTTP://WWW.Example.ORG/es/a?b", "www.example.org", "/es/a", "example.org/es/", "block"),
        201: ("https://badexample.org/es/a", "badexample.org", "/es/a", "org/", "allow"),
        202: ("https://example.org", "example.org", "", None, None),
        203: (None, "", "", None, None),
        204: ("no scheme", "", "", None, None),
        205: ("a://b://c/d#e", "b:", "//c/d", None, None),
        206: ("https://daily7.net/articles/story-5", "daily7.net", "/articles/story-5", None, "allow"),
        207: ("http://x9.net/ads/click", "x9.net", "/ads/click", None, "block"),
    }
    rows += [(key, value[0]) for key, value in judged_by_hand.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string").selectExpr("*", "'x' as host", "'y' as accepted")
    found = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert len(found) == len(rows)
    for key, (_, host, path, rule, verdict) in judged_by_hand.items():
        assert (found[key].host, found[key].path, found[key].rule) == (host, path, rule)
        assert found[key].verdict in ([verdict] if verdict else ["allow", "block"])
    assert judge_urls(pages.limit(0), rules).count() == 0

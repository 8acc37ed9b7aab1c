"""Shared lines and benchmark passages against direct searches."""

from __future__ import annotations

import random
from collections import defaultdict

from vaultline.llm import shared_lines
from vaultline.llm.decontamination import find_benchmark_passages
from vaultline.llm.shared_lines import drop_shared_lines


def test_lines_of_many_sites_are_removed(spark):
    rng = random.Random(2)
    lines = [f"line {i}" for i in range(30)] + ["", "  ", "Share this"]
    rows = [(i, rng.choice([None, *[f"s{k}" for k in range(10)]]), "\n".join(rng.choice(lines[: rng.randrange(1, 34)]) for _ in range(8))) for i in range(90)]
    rows += [(100, "s1", None), (101, "s2", ""), (102, "s3", " line 0 \nown words\nline 0")]
    sites, home = defaultdict(set), {}
    for doc, site, text in sorted(rows, key=lambda r: r[0]):
        for line in (text or "").split("\n"):
            if line.strip(" "):
                sites[line.strip(" ")].add(site or "")
                home.setdefault(line.strip(" "), doc)
    gone = lambda doc, line: len(sites[line.strip(" ")]) >= 8 and home[line.strip(" ")] != doc
    expected = {d: None if t is None else "\n".join(x for x in t.split("\n") if not x.strip(" ") or not gone(d, x)) for d, _, t in rows}
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "7 as n_lines", "'x' as removed", "1 as doc", "2 as all_lines")
    found = drop_shared_lines(docs).collect()
    assert {r.doc_id: r.text for r in found} == expected
    assert len(found) == len(rows)
    assert all(r.removed == "x" and r.doc == 1 and r.all_lines == 2 for r in found)
    assert drop_shared_lines(docs.limit(0)).count() == 0


def test_lines_too_many_to_broadcast_are_removed_too(spark, monkeypatch):
    monkeypatch.setattr(shared_lines, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(shared_lines, "CROWDED_COPIES", 20)
    rows = [(i, f"s{i % 9}", f"own {i}\nfollow us\n" + ("eight sites\n" if i % 9 else "") + ("few sites" if i % 9 < 7 else "")) for i in range(300)]
    found = {r.doc_id: r.text for r in drop_shared_lines(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    homes = {"follow us": 0, "eight sites": 1}
    assert found == {d: "\n".join(x for x in t.split("\n") if homes.get(x, d) == d) for d, _, t in rows}


def test_planted_benchmark_items_are_found(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    items = [(i, " ".join(word() for _ in range(rng.randrange(20, 60)))) for i in range(20)]
    prose = lambda n: " ".join(word() for _ in range(n))
    rows = [(i, prose(200)) for i in range(40)]
    planted = {}
    for number, (item, text) in enumerate(items):
        changed = text.split()
        if number % 2:
            changed[-1] = "other"  # a near copy
        planted[100 + number] = item
        rows.append((100 + number, f"{prose(number * 5)}, {' '.join(changed).upper()}! {prose(30)}"))
    rows += [(300, None), (301, ""), (302, items[0][1][:40])]
    benchmark = spark.createDataFrame([*items, (50, None), (51, ""), (52, " ,")], "item_id long, text string").selectExpr("*", "1 as size")
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as body", "'x' as item", "2 as words")
    found = find_benchmark_passages(docs, benchmark).collect()
    assert {r.doc_id: r.item_id for r in found} == planted
    assert len(found) == len(planted)
    assert all(0.8 <= r.similarity <= 1 for r in found)
    assert find_benchmark_passages(docs.limit(0), benchmark).count() == 0
    assert find_benchmark_passages(docs, benchmark.limit(0)).count() == 0


def test_items_with_a_fifth_cut_off_are_found(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    items = [(i, [word() for _ in range(rng.randrange(30, 60))]) for i in range(90)]
    rows, expected = [], {}
    for item, words in items:
        cut = int((0.1, 0.15, 0.2)[item % 3] * (len(words) - 4))  # of the item's five-word shingles
        copied = words[cut:] if item % 2 else words[: len(words) - cut]
        rows.append((item, " ".join([*(word() for _ in range(70)), *copied, *(word() for _ in range(70))])))
        expected[item] = (item, round(1 - cut / (len(words) - 4), 9))
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in items], "item_id long, text string")
    found = find_benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {r.doc_id: (r.item_id, r.similarity) for r in found} == expected


def test_an_item_of_many_words_is_found(spark):
    text = " ".join(f"w{i * i % 70001}" for i in range(66_000))
    docs = spark.createDataFrame([(1, f"before it {text} after it"), (2, "w1 w2 w3 w4 w5 w6")], "doc_id long, text string")
    found = find_benchmark_passages(docs, spark.createDataFrame([(7, text)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.start, r.similarity) for r in found] == [(1, 7, 2, 1.0)]


def test_short_items_are_found_whole_and_places_count_words_only(spark):
    docs = [(1, '"What is the answer?" they asked'), (2, "so, what is the ANSWER"), (3, "what is the"), (4, "what was the answer"), (5, "Eureka!"), (6, "- one two three four five six"), (7, None), (8, "...")]
    items = [(1, "What is the answer?"), (2, "eureka"), (3, "two three four five six")]
    found = find_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.start, r.similarity) for r in found.collect()) == [(1, 1, 0, 1.0), (2, 1, 1, 1.0), (5, 2, 0, 1.0), (6, 3, 1, 1.0)]

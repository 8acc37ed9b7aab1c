"""Files without a manifest: layouts, verdicts per line and the tables that they fill."""

from __future__ import annotations

import csv

import pytest

from vaultline.schema import CONTRACT_COLUMNS
from vaultline.sources.dropped import BRONZE, REJECTED_LINES, ingest_files, judge_lines, read_lines
from vaultline.sources.landing import read_landing_inferred
from vaultline.sources.tables import TableStore


def _expected(lines):
    """Status and values of one file's lines, read with Python's csv module."""
    header_line = lines[0]
    delimiter = max(",;|", key=header_line.count)
    header = next(csv.reader([header_line], delimiter=delimiter))
    out = []
    for line in lines[1:]:
        if set(CONTRACT_COLUMNS) - set(header):
            out.append(("columns", None))
        elif not line:
            out.append(("blank", None))
        elif line == header_line:
            out.append(("header", None))
        else:
            try:
                fields = next(csv.reader([line], delimiter=delimiter, strict=True))
            except csv.Error:
                fields = []
            row = dict(zip(header, fields))
            numbers = [row.get(c) for c in ("timestamp", "login_frequency", "session_duration")]
            if len(fields) != len(header):
                out.append(("fields", None))
            elif any(n and (not n.lstrip("+-").isdigit() or abs(int(n)) >= 2**63) for n in numbers):
                out.append(("number", None))
            else:
                values = {c: row[c] or None for c in CONTRACT_COLUMNS}
                for c, n in zip(("timestamp", "login_frequency", "session_duration"), numbers):
                    values[c] = int(n) if n else None
                out.append(("loaded", tuple(values.values())))
    return out


@pytest.fixture(scope="module")
def dropped(tmp_path_factory):
    """Three files in a folder; their values are made up for the test."""
    folder = tmp_path_factory.mktemp("dropped")
    names = list(CONTRACT_COLUMNS)
    plain = ["1704067200", "0xA", "0xB", "12.5", "sale", "asia", "172.160", "3", "90", "random", "new", "50.0", "low_risk"]

    def line(delimiter, order=names, **changed):
        return delimiter.join(dict(zip(names, plain), **changed)[c] for c in order)

    comma = [
        ",".join(names), line(","), line(","), line(",", amount='"1,5"'), line(",", amount="1,5"), "", ",".join(names),
        line(",", location_region='"europe ""west"""'), line(",", location_region='"open'), line(",", location_region='""'),
        line(",", timestamp="x"), line(",", timestamp=""), line(",", login_frequency="9223372036854775808"), line(",", login_frequency="1.0"),
        line(",", location_region=" 　asia\t"), line(",", sending_address='"' + 'a""' * 20000 + '"'), line(",")[:40], '"a"b' + line(",")[4:],
    ]
    turned = [*reversed(names), "channel"]
    semicolon = [";".join(turned), *[line(";", turned, channel=c) for c in ("web", "", '"a;b"')]]
    short = ["|".join(names[1:]), "|".join(plain[1:]), ""]
    files = {"a.csv": comma, "b c+1.csv": semicolon, "short.csv": short}
    for name, lines in files.items():
        (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8", newline="")
    return folder, files


def test_every_line_gets_its_verdict(spark, dropped, tmp_path):
    folder, files = dropped
    store = TableStore(spark, str(tmp_path / "store"))
    for _ in range(2):  # a rerun adds no rows
        judged = ingest_files(spark, str(folder), store)
    got = {(r.file_name, r.line_no): (r.status, tuple(r[c] for c in CONTRACT_COLUMNS) if r.status == "loaded" else None) for r in judged.collect()}
    want = {(name, i): verdict for name, lines in files.items() for i, verdict in enumerate(_expected(lines), 2)}
    # the csv module reads on after a closed quote; here such a field does not fit
    want["a.csv", len(files["a.csv"])] = ("fields", None)
    assert got == want
    assert {status for status, _ in got.values()} == {"columns", "blank", "header", "fields", "number", "loaded"}
    assert store.read(BRONZE).count() == sum(s == "loaded" for s, _ in want.values())
    rejected = {(r.file_name, r.line_no): (r.line, r.status) for r in store.read(REJECTED_LINES).collect()}
    assert rejected == {(f, n): (files[f][n - 1], s) for (f, n), (s, _) in want.items() if s != "loaded"}


def test_one_file_is_enough(spark, dropped, tmp_path):
    folder, files = dropped
    assert ingest_files(spark, str(folder / "b c+1.csv"), TableStore(spark, str(tmp_path))).count() == 3


def test_lines_of_a_file_read_in_pieces_keep_their_numbers(spark, tmp_path):
    lines = [f"line {i}" for i in range(1, 5001)]
    (tmp_path / "long.txt").write_text("\n".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.line_no, r.line) for r in rows) == list(enumerate(lines, 1))


def test_no_lines(spark):
    assert judge_lines(spark.createDataFrame([], "file_name string, line_no long, line string")).count() == 0


def test_inferred_scan_needs_no_manifest_and_widens_numbers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,x,t\n1,1,1\n2,2,2\n")
    (tmp_path / "b.csv").write_text("x;n;t\n2.5;3000000000;none\n")
    table = read_landing_inferred(spark, str(tmp_path))
    assert dict(table.dtypes) == {"n": "bigint", "x": "double", "t": "string", "src_file": "string"}
    assert sorted(tuple(r) for r in table.select("n", "x", "t").collect()) == [(1, 1.0, "1"), (2, 2.0, "2"), (3000000000, 2.5, "none")]

"""Landing CSV files, versioned tables, the gated refresh and the incremental stream.

Every file here is made up for the test: a few transactions written as CSV text with the
delimiters, header orders, quoting and stray spaces that landing files can have.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from vaultline.operators import quality as Q
from vaultline.plans import gold
from vaultline.plans import refresh as R
from vaultline.plans.silver import cleanse
from vaultline.schema import CONTRACT_COLUMNS, MissingColumnsError, to_bronze
from vaultline.sources.landing import read_landing_inferred, read_landing_text
from vaultline.sources.tables import TableStore
from vaultline.streaming import landing_stream as S

WALLET_A = "0x" + "a" * 40
WALLET_B = "0x" + "b" * 40


def _record(ts, amount, kind, region, risk, receiver=WALLET_B, ip="172.160"):
    return {
        "timestamp": str(ts),
        "sending_address": f" {WALLET_A}",
        "receiving_address": receiver,
        "amount": amount,
        "transaction_type": kind,
        "location_region": region,
        "ip_prefix": ip,
        "login_frequency": "3",
        "session_duration": "120",
        "purchase_pattern": "focused",
        "age_group": "new",
        "risk_score": risk,
        "anomaly": "low_risk",
        "channel": "web",
    }


FILE_ONE = [
    _record(1704067200, "12.50", "sale", "asia 2", "45.5"),
    _record(1704067300, "", "Purchase", "Europe", "none"),
    _record(1704067400, "1,5", " transfer ", "", "50"),
]
FILE_TWO = [
    _record(1704153600, "7e2", "SALE", "north america", "40", receiver=WALLET_A),
    _record(1704153700, '1"000', "scam", "africa", "35.125"),
]


def _quote(value: str, sep: str) -> str:
    if value == "":
        return ""
    if any(ch in value for ch in (sep, '"', "\n")) or value != value.strip():
        return '"' + value.replace('"', '""') + '"'
    return value


def _write_csv(path, header, sep, records):
    lines = [sep.join(header)]
    for r in records:
        lines.append(sep.join(_quote(r[c], sep) for c in header))
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")


@pytest.fixture()
def landing(tmp_path):
    root = tmp_path / "landing"
    root.mkdir()
    header_one = [*CONTRACT_COLUMNS, "channel"]
    header_two = ["channel", *reversed(CONTRACT_COLUMNS)]
    _write_csv(root / "tx_a.csv", header_one, ",", FILE_ONE)
    _write_csv(root / "tx_b.csv", header_two, ";", FILE_TWO)
    manifest = [
        {"file_name": "tx_a.csv", "delimiter": ",", "header": header_one,
         "arrived_at": dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)},
        {"file_name": "tx_b.csv", "delimiter": ";", "header": header_two,
         "arrived_at": dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc)},
    ]
    return str(root), manifest


def test_landing_binds_columns_by_header_name(spark, landing):
    root, manifest = landing
    raw = read_landing_text(spark, root, manifest)
    rows = {r.timestamp: r for r in raw.collect()}
    assert len(rows) == 5
    assert rows["1704067200"].sending_address == f" {WALLET_A}"
    assert rows["1704153600"].amount == "7e2" and rows["1704153600"].receiving_address == WALLET_A
    assert rows["1704153700"].amount == '1"000'
    assert rows["1704067300"].amount is None
    assert rows["1704067400"].transaction_type == " transfer "
    assert {r.src_file for r in rows.values()} == {"tx_a.csv", "tx_b.csv"}
    assert all(r.ip_prefix == "172.160" and r.channel == "web" for r in rows.values())


def test_lines_are_not_sorted_to_find_the_header(spark, landing):
    root, manifest = landing
    plan = read_landing_text(spark, root, manifest)._jdf.queryExecution().executedPlan().toString()
    assert "Scan csv" in plan and "SortAggregate" not in plan


def test_quoted_and_bare_empty_values_are_null(spark, tmp_path):
    header = [*CONTRACT_COLUMNS]
    # a made-up file whose header and values are partly in quotes
    first = ",".join(f'"{c}"' if i % 2 else c.upper() for i, c in enumerate(header))
    (tmp_path / "tx+1 %.csv").write_text(f'\n{first}\n1,"",,"a,b"{"," * (len(header) - 4)}\n', encoding="utf-8")
    row = read_landing_text(spark, str(tmp_path), [{"file_name": "tx+1 %.csv", "delimiter": ",", "header": header}]).collect()
    assert [tuple(r) for r in row] == [("1", None, None, "a,b", *[None] * (len(header) - 4), "tx+1 %.csv")]


def test_missing_column_fails_before_reading(spark, landing):
    root, manifest = landing
    broken = [dict(manifest[0], header=[c for c in manifest[0]["header"] if c != "risk_score"])]
    with pytest.raises(MissingColumnsError):
        read_landing_text(spark, root, broken)


def test_files_with_other_column_orders_share_a_scan(spark, tmp_path):
    manifest = []
    for turn in range(5):
        header = [*CONTRACT_COLUMNS[turn:], *CONTRACT_COLUMNS[:turn], "channel"]
        _write_csv(tmp_path / f"tx_{turn}.csv", header, ",", FILE_ONE)
        manifest.append({"file_name": f"tx_{turn}.csv", "delimiter": ",", "header": header})
    raw = read_landing_text(spark, str(tmp_path), manifest)
    assert raw._jdf.queryExecution().optimizedPlan().toString().count(" csv") == 1
    values = [[r[c] or "" for c in FILE_ONE[0]] for r in raw.collect()]
    assert sorted(values) == sorted([list(r.values()) for r in FILE_ONE] * 5)


def test_a_file_with_another_header_than_listed_fails(spark, landing):
    root, manifest = landing
    header = list(manifest[0]["header"])
    header[0], header[3] = header[3], header[0]
    with pytest.raises(Exception, match="tx_a.csv"):
        read_landing_text(spark, root, [dict(manifest[0], header=header), manifest[1]]).collect()


def test_bronze_types_and_silver_rules(spark, landing):
    root, manifest = landing
    silver = cleanse(to_bronze(read_landing_text(spark, root, manifest)))
    rows = {r.login_frequency and r.timestamp.timestamp(): r for r in silver.collect()}
    first = rows[1704067200.0]
    assert (first.amount, first.transaction_type, first.location_region) == (12.5, "SALE", "ASIA ")
    assert first.sending_address == WALLET_A and first.ip_prefix == "172.160"
    assert rows[1704067300.0].amount == 0.0 and rows[1704067300.0].risk_score is None
    assert rows[1704067400.0].location_region is None and rows[1704067400.0].amount == 0.0
    assert rows[1704153700.0].risk_score == 35.13


def test_inferred_scan_reads_every_file(spark, landing):
    root, manifest = landing
    df = read_landing_inferred(spark, root, manifest)
    assert df.count() == 5 and "channel" in df.columns


def test_table_store_replaces_and_survives_a_failed_write(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    df = spark.range(10).withColumnRenamed("id", "n")
    store.replace("t", df)
    store.replace("t", df)
    assert store.read("t").count() == 10
    failing = df.select(F.assert_true(F.col("n") < 5).cast("string").alias("n"))
    with pytest.raises(Exception):
        store.replace("t", failing)
    assert sorted(r.n for r in store.read("t").collect()) == list(range(10))


def test_refresh_publishes_gold_and_a_failed_gate_keeps_it(spark, landing, tmp_path):
    root, manifest = landing
    store = TableStore(spark, str(tmp_path / "store"))
    lenient = [Q.not_empty(), Q.not_null("timestamp")]
    outcome = R.refresh(spark, root, manifest, store, exports_dir=str(tmp_path / "exports"), checks=lenient)
    summary = {r.table_name: (r.row_count, r.refreshed) for r in outcome.summary.collect()}
    assert summary[R.BRONZE] == (5, True) and summary[R.GOLD_TOP][1]
    gold_before = sorted(map(tuple, store.read(R.GOLD_RISK).collect()))
    silver = store.read(R.SILVER)
    assert gold_before == sorted(map(tuple, gold.risk_by_region(silver).collect()))
    assert sorted(map(tuple, store.read(R.GOLD_TOP).collect())) == sorted(
        map(tuple, gold.top_latest_sales(silver).collect())
    )
    assert spark.read.parquet(str(tmp_path / "exports" / R.GOLD_RISK)).count() == len(gold_before)

    with pytest.raises(R.RefreshBlocked) as info:
        R.refresh(spark, root, manifest, store, checks=[Q.not_empty(), Q.null_fraction("risk_score", 1.0)])
    blocked = {r.table_name: (r.row_count, r.refreshed) for r in info.value.outcome.summary.collect()}
    assert blocked[R.SILVER] == (5, True) and blocked[R.GOLD_RISK] == (len(gold_before), False)
    assert sorted(map(tuple, store.read(R.GOLD_RISK).collect())) == gold_before
    assert "check 2 FAIL" in str(info.value)


def test_refresh_with_failed_gate_and_no_earlier_gold(spark, landing, tmp_path):
    root, manifest = landing
    store = TableStore(spark, str(tmp_path / "store"))
    with pytest.raises(R.RefreshBlocked) as info:
        R.refresh(spark, root, manifest, store, checks=[Q.mean_between("risk_score", 90.0, 100.0)])
    blocked = {r.table_name: (r.row_count, r.refreshed) for r in info.value.outcome.summary.collect()}
    assert blocked[R.GOLD_TOP] == (0, False) and blocked[R.RAW_ARCHIVE] == (5, True)


def _arrival(path, row):
    record = dict(row, arrived_at=row["arrived_at"].isoformat())
    path.write_text(json.dumps(record) + "\n", encoding="utf-8")


def test_stream_processes_each_file_once_across_restarts(spark, landing, tmp_path):
    root, manifest = landing
    arrivals, out, ckpt = tmp_path / "arrivals", str(tmp_path / "silver"), str(tmp_path / "ckpt")
    arrivals.mkdir()
    _arrival(arrivals / "001.json", manifest[0])
    S.start_landing_to_silver(S.arrivals_stream(spark, str(arrivals)), root, out, ckpt).awaitTermination()
    assert S.read_silver(spark, out).count() == 3
    # A restart with nothing new writes nothing twice; a new arrival adds only its own rows.
    S.start_landing_to_silver(S.arrivals_stream(spark, str(arrivals)), root, out, ckpt).awaitTermination()
    assert S.read_silver(spark, out).count() == 3
    _arrival(arrivals / "002.json", manifest[1])
    S.start_landing_to_silver(S.arrivals_stream(spark, str(arrivals)), root, out, ckpt).awaitTermination()
    streamed = S.read_silver(spark, out)
    batch = cleanse(to_bronze(read_landing_text(spark, root, manifest)))
    assert sorted(map(str, streamed.collect())) == sorted(map(str, batch.collect()))


def test_concurrent_replaces_of_different_tables(spark, tmp_path):
    from concurrent.futures import ThreadPoolExecutor

    store = TableStore(spark, str(tmp_path / "store"))
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = [pool.submit(store.replace, f"t{i}", spark.range(i + 1)) for i in range(4)]
        for f in futures:
            f.result()
    assert [store.row_count(f"t{i}") for i in range(4)] == [1, 2, 3, 4]


def test_command_line_refresh_and_report(spark, landing, tmp_path, capsys):
    from vaultline.__main__ import main

    root, manifest = landing
    manifest_path = str(tmp_path / "manifest")
    spark.createDataFrame(
        [(m["file_name"], m["delimiter"], m["header"]) for m in manifest],
        "file_name STRING, delimiter STRING, header ARRAY<STRING>",
    ).write.parquet(manifest_path)
    args = ["refresh", "--landing", root, "--manifest", manifest_path, "--store", str(tmp_path / "store"),
            "--exports", str(tmp_path / "exports")]
    assert main(args) == 0
    assert main(["report", "--silver", str(tmp_path / "exports" / "silver")]) == 0
    assert "PASS" in capsys.readouterr().out

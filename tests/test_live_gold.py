"""Gold tables from the stream against those of a batch, over restarts and in any order of arrival."""

from __future__ import annotations

import random

import pytest

from helpers import df_rows, same_rows
from vaultline.plans import gold
from vaultline.plans.refresh import GOLD_RISK, GOLD_TOP
from vaultline.plans.silver import cleanse
from vaultline.schema import CONTRACT_COLUMNS, to_bronze
from vaultline.sources.landing import read_landing_text
from vaultline.sources.tables import TableStore
from vaultline.streaming.live_gold import STATE, current_gold, landing_rows, start_live_gold

TURNED = [*reversed(CONTRACT_COLUMNS), "channel"]


def _file(folder, name, delimiter, header, rng, rows, **fixed):
    """A landing file of made-up transactions."""
    lines = [delimiter.join(header)]
    for _ in range(rows):
        row = {
            "timestamp": str(1704067200 + rng.randrange(10**6)), "sending_address": "0xS", "receiving_address": rng.choice(["0xA", "0xB", "0xC", "0xD", ""]),
            "amount": rng.choice(["12.5", "none", "7", '"1,5"', "99.99"]), "transaction_type": rng.choice(["sale", "Sale ", "transfer"]),
            "location_region": rng.choice(["asia", "Asia 2", "europe", "", "7"]), "ip_prefix": "172.160", "login_frequency": "3", "session_duration": "",
            "purchase_pattern": "random", "age_group": "new", "risk_score": rng.choice(["40", "55.5", "", "31.25"]), "anomaly": "low_risk", "channel": "web",
        } | fixed
        lines.append(delimiter.join(row[c] for c in header))
    (folder / name).write_text("\n".join(lines) + "\n")


@pytest.mark.parametrize("seed", [1, 2])
def test_stream_equals_batch_after_every_restart(spark, tmp_path, seed):
    rng = random.Random(seed)
    root = tmp_path / "landing"
    root.mkdir()
    layouts = {f"f {i}+.csv": (";", TURNED) if i % 2 else (",", list(CONTRACT_COLUMNS)) for i in range(4)}
    manifest = spark.createDataFrame([(n, d, h) for n, (d, h) in layouts.items()], "file_name string, delimiter string, header array<string>")
    store = TableStore(spark, str(tmp_path / "store"))
    arrived = []
    for names in (["f 1+.csv"], ["f 0+.csv", "f 3+.csv"], [], ["f 2+.csv"]):
        for name in names:
            _file(root, name, *layouts[name], rng, 40)
        arrived += names
        start_live_gold(landing_rows(spark, str(root), manifest, files_per_batch=1), store, str(tmp_path / "checkpoint")).awaitTermination()
        rows = [(n, *layouts[n]) for n in arrived]
        listed = [dict(zip(("file_name", "delimiter", "header"), r)) for r in rows]
        silver = cleanse(to_bronze(read_landing_text(spark, str(root), listed)))
        assert same_rows(df_rows(store.read(GOLD_RISK)), df_rows(gold.risk_by_region(silver)))
        assert same_rows(df_rows(store.read(GOLD_TOP)), df_rows(gold.top_latest_sales(silver)))

    # a file that closes the gate changes what is known, not what is published
    before = store.current_path(GOLD_RISK)
    _file(root, "f 9.csv", ",", list(CONTRACT_COLUMNS), rng, 3, risk_score="400")
    manifest = manifest.unionByName(spark.createDataFrame([("f 9.csv", ",", list(CONTRACT_COLUMNS))], manifest.schema))
    start_live_gold(landing_rows(spark, str(root), manifest), store, str(tmp_path / "checkpoint")).awaitTermination()
    assert store.current_path(GOLD_RISK) == before
    assert {r.gate_passed for r in current_gold(store).collect()} == {False}
    assert store.read(STATE).where("kind = 'region'").selectExpr("sum(rows)").first()[0] == 163

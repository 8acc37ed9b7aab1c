"""Loads of new files only: every file once, whatever happens to a run."""

from __future__ import annotations

import pytest

from vaultline.plans import incremental as I
from vaultline.plans import refresh as R
from vaultline.plans.gold import risk_by_region
from vaultline.schema import CONTRACT_COLUMNS
from vaultline.sources.tables import TableStore

HEADER = list(CONTRACT_COLUMNS)


def _write(folder, name, risks, region="asia"):
    """A landing file with made-up sales of the given risk scores."""
    rows = [f"{1704067200 + i},0xA,0xB,12.5,sale,{region},172.160,3,90,random,new,{r},low_risk" for i, r in enumerate(risks)]
    (folder / name).write_text("\n".join([",".join(HEADER), *rows]) + "\n")


@pytest.fixture()
def landing(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    _write(folder, "a.csv", [40, 50])
    _write(folder, "b.csv", [45, 45, 30], "europe")
    _write(folder, "bad.csv", [400])

    def manifest(*names):
        return spark.createDataFrame([(n, ",", HEADER) for n in names], "file_name string, delimiter string, header array<string>")

    return str(folder), manifest, TableStore(spark, str(tmp_path / "store"))


def _gold(store):
    return [(r.location_region, r.avg_risk_score, r.total_transactions) for r in store.read(R.GOLD_RISK).orderBy("position").collect()]


def test_runs_end_with_the_tables_of_a_full_rebuild(spark, landing):
    root, manifest, store = landing
    assert I.refresh_new_files(spark, root, manifest("a.csv"), store).new_files == ["a.csv"]
    assert _gold(store) == [("ASIA", 45.0, 2)]
    outcome = I.refresh_new_files(spark, root, manifest("a.csv", "b.csv"), store)
    assert (outcome.new_files, outcome.passed) == (["b.csv"], True)
    assert I.loaded_rows(store, R.BRONZE).count() == 5
    built = store.current_path(R.GOLD_RISK)
    outcome = I.refresh_new_files(spark, root, manifest("a.csv", "b.csv"), store)
    assert (outcome.new_files, outcome.passed, store.current_path(R.GOLD_RISK)) == ([], True, built)
    full = TableStore(spark, store.root + "-full")
    R.refresh(spark, root, manifest("a.csv", "b.csv"), full)
    assert _gold(full) == _gold(store) == [("ASIA", 45.0, 2), ("EUROPE", 40.0, 3)]
    assert sorted(map(str, full.read(R.SILVER).collect())) == sorted(map(str, I.loaded_rows(store, R.SILVER).collect()))


def test_a_failed_gate_leaves_gold_and_the_next_run_goes_on(spark, landing):
    root, manifest, store = landing
    assert not I.refresh_new_files(spark, root, manifest("bad.csv"), store).passed
    assert not store.exists(R.GOLD_RISK)
    outcome = I.refresh_new_files(spark, root, manifest("bad.csv", "a.csv"), store)
    assert (outcome.new_files, outcome.passed) == (["a.csv"], False)
    assert I.loaded_rows(store, R.SILVER).count() == 3


def test_no_file_is_loaded_twice_after_a_stop(spark, landing, monkeypatch):
    root, manifest, store = landing
    replace = store.replace

    def stop_at(table):
        def stopping(name, df):
            if name == table:
                raise KeyboardInterrupt
            return replace(name, df)

        monkeypatch.setattr(store, "replace", stopping)
        with pytest.raises(KeyboardInterrupt):
            I.refresh_new_files(spark, root, manifest("a.csv", "b.csv"), store)
        monkeypatch.setattr(store, "replace", replace)

    stop_at(I.LOADED_FILES)  # all rows are written, but the load is not recorded
    assert I.loaded_rows(store, R.SILVER).count() == 0
    stop_at(R.GOLD_RISK)  # recorded, but gold is not built
    outcome = I.refresh_new_files(spark, root, manifest("a.csv", "b.csv"), store)
    assert (outcome.new_files, outcome.passed) == ([], True)
    assert I.loaded_rows(store, R.SILVER).count() == 5
    assert _gold(store) == [("ASIA", 45.0, 2), ("EUROPE", 40.0, 3)]


def test_refresh_by_path_alone(spark, landing, tmp_path):
    root, _, store = landing
    (tmp_path / "landing" / "bad.csv").write_text(",".join(HEADER) + "\nhalf a line\n")
    exports = str(tmp_path / "exports")
    outcome = R.refresh(spark, root, None, store, exports_dir=exports)
    assert {r.table_name: r.row_count for r in outcome.summary.collect()}[R.BRONZE] == 5
    assert store.read("rejected_lines").select("line", "status").collect() == [("half a line", "fields")]
    assert spark.read.parquet(f"{exports}/{R.RAW_ARCHIVE}").count() == 9
    assert [(r.location_region, r.total_transactions) for r in risk_by_region(store.read(R.SILVER)).collect()] == [("ASIA", 2), ("EUROPE", 3)]

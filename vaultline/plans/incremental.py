"""A refresh that reads only landing files that no earlier run has loaded.

Every run that finds new files is a load. It writes its archive, bronze and silver rows to folders of
its own, and only then adds its files to the record of loaded files, in one commit. Readers see the
loads that the record names. A run that stops before the commit leaves nothing that counts, so the next
one loads its files again, once. A run that stops after it leaves the quality gate open, and the next one
closes it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators import quality as Q
from vaultline.plans.refresh import BRONZE, RAW_ARCHIVE, SILVER, build_gold
from vaultline.plans.silver import cleanse
from vaultline.schema import BRONZE_SCHEMA, SILVER_SCHEMA, to_bronze
from vaultline.sources.landing import manifest_rows, read_landing_text
from vaultline.sources.tables import TableStore, new_version

LOADED_FILES, GATE = "loaded_files", "gate_of_loads"
_SCHEMAS = {BRONZE: BRONZE_SCHEMA, SILVER: SILVER_SCHEMA}


def _folder(store: TableStore, table: str, load: str) -> str:
    return f"{store.root}/{table}_loads/{load}"


def _loads(store: TableStore) -> list[str]:
    """The finished loads, oldest first: one for each run that found new files."""
    if not store.exists(LOADED_FILES):
        return []
    return [row["load"] for row in store.read(LOADED_FILES).select("load").distinct().orderBy("load").collect()]


def loaded_rows(store: TableStore, table: str) -> DataFrame:
    """All rows of the bronze or silver table from the files loaded so far."""
    loads = _loads(store)
    if not loads:
        return store.spark.createDataFrame([], _SCHEMAS[table])
    return store.spark.read.schema(_SCHEMAS[table]).parquet(*[_folder(store, table, load) for load in loads])


def load_new_files(spark: SparkSession, landing_root: str, manifest: DataFrame, store: TableStore) -> list[str]:
    """Load the files of ``manifest`` that the record does not name yet; returns their names."""
    known = store.read(LOADED_FILES) if store.exists(LOADED_FILES) else None
    files = manifest_rows(manifest if known is None else manifest.join(known, "file_name", "left_anti"))
    if not files:
        return []
    load = new_version()
    read_landing_text(spark, landing_root, files).write.parquet(_folder(store, RAW_ARCHIVE, load))
    to_bronze(spark.read.parquet(_folder(store, RAW_ARCHIVE, load))).write.parquet(_folder(store, BRONZE, load))
    cleanse(spark.read.parquet(_folder(store, BRONZE, load))).write.parquet(_folder(store, SILVER, load))
    names = [row["file_name"] for row in files]
    record = spark.createDataFrame([(name, load) for name in names], "file_name STRING, load STRING")
    store.replace(LOADED_FILES, record if known is None else known.unionByName(record))
    return names


@dataclass
class LoadOutcome:
    new_files: list[str]
    passed: bool
    scores: list = field(default_factory=list)


def refresh_new_files(
    spark: SparkSession, landing_root: str, manifest: DataFrame, store: TableStore, checks: list[Q.Check] | None = None
) -> LoadOutcome:
    """Load new files, judge all of silver, and rebuild both gold tables if every check passes.

    Otherwise gold stays as it was, and the next run goes on from there. Without new files nothing is read
    or written, unless an earlier run stopped before its gate was decided.
    """
    new_files = load_new_files(spark, landing_root, manifest, store)
    last = max(_loads(store), default=None)
    decided = store.read(GATE).first() if store.exists(GATE) else None
    if last is None or (decided and decided["load"] == last):
        return LoadOutcome(new_files, bool(decided and decided["passed"]))
    silver = loaded_rows(store, SILVER)
    scores = Q.score(silver, Q.default_suite() if checks is None else checks)
    passed = not Q.failures(scores)
    if passed:
        build_gold(store, silver=silver)
    store.replace(GATE, spark.createDataFrame([(last, passed)], "load STRING, passed BOOLEAN"))
    return LoadOutcome(new_files, passed, scores)

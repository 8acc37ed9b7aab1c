"""The layered refresh: landing files -> raw archive + bronze -> silver -> quality gate -> gold.

Each layer is one write of a pure DataFrame transformation, stored through a ``TableStore`` so a
failed write never damages the previous version. The gate scores the stored silver table in a
single scan; gold is rebuilt only when every check passes, and the two gold builds run side by
side as independent Spark jobs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators import quality as Q
from vaultline.plans import gold
from vaultline.plans.silver import cleanse
from vaultline.schema import to_bronze
from vaultline.sources.dropped import load_lines, read_lines
from vaultline.sources.landing import read_landing_text
from vaultline.sources.tables import TableStore, export_parquet

RAW_ARCHIVE = "raw_archive"
BRONZE = "bronze"
SILVER = "silver"
GOLD_RISK = "gold_risk_by_region"
GOLD_TOP = "gold_top_latest_sales"
TABLES = (BRONZE, RAW_ARCHIVE, SILVER, GOLD_RISK, GOLD_TOP)


def ingest(spark: SparkSession, landing_root: str, manifest, store: TableStore, archive_path: str | None = None) -> DataFrame:
    """Archive every landing line as text, then build bronze from the archive.

    The CSV text is parsed once: bronze is a projection of the stored archive. A file whose
    header lacks a contract column stops the job before anything is written. With ``archive_path``
    the archive is also exported there, in place of the previous one.

    Without a manifest (None), the files' own headers and delimiters are used. The archive then holds the
    lines as they are, and lines that do not fit go to the ``rejected_lines`` table.
    """
    if manifest is None:
        archive = spark.read.parquet(store.replace(RAW_ARCHIVE, read_lines(spark, landing_root)))
        load_lines(archive, store)
        if archive_path:
            export_parquet(archive, archive_path)
        return store.read(BRONZE)
    raw = read_landing_text(spark, landing_root, manifest)
    archive = spark.read.parquet(store.replace(RAW_ARCHIVE, raw))
    if archive_path:
        export_parquet(archive, archive_path)
    return spark.read.parquet(store.replace(BRONZE, to_bronze(archive)))


def build_silver(store: TableStore, export_path: str | None = None) -> DataFrame:
    """Cleanse the stored bronze table into silver; optionally export it to a fixed path."""
    silver = store.spark.read.parquet(store.replace(SILVER, cleanse(store.read(BRONZE))))
    if export_path:
        export_parquet(silver, export_path)
    return silver


def _publish(store: TableStore, name: str, df: DataFrame, export_path: str | None) -> None:
    path = store.replace(name, df)
    if export_path:
        export_parquet(store.spark.read.parquet(path), export_path)


def build_gold(store: TableStore, exports_dir: str | None = None, silver: DataFrame | None = None) -> None:
    """Rebuild both gold tables from silver (by default the stored table), as two concurrent Spark jobs."""
    silver = store.read(SILVER) if silver is None else silver
    builds = {GOLD_RISK: gold.risk_by_region(silver), GOLD_TOP: gold.top_latest_sales(silver)}
    with ThreadPoolExecutor(max_workers=len(builds)) as pool:
        futures = [
            pool.submit(_publish, store, name, df, f"{exports_dir}/{name}" if exports_dir else None)
            for name, df in builds.items()
        ]
        for f in futures:
            f.result()


@dataclass
class RefreshOutcome:
    summary: DataFrame
    scores: list = field(default_factory=list)
    passed: bool = True


class RefreshBlocked(Q.QualityGateError):
    """The gate failed: bronze, archive and silver were refreshed; gold kept its old contents."""

    def __init__(self, failures, outcome: RefreshOutcome):
        super().__init__(failures)
        self.outcome = outcome


def _summary(spark: SparkSession, store: TableStore, refreshed: set[str]) -> DataFrame:
    # Tables this run wrote are counted at the versions it committed; the others (gold behind a
    # failed gate) at their current committed version.
    rows = []
    for name in TABLES:
        path = store.written_path(name) if name in refreshed else store.current_path(name)
        count = 0 if path is None else spark.read.parquet(path).count()
        rows.append((name, count, name in refreshed))
    return spark.createDataFrame(rows, "table_name STRING, row_count BIGINT, refreshed BOOLEAN")


def refresh(
    spark: SparkSession,
    landing_root: str,
    manifest,
    store: TableStore,
    exports_dir: str | None = None,
    checks: list[Q.Check] | None = None,
) -> RefreshOutcome:
    """Rebuild every layer; gold only when the quality gate passes. ``manifest`` may be None, as in ``ingest``.

    Returns the per-table summary ``(table_name, row_count, refreshed)``. When the gate fails,
    raises ``RefreshBlocked`` listing every failed check; its ``outcome`` carries the summary.
    A rerun on the same input gives the same tables.
    """
    ingest(spark, landing_root, manifest, store, f"{exports_dir}/{RAW_ARCHIVE}" if exports_dir else None)
    silver = build_silver(store, f"{exports_dir}/{SILVER}" if exports_dir else None)
    scores = Q.score(silver, Q.default_suite() if checks is None else checks)
    failed = Q.failures(scores)
    if failed:
        outcome = RefreshOutcome(_summary(spark, store, {RAW_ARCHIVE, BRONZE, SILVER}), scores, False)
        raise RefreshBlocked([f"check {s.position} {s.status}: {s.message}" for s in failed], outcome)
    build_gold(store, exports_dir)
    return RefreshOutcome(_summary(spark, store, set(TABLES)), scores, True)

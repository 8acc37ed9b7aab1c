"""Quarantine: the cleansed rows that break row-level checks, so that the others can go on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.operators.quality import Check
from vaultline.sources.tables import TableStore

QUARANTINE, CLEAN = "silver_quarantine", "silver_clean"
_FAILED = "failed_checks"


def with_failed_checks(df: DataFrame, checks: Sequence[tuple[int, Check]]) -> DataFrame:
    """``df`` with ``failed_checks``: the numbers of the row-level checks that each row breaks, ascending.

    Checks of other kinds are left out, and so are checks that cannot be applied to ``df``.
    """
    flags = []
    for number, check in sorted(checks, key=lambda pair: pair[0]):
        if check.breaks is None:
            continue
        try:
            flag = F.when(check.breaks(df), F.lit(number).cast("bigint"))
            df.select(flag).schema  # resolves the columns; runs no job
        except Exception:
            continue
        flags.append(flag)
    return df.withColumn(_FAILED, F.array_compact(F.array(*flags)) if flags else F.array().cast("array<bigint>"))


def failed_rows(df: DataFrame, checks: Sequence[tuple[int, Check]]) -> DataFrame:
    """The rows that break at least one check, with the checks they break. One narrow pass."""
    return with_failed_checks(df, checks).where(F.size(_FAILED) > 0)


def split_quarantine(store: TableStore, df: DataFrame, checks: Sequence[tuple[int, Check]]) -> None:
    """Replace the quarantine table and the clean table; every row of ``df`` goes to exactly one."""
    judged = with_failed_checks(df, checks)
    store.replace(QUARANTINE, judged.where(F.size(_FAILED) > 0))
    store.replace(CLEAN, judged.where(F.size(_FAILED) == 0).drop(_FAILED))

"""Cutting a plan at a written copy, so that every later branch reads the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialised(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the session's checkpoint folder (``spark.checkpoint.dir``).

    The folder must be shared by all executors; a lost executor then costs no rows. Raises if the
    session has none, because a plan that is computed twice may deal its rows out differently.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share (or call setCheckpointDir)")
    return df.checkpoint(eager=True)

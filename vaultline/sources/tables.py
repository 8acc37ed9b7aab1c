"""Named Parquet tables that are replaced atomically.

Each ``replace`` writes a new version folder and only then records it in the table's commit log
(one small Parquet folder per commit, so concurrent commits never share a write). Each table
keeps its own log folder, so finding a table's current version lists only that table's commits.
Readers take the newest committed version, so a failed or interrupted write leaves the previous
version readable and a rerun never appends rows. Old versions stay in place; ``superseded`` names
them for whoever deletes old data.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "_commits"
_LOG_SCHEMA = "table_name STRING, version STRING, path STRING"


def new_version() -> str:
    """A unique version id that sorts by creation time."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned Parquet tables under one root folder (a shared, durable location on a cluster)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, str] = {}

    def written_path(self, name: str) -> str | None:
        """The version of ``name`` that this store object last committed, if any."""
        return self._written.get(name)

    def _log(self, name: str) -> DataFrame | None:
        try:
            reader = self.spark.read.schema(_LOG_SCHEMA).option("recursiveFileLookup", "true")
            return reader.parquet(f"{self.root}/{_LOG}/{name}")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def current_path(self, name: str) -> str | None:
        log = self._log(name)
        if log is None:
            return None
        row = log.agg(F.max_by("path", "version").alias("p")).collect()[0]
        return row["p"]

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise LookupError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(path)

    def row_count(self, name: str) -> int:
        path = self.current_path(name)
        return 0 if path is None else self.spark.read.parquet(path).count()

    def superseded(self, name: str) -> list[str]:
        """Folders of the committed versions of ``name`` that a later one has replaced, oldest first."""
        log = self._log(name)
        return [] if log is None else [row["path"] for row in log.orderBy("version").select("path").collect()[:-1]]

    def replace(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as the new version of ``name`` and commit it; returns the version path."""
        version = new_version()
        path = f"{self.root}/{name}/version={version}"
        df.write.mode("errorifexists").parquet(path)
        commit = self.spark.createDataFrame([(name, version, path)], _LOG_SCHEMA)
        commit.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/{_LOG}/{name}/{version}")
        self._written[name] = path
        return path


def export_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at a fixed path, in place of what was there.

    The new files are complete before the path changes hands, so a failed write leaves the previous
    export readable. That export stays beside the new one, as ``<path>.replaced-<version>``.
    """
    version = new_version()
    staged = f"{path.rstrip('/')}.staged-{version}"
    df.write.mode("errorifexists").parquet(staged)
    jvm = df.sparkSession.sparkContext._jvm
    source, target, previous = (
        jvm.org.apache.hadoop.fs.Path(p) for p in (staged, path, f"{path.rstrip('/')}.replaced-{version}")
    )
    files = target.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target) and not files.rename(target, previous):
        raise OSError(f"cannot move the previous export at {path}; the new one is at {staged}")
    if not files.rename(source, target):
        if files.exists(previous):
            files.rename(previous, target)
        raise OSError(f"cannot move the new export to {path}; it is at {staged}")

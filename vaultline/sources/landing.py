"""Landing CSV files: each file has its own delimiter and header order, listed in a manifest.

The manifest (``file_name``, ``delimiter``, ``header``) holds one row per delivered file, so it
is read to the driver to plan the scan; the lines themselves are only ever read by executors.
Files that share a delimiter and a number of columns are read together in one parallel scan, by
position. Each line then finds its file's header order in a small table, so the number of scans grows
neither with the files nor with the orders of their columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.schema import CONTRACT_COLUMNS, require_columns
from vaultline.sources.dropped import layouts, read_lines

SOURCE_FILE = "src_file"

# Reader options for RFC 4180 style files: a doubled quote escapes a quote inside a quoted field.
# Values keep their edge spaces, and empty ones are read as null, quoted or not; a malformed line fails
# the read instead of being dropped.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def file_path(landing_root: str, file_name: str) -> str:
    """Where a landing file lives: directly under the landing root, as a file or a folder of parts."""
    return f"{landing_root.rstrip('/')}/{file_name}"


def _shapes(manifest: Iterable) -> dict[tuple[str, int], list]:
    """The manifest's rows by delimiter and number of columns."""
    groups: dict[tuple[str, int], list] = {}
    for row in manifest:
        groups.setdefault((row["delimiter"], len(row["header"])), []).append(row)
    return groups


def manifest_rows(manifest: DataFrame | Sequence) -> list:
    if isinstance(manifest, DataFrame):
        return manifest.select("file_name", "delimiter", "header").orderBy("file_name").collect()
    return list(manifest)


def validate_headers(manifest: Sequence, required: Sequence[str] = CONTRACT_COLUMNS) -> None:
    """Fail before any read or write when a file's header lacks a required column."""
    for row in manifest:
        require_columns(row["header"], required, where=f"landing file {row['file_name']}")


def source_file(landing_root: str, path: str = "_metadata.file_path") -> F.Column:
    """The landing file of a line: the first path element below the landing root in the column ``path``."""
    root = landing_root.rstrip("/")
    if "://" in root:
        root = "/" + root.split("://", 1)[1].split("/", 1)[-1]
    elif root.startswith("file:"):
        root = root[len("file:") :]
    pattern = r"\Q" + root + r"/\E([^/]+)"
    # The path is percent-encoded, except that a plus sign stands for itself.
    return F.url_decode(F.replace(F.regexp_extract(F.col(path), pattern, 1), F.lit("+"), F.lit("%2B")))


def _checked_parts(spark: SparkSession, landing_root: str, delimiter: str, rows: Sequence, columns: Sequence[str]) -> DataFrame:
    """Per part of a landing file, its path, its landing file and the place of each of ``columns`` in its lines (-1: not there).

    Reading fails when the first line of a part is not the header that the manifest gives.
    """
    places = [(r["file_name"], list(r["header"]), [r["header"].index(c) if c in r["header"] else -1 for c in columns]) for r in rows]
    listed = spark.createDataFrame(places, f"{SOURCE_FILE} STRING, header ARRAY<STRING>, places ARRAY<INT>")
    paths = [file_path(landing_root, r["file_name"]) for r in rows]
    # the landing file is worked out once per part, not for each line; without its content, no file is opened for this
    parts = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths).select(F.col("_metadata.file_path").alias("part"))
    parts = parts.withColumn(SOURCE_FILE, source_file(landing_root, "part")).join(F.broadcast(listed), SOURCE_FILE)

    names = [f"_{i}" for i in range(len(rows[0]["header"]))]
    split = F.from_csv("value", ", ".join(f"{n} STRING" for n in names), {"sep": delimiter, "quote": '"', "escape": '"'})

    def bare(text):
        return F.lower(F.replace(text, F.lit('"'), F.lit("")))

    header = F.array_join("header", delimiter)
    expected = parts.select("part", F.lower(header).alias("header"), bare(header).alias("bare"))
    # only lines that begin like the header, and equal it but for quotes, are split
    alike = F.startswith("bare", bare(F.left("value", F.lit(8)))) & (bare(F.col("value")) == F.col("bare"))
    same = F.when(alike, F.lower(F.array_join(F.array(*[split[n] for n in names]), delimiter)) == F.col("header"))
    lines = spark.read.text(paths, recursiveFileLookup=True).where("_metadata.file_block_start = 0 and trim(value) != ''")
    lines = lines.select("value", F.col("_metadata.file_path").alias("part"), F.monotonically_increasing_id().alias("id"))
    # the smallest number is that of the first line, and it is odd if that line is not the header
    number = F.col("id") * 2 + F.when(same, 0).otherwise(1)
    first = lines.join(F.broadcast(expected), "part").groupBy("part").agg(F.min(number).alias("first"))
    message = F.concat(F.lit("the first line is not the listed header in landing file "), SOURCE_FILE)
    checked = F.when(F.col("first") % 2 == 1, F.raise_error(message)).otherwise(F.col("places"))
    return parts.join(first, "part", "left").select("part", SOURCE_FILE, checked.alias("places"))


def _read_shape(spark: SparkSession, landing_root: str, delimiter: str, rows: Sequence, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the listed files, which share a delimiter and a number of columns."""
    names = [f"_{i}" for i in range(len(rows[0]["header"]))]
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    reader = spark.read.options(**CSV_OPTIONS).option("sep", delimiter).schema(schema)
    lines = reader.csv([file_path(landing_root, r["file_name"]) for r in rows]).select(F.array(*names).alias("cells"), F.col("_metadata.file_path").alias("part"))
    placed = lines.join(F.broadcast(_checked_parts(spark, landing_root, delimiter, rows, columns)), "part")
    return placed.select(*[F.get("cells", F.get("places", F.lit(i))).alias(c) for i, c in enumerate(columns)], SOURCE_FILE)


def archive_columns(manifest: Sequence) -> list[str]:
    """All landing columns: the contract columns first, then extras in first-seen order."""
    extras: list[str] = []
    for row in manifest:
        for c in row["header"]:
            if c not in CONTRACT_COLUMNS and c not in extras and c != SOURCE_FILE:
                extras.append(c)
    return [*CONTRACT_COLUMNS, *extras]


def read_landing_text(
    spark: SparkSession, landing_root: str, manifest: DataFrame | Sequence, required: Sequence[str] = CONTRACT_COLUMNS
) -> DataFrame:
    """Every line of every listed file, every column as text, plus ``src_file``.

    Columns are bound by each file's own header names, never by position. Empty fields are
    null. Nothing is trimmed, typed or cleaned.
    """
    rows = manifest_rows(manifest)
    validate_headers(rows, required)
    return _read_files(spark, landing_root, rows, archive_columns(rows))


def _read_files(spark: SparkSession, landing_root: str, rows: Sequence, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the files of the manifest rows, as text, plus ``src_file``."""
    out = None
    for (delimiter, _), files in _shapes(rows).items():
        part = _read_shape(spark, landing_root, delimiter, files, columns)
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType(), True) for c in [*columns, SOURCE_FILE]]))
    return out


def read_landing_inferred(spark: SparkSession, landing_root: str, manifest: DataFrame | Sequence | None = None) -> DataFrame:
    """The landing files with header and inferred column types, as one raw table plus ``src_file``.

    Without a manifest, each file's delimiter and header come from its first line.

    Inference costs an extra pass over the files and can read text such as ``172.160`` as a
    number; the bronze ingestion therefore reads text and types columns by name instead. A column that is
    a number in one file and text in another is text.
    """
    rows = manifest_rows(layouts(read_lines(spark, landing_root)) if manifest is None else manifest)
    if not rows:
        raise ValueError("the manifest lists no landing files")
    columns = list(dict.fromkeys(c for r in rows for c in r["header"] if c != SOURCE_FILE))
    raw = _read_files(spark, landing_root, rows, columns)
    # all files in one layout, so that one pass judges every column over all of them
    text = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "quote": '"', "escape": '"'}
    lines = raw.select(F.to_csv(F.struct(*[F.col(f"`{c}`") for c in columns]), text).alias("line"))
    inferred = spark.read.options(**text, inferSchema="true").csv(lines.rdd.map(lambda row: row[0])).schema
    kinds = dict(zip(columns, inferred, strict=True)) if len(inferred) else {}
    return raw.select(*[F.col(f"`{c}`").cast(kinds[c].dataType if c in kinds else "string").alias(c) for c in columns], SOURCE_FILE)

"""CSV files that come without a manifest: their layout is read from the files themselves.

A file's first line is its header, and its delimiter is the one that occurs most often there. Lines
are split by a pattern inside Spark's own string functions, so quoted fields need no parser and every
line gets a verdict: it is loaded, or it is set aside with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.schema import CONTRACT_COLUMNS, INTEGER_COLUMNS, empty_as_null
from vaultline.sources.checkpoints import materialised
from vaultline.sources.tables import TableStore

DELIMITERS = (",", ";", "|")
#: What can keep a line out of the bronze table, in the order in which it is looked for.
NO_COLUMNS, BLANK, HEADER, FIELDS, NUMBER, LOADED = "columns", "blank", "header", "fields", "number", "loaded"
BRONZE, REJECTED_LINES = "bronze", "rejected_lines"
#: Up to this many files, their layouts (under a kilobyte each) are broadcast; more are joined by a shuffle.
BROADCAST_FILES = 100_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name``, ``line_no`` (from 1) and ``line`` of every line of the file or folder at ``path``.

    Large files are read in pieces side by side. Lines are counted per piece, and each piece then adds the
    lines of the pieces before it.
    """
    spot = ["file_name", "file_block_start"]
    lines = spark.read.text(path).select(F.col("value").alias("line"), *[f"_metadata.{c}" for c in spot], F.monotonically_increasing_id().alias("id"))
    pieces = lines.groupBy(*spot).agg(F.min("id").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("file_name").orderBy("file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(*spot, "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    # one row per piece, which is some 128 MB of text
    numbered = lines.join(F.broadcast(pieces), spot)
    # names are percent-encoded, except that a plus sign stands for itself
    name = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B"))).alias("file_name")
    return numbered.select(name, F.expr("id - first + earlier + 1").alias("line_no"), "line")


def fields(line: Column, delimiter: Column) -> Column:
    """The fields of a line, or null when a quote stays open or text follows a closed one."""
    split = plain = F.lit(None).cast("array<string>")
    for d in DELIMITERS:
        plain = F.when(delimiter == d, F.split(line, rf"\{d}")).otherwise(plain)
        # a field in quotes, in which a doubled quote stands for one, or a field that begins without one
        pattern = rf'(?s)("[^"]*+(?:""[^"]*+)*+"|(?!")[^{d}]*+)[{d}]'
        split = F.when(delimiter == d, F.regexp_extract_all(F.concat(line, F.lit(d)), F.lit(pattern), F.lit(0))).otherwise(split)
    whole = F.array_join(split, "") == F.concat(line, delimiter)

    def value(field: Column) -> Column:
        inside = F.replace(F.substring(field, F.lit(2), F.length(field) - 3), F.lit('""'), F.lit('"'))
        return F.when(F.startswith(field, F.lit('"')), inside).otherwise(F.left(field, F.length(field) - 1))

    # most lines have no quotes, and these need no pattern
    return F.when(~F.contains(line, F.lit('"')), plain).when(whole, F.transform(split, value))


def layouts(lines: DataFrame) -> DataFrame:
    """``file_name``, ``delimiter`` and ``header`` (column names in file order) of each file, and its ``header_no``."""
    first = lines.groupBy("file_name").agg(F.min(F.struct("line_no", "line")).alias("first")).select("file_name", "first.*")
    # most frequent first; of equally frequent ones the first in the list
    counted = [F.struct((F.length(F.replace("line", F.lit(d), F.lit(""))) - F.length("line")).alias("less"), F.lit(i), F.lit(d).alias("d")) for i, d in enumerate(DELIMITERS)]
    first = first.withColumn("delimiter", F.least(*counted)["d"])
    header = F.coalesce(fields(F.col("line"), F.col("delimiter")), F.array())
    return first.select("file_name", "delimiter", header.alias("header"), F.col("line_no").alias("header_no"), F.col("line").alias("header_line"))


def judge_lines(lines: DataFrame) -> DataFrame:
    """``lines`` (``file_name``, ``line_no``, ``line`` and any others) without headers, with ``status`` and the bronze columns.

    ``status`` is the first that applies: ``columns``, the file's header lacks a bronze column; ``blank``;
    ``header``, the line repeats the header; ``fields``, a quote stays open or the number of fields is not the
    header's; ``number``, an integer column holds something else; else ``loaded``. Only loaded lines carry values:
    text as it is, empty fields null. Lines are never merged or dropped.
    """
    # where each bronze column stands is looked up once per file
    places = F.array(*[F.array_position("header", F.lit(c)).cast("int") for c in CONTRACT_COLUMNS])
    files = layouts(lines).withColumn("places", places).withColumn("lacking", F.array_contains("places", 0))
    files = F.broadcast(files) if files.count() <= BROADCAST_FILES else files
    split = lines.join(files, "file_name").where("line_no != header_no").withColumn("fields", fields(F.col("line"), F.col("delimiter")))
    fits = F.coalesce(F.size("fields") == F.size("header"), F.lit(False))
    cells = F.when(~F.col("lacking") & fits, F.transform("places", lambda p: empty_as_null(F.get("fields", p - 1))))
    split = split.withColumns({"fits": fits, "cells": cells})
    cell = {c: F.col("cells")[i] for i, c in enumerate(CONTRACT_COLUMNS)}
    any_wrong = F.lit(False)
    for number in (cell[c] for c in CONTRACT_COLUMNS if c in INTEGER_COLUMNS):
        whole = number.rlike("^[+-]?[0-9]+$") & number.try_cast("bigint").isNotNull()
        any_wrong = any_wrong | (number.isNotNull() & ~whole)
    status = F.when(F.col("lacking"), NO_COLUMNS).when(F.col("line") == "", BLANK).when(F.col("line") == F.col("header_line"), HEADER)
    split = split.withColumn("status", status.when(~F.col("fits"), FIELDS).when(any_wrong, NUMBER).otherwise(LOADED))
    typed = [F.when(F.col("status") == LOADED, v.try_cast("bigint" if c in INTEGER_COLUMNS else "string")).alias(c) for c, v in cell.items()]
    return split.select(*[F.col(f"`{c}`") for c in lines.columns], "status", *typed)


def load_lines(lines: DataFrame, store: TableStore) -> DataFrame:
    """Replace the bronze table with the lines that fit and ``rejected_lines`` with all others; returns the judged lines.

    Rejected lines keep their file, number and text beside their status. A rerun adds no rows.
    """
    # written once: a filter on the status would otherwise split every line again for each part of it
    judged = materialised(judge_lines(lines))
    store.replace(BRONZE, judged.where(F.col("status") == LOADED).select(*CONTRACT_COLUMNS))
    store.replace(REJECTED_LINES, judged.where(F.col("status") != LOADED).select("file_name", "line_no", "line", "status"))
    return judged


def ingest_files(spark: SparkSession, path: str, store: TableStore) -> DataFrame:
    """``load_lines`` for the CSV files at ``path``, which is one file or a folder."""
    return load_lines(read_lines(spark, path), store)

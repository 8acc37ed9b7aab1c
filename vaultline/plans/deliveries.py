"""What landing files delivered more than once or late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.operators.ranking import rank_within_key
from vaultline.plans.silver import cleanse
from vaultline.schema import empty_as_null, to_bronze
from vaultline.sources.landing import SOURCE_FILE

RESENT = "_resend.csv"


def _without_empty_texts(landing: DataFrame) -> DataFrame:
    texts = [name for name, kind in landing.dtypes if kind == "string" and name != SOURCE_FILE]
    return landing.withColumns({c: empty_as_null(F.col(f"`{c}`")) for c in texts})


def _copies_together(lines: DataFrame, columns: list[str]) -> DataFrame:
    """``lines`` with those that agree in ``columns`` in one partition.

    Few lines have copies, so grouping them before they are sent out would sort all lines to save next to nothing.
    """
    return lines.repartition(*[F.col(f"`{c}`") for c in columns])


def transactions_once(landing: DataFrame) -> DataFrame:
    """Silver rows with each transaction once: lines that agree in all columns but the source file are one."""
    lines = _without_empty_texts(landing).drop(SOURCE_FILE)
    return cleanse(to_bronze(_copies_together(lines, lines.columns).distinct()))


def deduplicated(landing: DataFrame, files: DataFrame) -> DataFrame:
    """Silver rows with each transaction once, plus ``deliveries`` and ``first_file``.

    Landing lines that agree in every column but the source file, as delivered, are deliveries of one
    transaction. ``first_file`` is the one among their files that arrived first; unlisted files come last.
    """
    columns = [c for c in landing.columns if c != SOURCE_FILE]
    lines = _without_empty_texts(landing)
    arrivals = files.groupBy(F.col("file_name").alias(SOURCE_FILE)).agg(F.min("arrived_at").alias("_arrived"))
    arrival = F.struct(F.col("_arrived").isNull().alias("unlisted"), "_arrived", SOURCE_FILE)
    once = (
        _copies_together(lines.join(arrivals, SOURCE_FILE, "left"), columns)
        .groupBy(*[F.col(f"`{c}`") for c in columns])
        .agg(F.count("*").alias("deliveries"), F.min(arrival)[SOURCE_FILE].alias("first_file"))
    )
    added = ["deliveries", "first_file"]
    return cleanse(to_bronze(once, keep=added), keep=added)


def late_rows(landing: DataFrame, files: DataFrame) -> DataFrame:
    """Per landing file: ``arrival_day``, ``row_count`` and ``late_rows``.

    A row is late when its event time lies before the day in the file's name (``tx_YYYYMMDD_``), the
    first that the file covers. Without such a day ``late_rows`` is null.
    """
    digits = F.regexp_extract(SOURCE_FILE, r"^tx_(\d{8})_", 1)
    day = F.unix_date(F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date"))
    late = F.count_if(F.col("timestamp") < F.col("_day").cast("bigint") * 86400)
    per_file = (
        landing.select(SOURCE_FILE, "timestamp", day.alias("_day"))
        .groupBy(SOURCE_FILE, "_day")
        .agg(F.count("*").alias("row_count"), F.when(F.col("_day").isNotNull(), late).alias("late_rows"))
    )
    arrived = F.min("arrived_at").cast("date").alias("arrival_day")
    arrivals = files.groupBy(F.col("file_name").alias(SOURCE_FILE)).agg(arrived)
    return per_file.join(arrivals, SOURCE_FILE, "left").select(SOURCE_FILE, "arrival_day", "row_count", "late_rows")


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Per file: ``line_count``, ``repeated_lines`` and ``resent_lines``, all without the header.

    ``repeated_lines`` equal the line before them. ``resent_lines`` of a file ``X_resend.csv`` equal
    any line of ``X.csv``. Lines are numbered by a range sort, so a very long file is spread out, and
    each then meets the one before it by file and number.
    """
    placed = rank_within_key(lines.select("file_name", "line_no", "line"), "file_name", [F.col("line_no"), F.col("line")], name="place")
    body = placed.where("place > 1")
    before = body.select("file_name", (F.col("place") + 1).alias("place"), F.col("line").alias("previous"))
    repeats = body.join(before, ["file_name", "place"]).where("line = previous").groupBy("file_name").agg(F.count("*").alias("repeated_lines"))

    again = body.where(F.endswith("file_name", F.lit(RESENT))).groupBy("file_name", "line").count()
    again = again.withColumn("first", F.concat(F.expr(f"left(file_name, length(file_name) - {len(RESENT)})"), F.lit(".csv")))
    resent_files = again.select(F.col("first").alias("file_name")).distinct()
    firsts = body.join(resent_files, "file_name", "left_semi").select(F.col("file_name").alias("first"), "line").distinct()
    resent = again.join(firsts, ["first", "line"]).groupBy("file_name").agg(F.sum("count").alias("resent_lines"))

    counts = placed.groupBy("file_name").agg((F.count("*") - 1).alias("line_count"))
    found = counts.join(repeats, "file_name", "left").join(resent, "file_name", "left")
    return found.na.fill(0, ["repeated_lines", "resent_lines"]).select("file_name", "line_count", "repeated_lines", "resent_lines")

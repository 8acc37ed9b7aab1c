"""Removal of boilerplate lines: lines that many distinct sites carry.

A HyperLogLog sketch of the sites of each line is merged by aggregation, so a line that a third of
all documents carry costs one small sketch per task. Lines whose estimate lies near the threshold
get an exact distinct count. The few lines that remain are then looked up where the documents lie.
Only Spark's own functions run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.operators.crowded import dealt_out, repeated
from vaultline.sources.checkpoints import materialised

#: Up to this many shared lines (under 50 MB) are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 500_000
#: Lines with at most this many copies are never dealt out.
CROWDED_COPIES = 10_000


def _lines(docs: DataFrame, text: str, site: str, key: str) -> DataFrame:
    """One row per non-blank line: the text's keys, its site, the line's number (from 0) and hash."""
    lines = docs.select(
        F.col(key).alias("doc"),
        F.xxhash64(text).alias("body"),
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        F.posexplode(F.split(text, "\n")).alias("line_no", "line"),
    ).where("trim(line) != ''")
    return lines.select("doc", "body", "site", "line_no", F.xxhash64(F.trim("line")).alias("line_hash"))


def _spread(lines: DataFrame, min_sites: float, precision: int) -> DataFrame:
    """Estimated ``sites`` of each line, its ``home`` and its number of ``copies``, for lines on at least ``min_sites``."""
    return (
        lines.groupBy("line_hash")
        .agg(F.hll_sketch_agg("site", precision).alias("sketch"), F.min("doc").alias("home"), F.count("*").alias("copies"))
        .select("line_hash", "home", "copies", F.hll_sketch_estimate("sketch").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )


def _beside(lines: DataFrame, spread: DataFrame, few: bool, crowded: DataFrame) -> DataFrame:
    """``lines`` joined with their rows of ``spread``: where they lie, or with crowded lines dealt out over several tasks."""
    if few:
        return lines.join(F.broadcast(spread), "line_hash")
    return dealt_out(lines, crowded).join(repeated(spread, crowded), ["line_hash", "part"]).drop("part")


def shared_places(lines: DataFrame, min_sites: int, precision: int = 10) -> DataFrame:
    """The ``lines`` found on at least ``min_sites`` distinct sites, but for those of the ``home`` text.

    The home of a line is the smallest key of a text that has it. Estimates have a relative error of
    about ``1.04 / 2 ** (precision / 2)``. Within four such errors of the threshold the sites are
    counted exactly.
    """
    margin = 4 * 1.04 / 2 ** (precision / 2)
    spread = materialised(_spread(lines, min_sites * (1 - margin), precision))
    size = spread.agg(F.count("*").alias("rows"), F.coalesce(F.sum("copies"), F.lit(0)).alias("copies")).first()
    few = size["rows"] <= BROADCAST_ROWS
    # fewer than a thousand lines can hold so large a share of the copies
    limit = max(size["copies"] // 1000, CROWDED_COPIES)
    crowded = spread.where(F.col("copies") > limit).select("line_hash", F.ceil(F.col("copies") / limit).cast("int").alias("parts"))

    clear = F.col("sites") > min_sites * (1 + margin)
    counted = (
        _beside(lines, spread.where(~clear).select("line_hash", "home"), few, crowded)
        .groupBy("line_hash", "home", "site")
        .count()
        .groupBy("line_hash", "home")
        .agg(F.count("site").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    shared = spread.where(clear).select("line_hash", "home").unionByName(counted.select("line_hash", "home"))
    return _beside(lines, shared, few, crowded).where("doc != home")


def drop_shared_lines(
    docs: DataFrame, text: str = "text", site: str = "source", key: str = "doc_id", min_sites: int = 8
) -> DataFrame:
    """``docs`` without the lines that at least ``min_sites`` sites share, plus ``n_lines`` and ``n_removed``.

    Lines are compared without edge spaces. The text with the smallest key keeps its copy, so no
    line vanishes from the corpus. Blank lines stay. A null text stays null with 0 lines, an empty
    one has 1 line. Rows without a site count as one site. Columns named ``n_lines`` or
    ``n_removed`` are replaced; all other columns and all rows stay as they are.
    """
    places = shared_places(_lines(docs, text, site, key), min_sites)
    removed = places.groupBy("doc", "body").agg(F.collect_set("line_no").alias("removed"))
    kept = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    # the document travels as one column, so that its column names cannot clash with the added ones
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))
    own = F.col("row").getField
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("removed"))
    cleaned = F.when(F.col("removed").isNull(), own(text)).otherwise(
        F.array_join(F.transform(left, lambda i: F.get(F.col("lines"), i)), "\n")
    )
    joined = whole.join(removed, (own(key) == F.col("doc")) & (F.xxhash64(own(text)) == F.col("body")), "left")
    return joined.withColumn("lines", F.split(own(text), "\n")).select(
        *[(cleaned if c == text else own(c)).alias(c) for c in kept],
        F.greatest(F.size("lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
    )

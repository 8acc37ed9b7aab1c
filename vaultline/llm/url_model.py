"""URL filter: explicit host and path rules, and a character language model for all other URLs.

Two smoothed variable-order Markov models, one of accepted and one of rejected URLs, are counted
from the URLs that the rules decide. Another URL is judged by the difference of its two
log-likelihoods per character. Context counts are kept in a fixed number of hash buckets, so the
model has the same size at any scale and is a constant of the scoring expression. Only Spark's own
functions run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UrlRule:
    """``target`` is a host and the start of a path, such as ``example.org/es/``."""

    verdict: str
    target: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule whose host is the URL's or a parent domain of it and whose path starts the URL's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.target)):
        domain, slash, rest = rule.target.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule.target)).otherwise(found)
    return found


def _counts(urls: DataFrame, text: Column, order: int, buckets: int) -> DataFrame:
    """Counts of each hashed run of up to ``order + 1`` characters, per class (``accepted``)."""
    runs = urls.select("accepted", text.alias("s")).select(
        "accepted", "s", F.explode(F.sequence(F.lit(order + 1), F.length("s"))).alias("end")
    )
    sizes = runs.select("accepted", "s", "end", F.explode(F.sequence(F.lit(0), F.lit(order + 1))).alias("size"))
    bucket = _bucket(F.expr("substring(s, end - size + 1, size)"), F.col("size"), buckets)
    return sizes.groupBy("size", "accepted", bucket.alias("bucket")).count()


def _bucket(run: Column, size: Column, buckets: int) -> Column:
    return F.when(size == 0, F.lit(0)).otherwise(F.pmod(F.xxhash64(run), F.lit(buckets))).cast("int")


def _constant(values: list[float]) -> Column:
    """An array that Spark folds to one constant."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<double>")


def log_ratio(text: Column, counts: DataFrame, order: int, buckets: int, prior: float = 2.0) -> Column:
    """Log-likelihood under the accepted model less that under the rejected one, per character.

    The probability of a character after ``k`` others backs off to that after ``k - 1`` others with
    the weight of ``prior`` observations, down to an even chance among 64 characters.
    """
    table = {(size, accepted): [0] * buckets for size in range(order + 2) for accepted in (True, False)}
    for row in counts.collect():  # at most 2 * (order + 2) * buckets rows
        table[row["size"], row["accepted"]][row["bucket"]] = row["count"]

    def chance(s: Column, end: Column, accepted: bool) -> Column:
        p = F.lit(1 / 64)
        for k in range(order + 1):
            run = _bucket(F.substring(s, end - k, F.lit(k + 1)), F.lit(k + 1), buckets)
            context = _bucket(F.substring(s, end - k, F.lit(k)), F.lit(k), buckets)
            seen, times = _constant(table[k + 1, accepted]), _constant(table[k, accepted])
            p = (F.get(seen, run) + prior * p) / (F.greatest(F.get(times, context), F.get(seen, run)) + prior)
        return p

    ends = F.sequence(F.lit(order + 1), F.length(text))
    terms = F.transform(ends, lambda end: F.log(chance(text, end, True) / chance(text, end, False)))
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term) / F.size(ends)


def judge_urls(pages: DataFrame, rules: list[UrlRule], url: str = "url", order: int = 3, buckets: int = 1 << 13) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null if none fits), ``log_ratio`` and ``verdict`` to every row.

    The model learns from all URLs that a rule decides. Its threshold lies between the mean scores of
    the two classes, nearer to the class whose scores vary less. If the rules decide no URL of one
    class, there is nothing to compare and all other URLs are allowed. A null URL has empty host and
    path. Columns of ``pages`` with the added names are replaced.
    """
    added = ("host", "path", "rule", "log_ratio", "verdict")
    kept = [c for c in pages.columns if c not in added or c == url]
    verdicts = {rule.target: rule.verdict for rule in rules}
    host, path = host_of(F.col(url)), path_of(F.col(url))
    split = pages.select(*kept, host.alias("_host"), path.alias("_path"))
    split = split.withColumn("_rule", matching_rule(F.col("_host"), F.col("_path"), rules))
    accepted = F.col("_rule").isin([t for t, v in verdicts.items() if v == "allow"])
    # the model reads the host and the path between marks that stand for the missing characters before them
    text = F.concat(F.lit("^" * order), F.col("_host"), F.col("_path"), F.lit("$"))
    decided = split.where("_rule is not null").withColumn("accepted", accepted)
    score = log_ratio(text, _counts(decided, text, order, buckets), order, buckets)
    spread = {
        row["accepted"]: row
        for row in decided.select("accepted", score.alias("score"))
        .groupBy("accepted")
        .agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("deviation"))
        .collect()
    }
    if len(spread) == 2:
        high, low = spread[True], spread[False]
        width = high["deviation"] + low["deviation"] + 1e-9
        threshold = (high["mean"] * (low["deviation"] + 5e-10) + low["mean"] * (high["deviation"] + 5e-10)) / width
    else:
        threshold = float("-inf")
    by_rule = F.when(accepted, F.lit("allow")).otherwise(F.lit("block"))
    by_model = F.when(F.col("_score") >= threshold, F.lit("allow")).otherwise(F.lit("block"))
    return split.withColumn("_score", score).select(
        *kept,
        *[F.col(f"_{c}").alias(c) for c in ("host", "path", "rule") if c != url],
        F.col("_score").alias("log_ratio"),
        F.when(F.col("_rule").isNotNull(), by_rule).otherwise(by_model).alias("verdict"),
    )

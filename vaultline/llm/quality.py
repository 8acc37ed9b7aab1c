"""Quality classifier without hand-made labels.

Overlapping heuristic labellers vote on every document (good, bad or no vote). An
expectation-maximisation over the counts of all vote patterns estimates how accurate each labeller
is and how likely each pattern comes from a good document. These posterior labels of a bounded
sample train a linear scorer over hashed n-grams of character classes and the share of repeated
words, which then scores every whole text. Character classes keep the model independent of language and vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.text_arrays import MULTIPLIERS, span_hashes, sums_per_text, text_blocks, token_spans

BAD, GOOD, NO_VOTE = 0, 1, 2

_bytes = np.arange(256)
_upper = (_bytes >= 65) & (_bytes <= 90)
_letter = _upper | ((_bytes >= 97) & (_bytes <= 122)) | (_bytes >= 128)
_space = (_bytes == 32) | ((_bytes >= 9) & (_bytes <= 13))
_digit = (_bytes >= 48) & (_bytes <= 57)
_plain = _letter | _space | _digit | np.isin(_bytes, list(b".,;:'\"()-?!"))
#: Character class of each byte: letters, capitals, digits and white space fold to one value each.
CLASSES = np.where(_upper, 65, np.where(_letter, 97, np.where(_digit, 48, np.where(_space, 32, _bytes)))).astype(np.uint64)

#: For each labeller: the measure it reads, and the limits up to which it votes good and from which bad.
LABELLERS = (
    ("symbols", 0.01, 0.05),
    ("capitals", 0.15, 0.4),
    ("repeats", 0.1, 0.3),
    ("echoes", 0.3, 0.5),
    ("bare_marks", 0.03, 0.15),
    ("stuffed_marks", 0.02, 0.15),
    ("word_length", 0.0, 1.0),
)


def words_of(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Start and end of each word, each text's first word, and which words repeat one of the three
    before them, and one of the three before those."""
    begins, ends = token_spans(~_space[data], starts)
    first = np.searchsorted(begins, starts)
    hashed = span_hashes(data, begins, ends)
    text_of = np.repeat(np.arange(len(starts) - 1), np.diff(first))
    repeated = [np.zeros(len(hashed), bool) for _ in range(2)]
    for back in range(1, 7):
        repeated[back > 3][back:] |= (hashed[back:] == hashed[:-back]) & (text_of[back:] == text_of[:-back])
    return begins, ends, first, repeated


def measures(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The labellers' measures of each text of a block, one column per labeller; NaN without words."""
    begins, ends, first, repeated = words_of(data, starts)
    words = np.diff(first).astype(float)
    words[words == 0] = np.nan
    per_text = lambda flags: sums_per_text(flags.astype(np.int64), first)
    letters = sums_per_text(_letter[data], starts)
    size = np.diff(starts).astype(float)
    total = np.r_[0, np.cumsum(_letter[data])]
    bare = total[ends] == total[begins]
    last = data[ends - 1] if len(ends) else data[:0]
    stuffed = (ends - begins > 2) & ~_letter[last] & ~_digit[last] & (last == data[np.maximum(ends - 2, 0)])
    mean_length = sums_per_text(~_space[data], starts) / words
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.stack(
            [
                sums_per_text(~_plain[data], starts) / np.where(np.isnan(words), np.nan, size),
                np.where(np.isnan(words), np.nan, sums_per_text(_upper[data], starts) / np.maximum(letters, 1)),
                per_text(repeated[0]) / words,
                per_text(repeated[1]) / words,
                per_text(bare) / words,
                per_text(stuffed) / words,
                np.where(np.isnan(words), np.nan, (mean_length < 2.5) | (mean_length > 15)),
            ],
            axis=1,
        )


def votes(values: np.ndarray) -> np.ndarray:
    """Each labeller's vote; without a value it gives none."""
    good, bad = (np.array([row[i] for row in LABELLERS]) for i in (1, 2))
    return np.where(values <= good, GOOD, np.where(values >= bad, BAD, NO_VOTE))


def pattern_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a text with each vote pattern is good, by expectation-maximisation.

    A missing vote counts as a vote of its own kind. The start takes every bad vote at its word;
    the accuracies are then learned from how the labellers agree. Small made-up counts keep the
    chances away from 0 and lean to labellers that are right more often than not, so the two
    classes cannot change places.
    """
    cast = np.stack([patterns == vote for vote in (BAD, GOOD, NO_VOTE)]).astype(float)
    posterior = np.where(cast[BAD].any(axis=1), 0.05, 0.95)
    lean = 1 + 0.001 * counts.sum() * np.array([[0.5, 0.2, 0.3], [0.02, 0.68, 0.3]])
    for _ in range(rounds):
        weight = np.stack([(1 - posterior) * counts, posterior * counts])
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        chance = np.einsum("cp,vpl->cvl", weight, cast) + lean[:, :, None]
        chance /= chance.sum(axis=1, keepdims=True)
        logs = np.log(prior) + np.einsum("vpl,cvl->pc", cast, np.log(chance))
        posterior = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -500, 500)))
    return posterior


def class_features(data: np.ndarray, starts: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of each hashed run of four character classes inside a text."""
    if len(data) < 4:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    classes = CLASSES[data]
    hashed = sum(classes[i : len(classes) - 3 + i] * MULTIPLIERS[i + 4] for i in range(4))
    text_of = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    inside = text_of[3:] == text_of[:-3]
    return text_of[3:][inside], ((hashed >> np.uint64(40)).astype(np.int64) % buckets)[inside]


@dataclass
class QualityModel:
    """A linear scorer: ``weights`` over square roots of bucket shares, and a ``bias``."""

    weights: np.ndarray
    bias: float


def _fit(features: np.ndarray, target: np.ndarray, steps: int = 400, rate: float = 0.05, decay: float = 1e-5) -> QualityModel:
    """Logistic regression on soft labels by Adam over the whole sample."""
    weights, bias = np.zeros(features.shape[1] + 1, np.float32), None
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-(features @ weights[:-1] + weights[-1]))) - target
        gradient = np.r_[features.T @ error / len(target), error.mean()].astype(np.float32) + decay * weights
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    bias = float(weights[-1])
    return QualityModel(weights[:-1], bias)


def train_quality_model(docs: DataFrame, text: str = "text", sample: int = 4000, buckets: int = 2048) -> QualityModel:
    """Learn from the votes on all texts, then fit the scorer to about ``sample`` texts.

    The sample is the texts whose hash is lowest, so it does not depend on order or partitions.
    Vote patterns (at most 3 to the number of labellers) and the finished weights are all that
    reaches the driver; one task fits the sample. Texts without words are left out; without any other, all texts score 0.5.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally: dict[tuple, int] = {}
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                values = measures(block.data, block.starts)
                found, n = np.unique(votes(values[~np.isnan(values[:, 0])]), axis=0, return_counts=True)
                for row, count in zip(map(tuple, found.tolist()), n.tolist(), strict=True):
                    tally[row] = tally.get(row, 0) + count
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(tally), pa.list_(pa.int32())), pa.array(list(tally.values()), pa.int64())], names=["votes", "n"]
        )

    table = docs.select(text).mapInArrow(vote, "votes array<int>, n long").groupBy("votes").agg(F.sum("n").alias("n")).collect()
    if not table:
        return QualityModel(np.zeros(buckets, np.float32), 0.0)
    patterns, counts = np.array([r["votes"] for r in table]), np.array([r["n"] for r in table], float)
    posterior = dict(zip(map(tuple, patterns.tolist()), pattern_posteriors(patterns, counts).tolist(), strict=True))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                values = measures(block.data, block.starts)
                there = np.flatnonzero(~np.isnan(values[:, 0]))
                shares = _shares(block.data, block.starts, buckets)[there]
                labels = [posterior[tuple(v)] for v in votes(values[there]).tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(labels, pa.float64()), pa.array([row.tobytes() for row in shares], pa.binary())], names=["label", "shares"]
                )

    share = min(1.0, sample / counts.sum())
    lowest = F.xxhash64(text).bitwiseAND(F.lit((1 << 32) - 1)) < int(share * (1 << 32)) + 1
    # equal texts share a hash; one of each is enough to learn from
    chosen = docs.select(text).where(lowest).dropDuplicates().mapInArrow(features, "label double, shares binary").limit(2 * sample)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(b.column(0).to_numpy(), np.frombuffer(b"".join(b.column(1).to_pylist()), np.float32)) for b in batches if b.num_rows]
        if rows:
            labels, shares = (np.concatenate(part).astype(np.float32, copy=False) for part in zip(*rows, strict=True))
            model = _fit(shares.reshape(-1, buckets), labels)
            yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()], pa.binary()), pa.array([model.bias])], names=["weights", "bias"])

    # the limit leaves one partition, so one task has the whole sample
    learnt = chosen.mapInArrow(fit, "weights binary, bias double").collect()
    if not learnt:
        return QualityModel(np.zeros(buckets, np.float32), 0.0)
    return QualityModel(np.frombuffer(learnt[0]["weights"], np.float32), learnt[0]["bias"])


def _shares(data: np.ndarray, starts: np.ndarray, buckets: int) -> np.ndarray:
    """Square roots of the share of each bucket in each text; the last bucket is the share of repeated words."""
    rows, bucket = class_features(data, starts, buckets - 1)
    counts = np.bincount(rows * buckets + bucket, minlength=(len(starts) - 1) * buckets).reshape(-1, buckets)
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    _, _, first, repeated = words_of(data, starts)
    shares[:, -1] = sums_per_text(repeated[0].astype(np.int64), first) / np.maximum(np.diff(first), 1)
    return np.sqrt(shares).astype(np.float32)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Add ``quality`` (0 to 1) and ``keep`` (``quality`` reaches the threshold) to every row.

    A text that is null or has no words gets 0 and is not kept. Columns of ``docs`` with these two
    names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("quality", "keep")]
    place, buckets = kept.index(text), len(model.weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            quality = np.zeros(batch.num_rows)
            for block in text_blocks(batch.column(place), 1 << 20):
                shares = _shares(block.data, block.starts, buckets)
                odds = 1 / (1 + np.exp(-(shares @ model.weights + model.bias).astype(float)))
                odds[sums_per_text(~_space[block.data], block.starts) == 0] = 0
                quality[block.first : block.last] = odds
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(quality), pa.array(quality >= threshold)], names=[*kept, "quality", "keep"]
            )

    return docs.select(*kept).mapInArrow(score, docs.select(*kept).schema.add("quality", "double").add("keep", "boolean"))

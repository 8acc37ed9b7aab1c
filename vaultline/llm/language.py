"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts every n-gram of every labelled text in one distributed aggregate. The model is a
matrix of log probabilities, languages by hash buckets, so its size does not depend on the corpus
and it travels to the tasks with the scoring function. Scoring looks the n-grams of a whole batch
of texts up in the matrix at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.text_arrays import MULTIPLIERS, text_blocks

#: The prediction for a text without any letter.
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """``log_likelihood[b, l]``: log probability of n-gram bucket ``b`` in language ``l``."""

    languages: list[str]
    log_prior: np.ndarray
    log_likelihood: np.ndarray


@cache
def _letters() -> np.ndarray:
    """For each code point: itself if it is a letter, else a space."""
    table = np.full(0x110000, 32, np.uint32)
    letters = [c for c in range(0x110000) if chr(c).isalpha()]
    table[letters] = letters
    return table


def ngram_buckets(column: pa.Array, buckets: int, longest: int = 3) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For blocks of texts: first row, row of each n-gram (in order) and its bucket.

    N-grams have 1 to ``longest`` characters, lower-cased, with other characters than letters as
    spaces; those that end in a space are left out. Empty texts and nulls have none.
    """
    lowered = pc.utf8_lower(column.cast(pa.large_string()))
    for block in text_blocks(lowered):
        points = np.frombuffer(block.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        # a byte starts a character unless its upper bits are 10
        begun = np.zeros(len(block.data) + 1, np.int64)
        np.cumsum((block.data & 0xC0) != 0x80, out=begun[1:])
        lengths = np.diff(begun[block.starts])
        rows = np.repeat(np.arange(len(lengths)), lengths)
        points = _letters()[points]
        ends_in_letter = points != 32
        value = np.zeros(len(points), np.uint64)
        row_parts, bucket_parts = [], []
        for size in range(1, longest + 1):
            # the n-gram that ends here; before a text's first character stands a space
            back = np.full(len(points), 32, np.uint64)
            shift = size - 1
            same = rows[shift:] == rows[: len(rows) - shift]
            back[shift:][same] = points[: len(points) - shift][same]
            value += back * MULTIPLIERS[size + 2]
            hashed = (value + MULTIPLIERS[size + 10]) * MULTIPLIERS[3]
            row_parts.append(rows[ends_in_letter])
            bucket_parts.append((hashed >> np.uint64(40)).astype(np.int64)[ends_in_letter] % buckets)
        yield block.first, np.concatenate(row_parts), np.concatenate(bucket_parts)


def train_language_model(
    labelled: DataFrame, text: str = "text", label: str = "lang", buckets: int = 1 << 14, smoothing: float = 0.5
) -> LanguageModel:
    """Learn from every row with a label. Only counts per language and bucket reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[str, int] = {}
        counts = np.zeros((0, buckets + 1), np.int64)  # the last column counts texts
        for batch in batches:
            for name in batch.column(1).unique().to_pylist():
                names.setdefault(name, len(names))
            counts = np.pad(counts, ((0, len(names) - len(counts)), (0, 0)))
            which = np.array([names[x] for x in batch.column(1).to_pylist()], np.int64)
            counts[:, -1] += np.bincount(which, minlength=len(names))
            for first, rows, bucket in ngram_buckets(batch.column(0), buckets):
                keys = which[first + rows] * (buckets + 1) + bucket
                counts += np.bincount(keys, minlength=counts.size).reshape(counts.shape)
        for name, i in names.items():
            found = np.flatnonzero(counts[i])
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(found), pa.string()), pa.array(found.astype(np.int32)), pa.array(counts[i][found])],
                names=["label", "bucket", "n"],
            )

    rows = labelled.where(F.col(label).isNotNull()).select(F.col(text).alias("text"), F.col(label).alias("label"))
    counted = rows.mapInArrow(count, "label string, bucket int, n long").groupBy("label", "bucket").agg(F.sum("n").alias("n"))
    table = counted.toArrow()
    languages = sorted(table.column("label").unique().to_pylist())
    counts = np.zeros((buckets + 1, len(languages)))
    where = {name: i for i, name in enumerate(languages)}
    counts[table.column("bucket").to_numpy(), [where[x] for x in table.column("label").to_pylist()]] = table.column("n").to_numpy()
    grams, texts = counts[:-1] + smoothing, counts[-1]
    return LanguageModel(languages, np.log(texts / texts.sum()) if languages else texts, np.log(grams / grams.sum(axis=0)))


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its posterior probability, 0 to 1) to every row of ``docs``.

    A text that is null or has no letter, and every text if nothing was learned, gets ``und`` and 0.
    Columns of ``docs`` with these two names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    place = kept.index(text)
    buckets = len(model.log_likelihood)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            best, chance = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            for first, rows, bucket in ngram_buckets(batch.column(place), buckets) if model.languages else ():
                if not len(rows):
                    continue
                n = int(rows.max()) + 1
                found = np.bincount(rows, minlength=n) > 0
                logs = np.stack([np.bincount(rows, column[bucket], n) for column in model.log_likelihood.T], axis=1) + model.log_prior
                odds = np.exp(logs - logs.max(axis=1, keepdims=True))
                at = first + np.flatnonzero(found)
                best[at] = logs.argmax(axis=1)[found]
                chance[at] = (odds.max(axis=1) / odds.sum(axis=1))[found]
            columns = [batch.column(i) for i in range(len(kept))]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(names[best], pa.string()), pa.array(chance)], names=[*kept, "lang_pred", "score"]
            )

    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*kept).mapInArrow(score, schema)

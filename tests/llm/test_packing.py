"""Packed sequences: tokens come back whole, in few sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from vaultline.llm.packing import crossover, evolve, pack_documents


def test_pieces_hold_all_tokens_and_fill_sequences(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(["sun", "Mond", "l'été", "12", "  x", "\n\n", "don't"]) for _ in range(rng.randrange(900)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "word " * 6000), (203, "\t \u3000\n a<|endoftext|>b 🙂"), (204, "a b"), (205, "a b"), (206, "x  <|endoftext|>  y <|endoftext|><|endoftext|>\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    packed = pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).toPandas()

    ids = {doc: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4") for doc, text in rows}
    pieces = defaultdict(list)
    for row in packed.sort_values(["doc_id", "piece"]).itertuples():
        part = ids[row.doc_id][row.start : row.start + row.length]
        assert zlib.crc32(part.tobytes()) == row.ids_crc32
        pieces[row.doc_id].append((row.piece, row.start, row.length))
    for doc, tokens in ids.items():
        numbers, starts, lengths = zip(*pieces[doc], strict=True)
        assert numbers == tuple(range(len(numbers)))
        assert list(starts) == [sum(lengths[:i]) for i in numbers]
        assert sum(lengths) == len(tokens)
        assert set(lengths[1:]) <= {1024}
    for _, group in packed.sort_values("offset").groupby("sequence_id"):
        assert list(group["offset"]) == [0, *group["length"].cumsum()[:-1]]
        assert group["length"].sum() <= 1024
    assert packed["sequence_id"].nunique() <= 1.03 * packed["length"].sum() / 1024 + 1


def test_crossover_keeps_each_piece_once():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 60, 200).tolist()
    a, b = (evolve(lengths, [], 100, seed, generations=0) for seed in (1, 2))
    child = crossover(lengths, a, b, 100, rng)
    assert sorted(p for group in child for p in group) == list(range(200))
    assert max(sum(lengths[p] for p in group) for group in child) <= 100


def test_an_empty_table_gives_no_rows(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0

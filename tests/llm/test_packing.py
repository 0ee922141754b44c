"""Packing: ids against the tokenizer itself, places against item-by-item best fit."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sondeqc.llm import packing
from sondeqc.llm.packing import default_tokenizer, packed, pieces, plan, sequences
from sondeqc.llm.subwords import Encoder


def best_fit(lengths, size):
    """Number of sequences when each piece, longest first, goes into the fullest one with room."""
    free = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, f in enumerate(free) if f >= length]
        if fits:
            free[min(fits, key=lambda i: free[i])] -= length
        else:
            free.append(size - length)
    return len(free)


@pytest.mark.parametrize("seed", range(30))
def test_plan_equals_best_fit_item_by_item(seed):
    rng = random.Random(seed)
    size = rng.choice([7, 20, 64])
    lengths = [min(size, int(rng.expovariate(1 / rng.choice([2, 9, 30]))) + 1) for _ in range(rng.choice([1, 5, 300]))]
    used, taken = Counter(), Counter()
    for length, first, n, each, sequence, offset in plan(Counter(lengths), size).tolist():
        assert first == taken[length] and n % each == 0
        taken[length] += n
        for i in range(n):
            assert used[sequence + i // each] == offset + i % each * length  # gapless, in the order of the plan
            used[sequence + i // each] += length
    assert taken == Counter(lengths) and max(used.values()) <= size
    assert len(used) == best_fit(lengths, size)


def test_distinct_parts_encode_like_whole_texts():
    rng = random.Random(3)
    signs = "aAbZ'stT,.!  \n\t09É̈eEHẖ̱Iİ̇Ωςσ…“  \x1c\x01中文ß'"
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 14))) for _ in range(5000)] + [None, "", "it's <|endoftext|>", "x" * 5000]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    ids, bounds = Encoder(default_tokenizer()).encode(pa.array(texts))
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_packed_sequences_hold_every_document_whole(spark, monkeypatch):
    monkeypatch.setattr(packing, "NUMBERED", 7)  # several groups share a length
    texts = ["one two three", None, "", "a b c d e f g h i j k", "same", "same", "same"] + ["w " * n for n in range(1, 25)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(4, "same", "x")], "doc_id long, text string, length string")
    placed = packed(pieces(docs, default_tokenizer(), size=8), size=8)
    rows = placed.orderBy("doc_id", "piece").collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    held = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in sequences(placed).collect()}
    assert sum(map(len, held.values())) == sum(r["length"] for r in rows) and max(map(len, held.values())) <= 8
    assert len(held) == best_fit([r["length"] for r in rows], 8)
    found = {}
    for r in rows:
        part = held[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]]
        assert part == np.frombuffer(r["ids"], "<u4").tolist()
        found.setdefault(r["doc_id"], {})[r["start"]] = part
    for i, text in enumerate(texts):
        assert sum((found[i][s] for s in sorted(found[i])), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_empty_table_and_lengths_out_of_range(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packed(pieces(empty, default_tokenizer())).count() == 0
    with pytest.raises(ValueError):
        packed(spark.createDataFrame([(9,)], "length long"), size=8)

"""Find benchmark items inside training documents, edited copies included.

Sequences of ``SEED`` words that an item holds and that would hardly come about by chance join documents to
items. Each pair that shares one is then aligned word by word (Smith-Waterman), so replaced, added and missing
words cost a little instead of hiding a copy.

The corpus never travels. A bit table of fixed size says which word sequences may be seeds; only the surroundings
of those are kept, as hashes of words, and joined with the seeds themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeqc.llm.common import written
from sondeqc.llm.words import WHITE_SPACE, Words, chunks, ngram_hashes, signed, words

SEED = 4
#: A seed may be expected to come about by chance in at most this many places of the corpus.
BY_CHANCE = 0.1
#: Part of an item's length that the score of its best alignment must reach.
LEAK = 0.5

_BUCKETS = 16  # bits; words are counted in so many buckets, which can only make a word look more frequent
_FILTER = 22  # bits of the two hash parts looked up for each sequence
_CELLS = 1 << 22  # alignment cells held at once

_SEPARATORS = WHITE_SPACE.copy()
_SEPARATORS[[i for i in range(33, 127) if not chr(i).isalnum()]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _read(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Lower-cased words without ASCII punctuation, and their hashes."""
    found = words(texts, _SEPARATORS, _LOWER)
    return found, found.hashes(7)


def _frequencies(docs: DataFrame) -> np.ndarray:
    """Share of each bucket of words in the whole corpus; the last entry is the number of words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _BUCKETS, np.int64)
        for batch in chunks(batches):
            total += np.bincount((_read(batch.column("text"))[1] >> np.uint64(64 - _BUCKETS)).astype(np.int64), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << _BUCKETS)
    counts[rows["bucket"].to_numpy(int)] = rows["n"]
    return np.append(counts / max(counts.sum(), 1), counts.sum())


def _seeds(items: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """``seed, item_id, words`` for every sequence that is unlikely to come about by chance."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found, h = _read(batch.column("text"))
            if len(h) < SEED:
                continue
            share = frequencies[(h >> np.uint64(64 - _BUCKETS)).astype(np.int64)]
            n = len(h) - SEED + 1
            chance = frequencies[-1] * np.prod([share[i : i + n] for i in range(SEED)], axis=0)
            good = np.flatnonzero((found.row[:n] == found.row[SEED - 1 :]) & (chance <= BY_CHANCE))
            row = pa.array(found.row[good])
            yield pa.RecordBatch.from_arrays([pa.array(signed(ngram_hashes(h, SEED)[good])), batch.column("item_id").take(row)], ["seed", "item_id"])

    return items.mapInArrow(find, "seed long, item_id long").distinct()


def _hashed(items: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found, h = _read(batch.column("text"))
            packed = h.astype("<u4")
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array([packed[a:b].tobytes() for a, b in zip(found.first, found.first[1:])], pa.binary())], ["item_id", "item"])

    return items.mapInArrow(run, "item_id long, item binary")


def _surroundings(docs: DataFrame, tables: tuple[np.ndarray, np.ndarray], reach: int) -> DataFrame:
    """Pieces of documents around possible seeds, ``reach`` words to either side, as word hashes."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found, h = _read(batch.column("text"))
            seeds = ngram_hashes(h, SEED)
            hit = np.flatnonzero(tables[0][(seeds >> np.uint64(64 - _FILTER)).astype(np.int64)])
            hit = hit[tables[1][(seeds[hit] & np.uint64((1 << _FILTER) - 1)).astype(np.int64)]]
            hit = hit[found.row[hit] == found.row[hit + SEED - 1]]
            if not len(hit):
                continue
            row, packed = found.row[hit], h.astype("<u4")
            new = np.flatnonzero(np.concatenate([[True], (np.diff(hit) > reach) | (np.diff(row) > 0)]))
            last = np.concatenate([new[1:], [len(hit)]])
            start = np.maximum(hit[new] - reach, found.first[row[new]])
            stop = np.minimum(hit[last - 1] + SEED + reach, found.first[row[new] + 1])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(row[new])), pa.array(start - found.first[row[new]]),
                pa.array([packed[a:b].tobytes() for a, b in zip(start, stop)], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.append(new, len(hit)).astype(np.int32)), pa.array(signed(seeds[hit]))),
            ], ["doc_id", "start", "piece", "seeds"])

    return docs.mapInArrow(find, "doc_id long, start long, piece binary, seeds array<long>")


def align(items: list[np.ndarray], pieces: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each pair, and where in the piece it ends.

    An equal word scores 1; a replaced, added or missing one costs 1. All pairs are worked on together, a
    word of the items at a time.
    """
    width = max(map(len, pieces), default=0)
    a = np.zeros((len(items), max(map(len, items), default=0)), np.int64)
    b = np.full((len(items), width), -1, np.int64)
    for i, (x, y) in enumerate(zip(items, pieces)):
        a[i, : len(x)], a[i, len(x) :] = x, -2
        b[i, : len(y)] = y
    place = np.arange(width, dtype=np.int32)
    score = np.zeros((len(items), width + 1), np.int32)
    best, end = np.zeros(len(items), np.int32), np.zeros(len(items), np.int64)
    for word in a.T:
        now = np.maximum(score[:, :-1] + np.where(b == word[:, None], 1, -1), score[:, 1:] - 1).clip(0)
        score[:, 1:] = np.maximum.accumulate(now + place, axis=1) - place
        top = score.argmax(axis=1)
        value = score[np.arange(len(items)), top]
        end = np.where(value > best, top, end)
        best = np.maximum(best, value)
    return best, end


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items, pieces = ([np.frombuffer(x.as_py(), "<u4") for x in batch.column(c)] for c in ("item", "piece"))
        order = sorted(range(len(items)), key=lambda i: (len(pieces[i]), len(items[i])))
        while order:
            n = max(1, min(len(order), _CELLS // max(1, len(pieces[order[-1]]))))
            some, order = order[-n:], order[:-n]
            score, end = align([items[i] for i in some], [pieces[i] for i in some])
            took = batch.take(pa.array(some))
            yield pa.RecordBatch.from_arrays([
                took.column("doc_id"), took.column("item_id"), pa.array(score / np.array([max(1, len(items[i])) for i in some])),
                pc.add(took.column("start"), pa.array(end)),
            ], ["doc_id", "item_id", "similarity", "end_word"])


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, item_id, similarity, end_word``.

    ``similarity`` is the best alignment's score over the number of words of the item, 1 for an exact copy;
    pairs below ``LEAK`` aren't returned. ``end_word`` counts the words up to the alignment's end. Words are
    compared without case (A to Z) and ASCII punctuation. Null texts and items with fewer words than a seed
    match nothing; rows without an id are left out. Repeated items are reported each.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null")
    hashed = written(_hashed(items))
    reach = hashed.agg(F.max(F.length("item")) / 4).first()[0]
    seeds = written(_seeds(items, _frequencies(docs)))
    tables = np.zeros((2, 1 << _FILTER), bool)
    for bits, part in zip(tables, (F.shiftrightunsigned("seed", 64 - _FILTER), F.col("seed").bitwiseAND((1 << _FILTER) - 1))):
        bits[seeds.select(part.alias("at")).distinct().toPandas()["at"].to_numpy(int)] = True
    pieces = written(_surroundings(docs, (tables[0], tables[1]), int(reach or 0)))
    pairs = pieces.select("doc_id", "start", F.explode("seeds").alias("seed")).join(seeds, "seed").select("doc_id", "start", "item_id").distinct()
    both = pairs.join(pieces.drop("seeds"), ["doc_id", "start"]).join(hashed, "item_id")
    scored = both.select("doc_id", "item_id", "start", "piece", "item").mapInArrow(_aligned, "doc_id long, item_id long, similarity double, end_word long")
    best = scored.where(F.col("similarity") >= LEAK).groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", "end_word")).alias("best"))
    return best.select("doc_id", "item_id", "best.similarity", "best.end_word")


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, whole or edited, with the item and how alike they are."""
    return leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))

"""Removal of long word sequences that stand earlier in the corpus.

The texts are read as a De Bruijn graph: every window of ``WINDOW`` words is an edge. A path of edges that runs
through the same text wherever it occurs has no branch and is compacted to a single row, a segment.
Where to cut a text into segments is decided by its words alone (a segment is a run of windows that share
their smallest ``SEED``-word hash), so equal texts are cut alike and equal windows always share a seed.

Segments are brought together by seed. A seed with one text is a path without branches: all its occurrences
but the first are repeats as they stand. Only where texts branch off, at the ends and edits of copied
passages, are segments written out as single edges and those compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeqc.llm.words import Words, chunks, mix, ngram_hashes, sequence_hashes, signed, words

WINDOW = 20
SEED = 8
_BLOCK = 1 << 20
_U = np.uint64
_ODD = 0x9E3779B97F4A7C15
SEGMENT = "seed long, path long, doc_id long, start int, n int, source_id long, source_start int"
SPAN = "doc_id long, start int, n int, source_id long, source_start int"


def _segments(found: Words, ids: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Seed, path hash, document, first word and number of windows of every segment of a chunk."""
    one, two = found.hashes(1), found.hashes(2)
    for at in range(0, len(one), _BLOCK):
        h, g, row = (x[at : at + _BLOCK + WINDOW - 1] for x in (one, two, found.row))
        n = len(h) - WINDOW + 1
        if n < 1:
            return
        seeds = ngram_hashes(h, SEED)
        place = _U((1 << 24) - 1)
        # the smallest seed of each window, the leftmost of equal ones: hash above, place below
        least = (seeds & ~place) | np.arange(len(seeds), dtype=np.uint64)
        size, width = 1, WINDOW - SEED + 1
        while size < width:
            step = min(size, width - size)
            least, size = np.minimum(least[:-step], least[step:]), size + step
        where = (least & place).astype(np.int64)
        whole = row[:n] == row[WINDOW - 1 :]
        new = np.concatenate([[True], (where[1:] != where[:-1]) | (row[1:n] != row[: n - 1])])
        begin = np.flatnonzero(new & whole)
        if not len(begin):
            continue
        stop = np.concatenate([np.flatnonzero(new | ~whole), [n]])
        length = stop[np.searchsorted(stop, begin, side="right")] - begin
        path = sequence_hashes(g, begin, begin + length + WINDOW - 1)
        yield seeds[where[begin]], path, ids[row[begin]], begin + at - found.first[row[begin]], length


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts to segments. Repeats within a chunk are marked by their source and need no partner: they get a
    seed of their own, which spreads a passage that fills the corpus over all tasks."""
    for batch in chunks(batches):
        ids = batch.column("doc_id").to_numpy()
        for seed, path, doc, start, n in _segments(words(batch.column("text")), ids):
            order = np.lexsort((start, doc, path, seed))
            seed, path, doc, start, n = (x[order] for x in (seed, path, doc, start, n))
            same = np.concatenate([[False], (seed[1:] == seed[:-1]) & (path[1:] == path[:-1])])
            head = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
            own = mix(doc.astype(np.uint64) * _U(_ODD) + start.astype(np.uint64))
            yield pa.RecordBatch.from_arrays([
                pa.array(signed(np.where(same, own, seed))), pa.array(signed(path)), pa.array(doc),
                pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)),
                pa.array(doc[head], mask=~same), pa.array(start[head].astype(np.int32), mask=~same),
            ], ["seed", "path", "doc_id", "start", "n", "source_id", "source_start"])


def _columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [x.fill_null(-1).to_numpy() for x in batch.columns]


def _spans(*columns: np.ndarray, sure: np.ndarray | None = None) -> pa.RecordBatch:
    doc, start, n, source, source_start = columns
    return pa.RecordBatch.from_arrays([
        pa.array(doc), pa.array(start), pa.array(n),
        pa.array(source, mask=sure), pa.array(source_start, mask=sure),
    ], ["doc_id", "start", "n", "source_id", "source_start"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments sorted by seed, path and place to repeated spans, and to segments to write out (no source).

    Reads its rows once, in order. Between batches it keeps the first segment of the current path, and the
    current seed's only path so far, so a seed of any size takes no memory.
    """
    path_now = waiting = None  # (seed, path, doc, start) and the row that may still meet another path
    for batch in batches:
        if not batch.num_rows:
            continue
        seed, path, doc, start, n, source, source_start = _columns(batch)
        marked = ~np.asarray(batch.column("source_id").is_null())
        before = path_now or (~seed[0], 0, 0, 0)
        new_seed = seed != np.concatenate([[before[0]], seed[:-1]])
        new_path = new_seed | (path != np.concatenate([[before[1]], path[:-1]]))
        head = np.maximum.accumulate(np.where(new_path, np.arange(len(seed)), -1))
        again = ~new_path & ~marked
        if again.any():
            h = head[again]
            yield _spans(doc[again], start[again], n[again], np.where(h < 0, before[2], doc[h]), np.where(h < 0, before[3], start[h]).astype(np.int32))
        if marked.any():
            yield _spans(doc[marked], start[marked], n[marked], source[marked], source_start[marked])
        firsts = np.flatnonzero(new_path)
        if len(firsts):
            follows = ~new_seed[firsts]
            if waiting is not None and follows[0]:
                yield _spans(*waiting, sure=np.ones(1, bool))
            branch = follows | np.concatenate([follows[1:], [False]])
            rows = firsts[branch]
            if len(rows):
                yield _spans(*(x[rows] for x in (doc, start, n, source, source_start)), sure=np.ones(len(rows), bool))
            last = firsts[-1:]
            waiting = None if branch[-1] else tuple(x[last].copy() for x in (doc, start, n, source, source_start))
        i = head[-1]
        path_now = (seed[-1], path[-1], *((doc[i], start[i]) if i >= 0 else before[2:]))


def _pieces(batch: pa.RecordBatch, column: str, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word in the chunk and length of each span in a list column."""
    lists = batch.column(column)
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    flat = lists.flatten()
    row = np.repeat(np.arange(len(lists)), sizes)
    return row, flat.field("start").to_numpy() + found.first[row], flat.field("n").to_numpy().astype(np.int64)


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write out the windows of the listed segments, each with a 128-bit hash of its words."""
    for batch in chunks(batches):
        found = words(batch.column("text"))
        row, start, n = _pieces(batch, "segments", found)
        at = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
        row = np.repeat(row, n)
        one, two = (sequence_hashes(found.hashes(s), at, at + WINDOW) for s in (3, 4))
        yield pa.RecordBatch.from_arrays([
            pa.array(signed(one)), pa.array(signed(two)), batch.column("doc_id").take(pa.array(row)),
            pa.array((at - found.first[row]).astype(np.int32)),
        ], ["edge", "check", "doc_id", "start"])


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of windows sorted by hash and place, those after the first of their kind."""
    now = None
    for batch in batches:
        if not batch.num_rows:
            continue
        edge, check, doc, start = _columns(batch)
        before = now or (~edge[0], 0, 0, 0)
        new = (edge != np.concatenate([[before[0]], edge[:-1]])) | (check != np.concatenate([[before[1]], check[:-1]]))
        head = np.maximum.accumulate(np.where(new, np.arange(len(edge)), -1))
        h = head[~new]
        yield _spans(doc[~new], start[~new], np.ones(len(h), np.int32), np.where(h < 0, before[2], doc[h]), np.where(h < 0, before[3], start[h]).astype(np.int32))
        i = head[-1]
        now = (edge[-1], check[-1], *((doc[i], start[i]) if i >= 0 else before[2:]))


def _texts(docs: DataFrame) -> DataFrame:
    """Ids and texts dealt out by id once; all later steps read that shuffle."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null").repartition("doc_id")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Runs of repeated windows: ``n`` windows from word ``start`` of ``doc_id`` that stand earlier at the source.

    "Earlier" is a smaller ``doc_id``, or the same document and an earlier start. Windows are compared by 128
    bits of hash. ``source_id`` and ``source_start`` say where the words stood before.
    """
    texts = _texts(docs)
    segments = texts.mapInArrow(_cut, SEGMENT)
    ordered = segments.repartition("seed").sortWithinPartitions("seed", "path", "doc_id", "start")
    spans = ordered.mapInArrow(_compare, SPAN)
    branching = spans.where("source_id is null").groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("segments"))
    edges = texts.join(branching, "doc_id").mapInArrow(_edges, "edge long, check long, doc_id long, start int")
    singles = edges.repartition("edge").sortWithinPartitions("edge", "check", "doc_id", "start").mapInArrow(_later, SPAN)
    return spans.where("source_id is not null").union(singles)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text``: what is left without words inside repeated windows.

    The words left are joined by single spaces. Windows are judged on the input. A null text has no words;
    rows without an id are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = words(batch.column("text"))
            _, start, n = _pieces(batch, "spans", found)
            change = np.bincount(start, minlength=len(found.row) + 1) - np.bincount(start + n + WINDOW - 1, minlength=len(found.row) + 1)
            keep = np.cumsum(change[: len(found.row)]) == 0
            removed = np.bincount(found.row[~keep], minlength=batch.num_rows)
            texts = []
            kept_at = np.concatenate([[0], np.cumsum(keep)])[found.first]
            starts, ends = found.starts[keep].tolist(), found.ends[keep].tolist()
            raw = found.data.tobytes()
            for a, b in zip(kept_at.tolist(), kept_at[1:].tolist()):
                texts.append(b" ".join([raw[x:y] for x, y in zip(starts[a:b], ends[a:b])]))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(found.counts().astype(np.int64)), pa.array(removed.astype(np.int64)),
                pa.array(texts, pa.binary()).cast(pa.string()),
            ], ["doc_id", "n_words", "n_removed", "text"])

    spans = repeated_windows(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    return _texts(docs).join(spans, "doc_id", "left").mapInArrow(run, "doc_id long, n_words long, n_removed long, text string")


def repeated_passages_removed(spark, folder: str) -> DataFrame:
    """Per document: words, words removed as repeats, and a digest of the words kept."""
    kept = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

"""Packing of tokenized documents into training sequences of bounded length, as few as best fit finds.

Only lengths matter for where a piece can go. So the best-fit plan is made from the number of pieces of each length,
of which there are at most as many as a sequence has places, and never sees a document. Then the pieces of each
length are numbered, and each takes the place that the plan holds for its number.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sondeqc.llm.common import table
from sondeqc.llm.subwords import encoded
from sondeqc.session import materialize

#: Pieces numbered by one task at a time.
NUMBERED = 500_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, size: int, end: int) -> Iterator[pa.RecordBatch]:
    for batch, ids, bounds in encoded(batches, tokenizer):
        ids = np.insert(ids, bounds[1:], np.uint32(end))
        bounds = bounds + np.arange(len(bounds))
        many = -(-np.diff(bounds) // size)
        row = np.repeat(np.arange(batch.num_rows), many)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
        starts = bounds[row] + piece * size
        length = np.minimum(bounds[row + 1] - starts, size)
        held = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(row), [None, pa.py_buffer(np.append(starts, bounds[-1]) * 4), pa.py_buffer(ids.astype("<u4"))])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(piece * size), pa.array(length), held.cast(pa.binary())],
            ["doc_id", "piece", "start", "length", "ids"])


def pieces(docs: DataFrame, tokenizer: str, size: int = 4096, end: int = 1) -> DataFrame:
    """Token ids of each document's ``text`` and the id ``end``, cut every ``size`` ids: ``doc_id, piece, start, length, ids``.

    ``start`` counts the document's ids before the piece; ``ids`` are little-endian 32-bit numbers. A null text is
    empty, so its document is the id ``end`` alone. Control strings of the tokenizer are ordinary text.
    """
    make = partial(_cut, tokenizer=tokenizer, size=size, end=end)
    return docs.select("doc_id", "text").mapInArrow(make, "doc_id long, piece int, start long, length long, ids binary")


def plan(counts: dict[int, int], size: int) -> np.ndarray:
    """Best fit of ``counts[length]`` pieces of each length, longest first, into sequences of ``size``.

    Rows of ``length, first, n, each, sequence, offset``: of the pieces of that length, those numbered from ``first`` to
    ``first + n - 1`` go into the sequences from ``sequence`` on, ``each`` into one, the first of them at ``offset``.

    Sequences that hold the same are planned as one run. A length adds at most four runs, and a run holds at most
    ``sqrt(2 * size)`` different lengths, so the plan's size depends on ``size`` alone.
    """
    room: list[int] = []  # the free places that runs have left, ascending
    runs: dict[int, list[tuple[int, int]]] = {}  # by free places: first sequence and number of sequences
    rows, opened = [], 0

    def put(free: int, sequence: int, many: int) -> None:
        if many and free:
            if free not in runs:
                insort(room, free)
            runs.setdefault(free, []).append((sequence, many))

    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            at = bisect_left(room, length)
            if at < len(room):  # the fullest sequences that still have room
                free = room[at]
                sequence, many = runs[free].pop()
                if not runs[free]:
                    del runs[free], room[at]
            else:
                free, sequence, many = size, opened, -(-left // (size // length))
                opened += many
            # a sequence that took one piece is now the fullest with room, so it takes more until it has none
            each = min(free // length, left)
            full = min(many, left // each)
            rows.append((length, first, full * each, each, sequence, size - free))
            put(free - each * length, sequence, full)
            put(free, sequence + full, many - full)
            first, left = first + full * each, left - full * each
    return np.array(rows, np.int64).reshape(-1, 6)


def _numbered(found: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, in column ``_rank``.

    A length may belong to a third of all pieces. So pieces are dealt into groups of bounded size by their hash, and
    each group goes on where the groups before it end.
    """
    groups = found.count() // NUMBERED + 1
    found = found.withColumn("_row", F.xxhash64(*found.columns)).withColumn("_group", F.pmod("_row", F.lit(groups)))
    counts = found.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_many"))
    before = F.sum("_many").over(Window.partitionBy("length").orderBy("_group")) - F.col("_many")
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy("_row"))
    return (found.withColumn("_within", within).join(counts.withColumn("_before", before), ["length", "_group"])
            .withColumn("_rank", F.col("_before") + F.col("_within") - 1).drop("_row", "_group", "_within", "_before", "_many"))


def packed(found: DataFrame, size: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``size``, in as few sequences as best fit needs.

    Each sequence is filled from offset 0 without gaps. All other columns are kept; the new ones replace columns of
    their names. An empty table gives an empty one.
    """
    found = materialize(found.drop("sequence_id", "offset"), "pieces")
    # at most `size` rows
    counts = {r["length"]: r["n"] for r in found.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= size:
        raise ValueError(f"lengths must be from 1 to {size}")
    places = plan(counts, size)
    # the plan is in ascending order of number within length, so one search finds a piece's row
    span = max(counts.values(), default=0) + 1
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    names = found.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = places[:, 0] * span + places[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            _, first, _, each, sequence, offset = places[np.searchsorted(keys, length * span + rank, side="right") - 1].T
            nth, within = np.divmod(rank - first, each)
            columns = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence + nth), pa.array(offset + within * length)], [*names, "sequence_id", "offset"])

    schema = T.StructType([*found.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return _numbered(found).mapInArrow(place, schema)


def sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id, ids`` and the ``doc_ids`` and ``offsets`` of the pieces in them."""
    held = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return placed.groupBy("sequence_id").agg(held.alias("held")).select(
        "sequence_id", F.aggregate("held.ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"),
        F.col("held.doc_id").alias("doc_ids"), F.col("held.offset").alias("offsets"))


def packed_documents(spark, folder: str) -> DataFrame:
    """All documents in sequences of at most 4096 tokens, with a checksum of each piece's ids."""
    found = pieces(table(spark, folder, "documents"), default_tokenizer())
    return packed(found.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")

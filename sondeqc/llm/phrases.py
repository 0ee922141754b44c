"""Collocations: phrases of two to four words that belong together, ranked within each language.

**Counting.** A phrase is only as frequent as its least frequent part. So words are counted first, then pairs of frequent
words, and so on, all by short hashes. The frequent ones travel to the tasks as a bitmap of fixed size. It may let too much
through but never too little, and the last count is of the phrases themselves, so counts are exact.

**Scoring.** The frequent phrases are kept as two sorted streams, one ordered by the words from the left and one by the words
from the right. In the first, what a phrase begins with stands before it, and the last shorter entries are its left parts; the
second holds its right parts in the same way. One pass over each reads all counts off without a lookup. A stream is cut
into tasks anywhere; what was open at the end of a part is handed on to the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sondeqc.llm.common import table, written
from sondeqc.llm.words import chunks, mix, ngram_hashes, words

LONGEST = 4
#: Bits in a bitmap of frequent hashes (16 MB), a power of 2.
BITS = 1 << 27
#: Bytes of text whose phrases one task tallies together, and phrases that a task tallies before it passes them on.
GROUP_BYTES, TALLIED = 1 << 25, 1 << 21
#: Parts of a language whose best phrases are found before its own.
PARTS = 64
_COUNTED = ["lang", "phrase", "many", "group"]

_BREAK = np.zeros(256, bool)
_BREAK[[*range(10, 14), *b".,;:!?"]] = True
_PARTS = _BREAK.copy()
_PARTS[[32, 9]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_U = np.uint64


class _Chunk:
    """Words of a slice of texts, with the piece of text and the language that each belongs to."""

    def __init__(self, batch: pa.RecordBatch):
        self.found = words(batch.column("text"), _PARTS, _LOWER)
        self.n = len(self.found.starts)
        self.piece = np.cumsum(np.append(_BREAK[self.found.data], False))[self.found.starts] + self.found.row
        self.langs = batch.column("lang").dictionary_encode()
        self.lang = self.langs.indices.to_numpy()[self.found.row]
        seeds = np.array([xxhash.xxh64_intdigest(x) for x in self.langs.dictionary.to_pylist()], np.uint64)
        self.hashes = self.found.hashes(1) ^ seeds[self.lang] if self.n else np.zeros(0, np.uint64)

    def together(self, n: int) -> np.ndarray:
        """Whether the ``n`` words from each place on lie in one piece."""
        return self.piece[n - 1 :] == self.piece[: max(self.n - n + 1, 0)]

    def keys(self, n: int, groups: int) -> np.ndarray:
        """A number for the ``n`` words from each place on: its group above, 32 bits of hash below."""
        found = mix(ngram_hashes(self.hashes, n) + _U(n))
        return (found >> _U(32)) % _U(groups) << _U(32) | found & _U(0xFFFFFFFF)

    def texts(self) -> pa.Array:
        """The words as strings."""
        inside = ~_PARTS[self.found.data]
        at = np.concatenate([[0], np.cumsum(inside)])
        return pa.LargeStringArray.from_buffers(self.n, pa.py_buffer(np.append(at[self.found.starts], at[-1])), pa.py_buffer(self.found.data[inside]))


def _bits(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    keys = mix(keys)
    return (keys & _U(bits - 1)).astype(np.int64), (keys >> _U(32) & _U(bits - 1)).astype(np.int64)


def _held(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    out = np.ones(len(keys), bool)
    for at in _bits(keys, len(bitmap) * 8):
        out &= (bitmap[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
    return out


def _keys(batches: Iterator[pa.RecordBatch], n: int, bitmap: np.ndarray, groups: int) -> Iterator[np.ndarray]:
    """Keys of the phrases of ``n`` words whose first and last ``n - 1`` words are frequent, some texts at a time."""
    for batch in chunks(batches):
        chunk = _Chunk(batch)
        if chunk.n >= n:
            good = chunk.together(n)
            if n > 1:
                shorter = _held(chunk.keys(n - 1, groups), bitmap)
                good = good & shorter[:-1] & shorter[1:]
            yield chunk.keys(n, groups)[good]


def _packed(keys: np.ndarray) -> bytes:
    """Ascending 32-bit numbers as their differences, all lowest bytes first: the high ones are nearly all zero and compress."""
    return np.diff(keys, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(held: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(held, np.uint8).reshape(4, -1).T).view(np.uint32).ravel().cumsum(dtype=np.uint32)


def _tally(batches: Iterator[pa.RecordBatch], n: int, bitmap: np.ndarray, groups: int, least: int) -> Iterator[pa.RecordBatch]:
    """Sorted keys and their counts in a row for each group. No count above ``least`` matters, so few bytes hold it."""
    kind = np.min_scalar_type(least)

    def rows(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, many = np.unique(np.concatenate(held), return_counts=True)
        many = np.minimum(many, least).astype(kind)
        group = (keys >> _U(32)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(group, prepend=-1))
        parts = list(zip(cuts, [*cuts[1:], len(keys)]))
        low = keys.astype(np.uint32)
        return pa.RecordBatch.from_arrays(
            [pa.array(group[cuts]), pa.array([_packed(low[a:b]) for a, b in parts], pa.binary()), pa.array([many[a:b].tobytes() for a, b in parts], pa.binary())],
            ["group", "keys", "many"])

    held, size = [], 0
    for keys in _keys(batches, n, bitmap, groups):
        held.append(keys)
        size += len(keys)
        if size > TALLIED:
            yield rows(held)
            held, size = [], 0
    if size:
        yield rows(held)


def _frequent(key: tuple, table: pa.Table, least: int, bits: int) -> pa.Table:
    """Places in the bitmap of a group's keys that occur at least ``least`` times over all tasks."""
    low = np.concatenate([_unpacked(x) for x in table.column("keys").to_pylist()])
    many = np.concatenate([np.frombuffer(x, np.min_scalar_type(least)) for x in table.column("many").to_pylist()])
    order = np.argsort(low, kind="stable")
    low, many = low[order], many[order].astype(np.int64)
    first = np.flatnonzero(np.diff(low.astype(np.int64), prepend=-1))
    keys = low[first][np.add.reduceat(many, first) >= least].astype(np.uint64) | _U(key[0].as_py() << 32)
    return pa.table({"at": np.concatenate(_bits(keys, bits)) + 1})  # Spark counts bits from 1


def _bitmap(docs: DataFrame, least: int, bits: int, groups: int) -> np.ndarray:
    """A bitmap that holds two bits for every frequent phrase."""
    out = np.zeros(max(bits, 1 << 15) // 8, np.uint8)
    for n in range(1, LONGEST + 1):
        tallies = docs.mapInArrow(partial(_tally, n=n, bitmap=out[: bits // 8], groups=groups, least=least), "group long, keys binary, many binary")
        at = tallies.groupBy("group").applyInArrow(lambda key, table: _frequent(key, table, least, bits), "at long")
        parts = at.groupBy(F.bitmap_bucket_number("at").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("held"))
        for row in parts.collect():  # `bits` in all
            held = np.frombuffer(row["held"], np.uint8)
            out[(row["part"] - 1) * len(held) :][: len(held)] |= held
    return out[: bits // 8]


def _phrases(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray, groups: int) -> Iterator[pa.RecordBatch]:
    """Phrases in the bitmap with their groups and counts, and the number of words as the count of the empty phrase."""
    for batch in chunks(batches):
        chunk = _Chunk(batch)
        if not chunk.n:
            continue
        texts = chunk.texts()
        code = texts.dictionary_encode().indices.to_numpy().astype(np.int64)
        size = int(code.max()) + 1
        every = np.bincount(chunk.lang, minlength=len(chunk.langs.dictionary))
        yield pa.RecordBatch.from_arrays([chunk.langs.dictionary, pa.array([""] * len(every)), pa.array(every), pa.array(np.zeros(len(every), np.int64))], _COUNTED)
        keys = chunk.lang.astype(np.int64)
        for n in range(1, min(LONGEST, chunk.n) + 1):
            hashed = chunk.keys(n, groups)
            held = chunk.together(n) & _held(hashed, bitmap)
            good = held if n == 1 else held & good[:-1] & good[1:]
            # equal phrases get equal numbers: those of the words before the last, and the last
            at = np.flatnonzero(good)
            _, first, same, many = np.unique(keys[at] * size + code[at + n - 1], return_index=True, return_inverse=True, return_counts=True)
            keys = np.zeros(chunk.n, np.int64)
            keys[at] = same
            first = at[first]
            phrase = pc.binary_join_element_wise(*[texts.take(pa.array(first + i)) for i in range(n)], pa.scalar(" ", pa.large_string()))
            group = (hashed[first] >> _U(32)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([chunk.langs.dictionary.take(pa.array(chunk.lang[first])), phrase.cast(pa.string()), pa.array(many), pa.array(group)], _COUNTED)


def _blocks(batches: Iterator[pa.RecordBatch], bitmap: np.ndarray, groups: int) -> Iterator[pa.RecordBatch]:
    """Counted phrases in a row for each group and language: sorted, a line each, and compressed, which takes a fraction of rows' bytes."""

    def rows(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        found = pa.Table.from_batches(held).group_by(["group", "lang", "phrase"]).aggregate([("many", "sum")])
        found = found.sort_by([("group", "ascending"), ("lang", "ascending"), ("phrase", "ascending")]).combine_chunks()
        group, lang, many = found["group"].to_numpy(), found["lang"].combine_chunks(), found["many_sum"].to_numpy()
        code = lang.dictionary_encode().indices.to_numpy()
        cuts = np.flatnonzero((np.diff(group, prepend=-1) != 0) | (np.diff(code, prepend=-1) != 0))
        pack, parts = zstandard.ZstdCompressor(), list(zip(cuts, [*cuts[1:], len(group)]))
        phrase = found["phrase"].combine_chunks().cast(pa.large_string())
        lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(cuts, len(group)).astype(np.int32)), phrase), pa.scalar("\n", pa.large_string()))
        return pa.RecordBatch.from_arrays(
            [pa.array(group[cuts]), lang.take(pa.array(cuts)), pa.array([pack.compress(x.as_buffer()) for x in lines], pa.binary()),
             pa.array([pack.compress(many[a:b].tobytes()) for a, b in parts], pa.binary())], ["group", "lang", "phrases", "many"])

    held, size = [], 0
    for part in _phrases(batches, bitmap, groups):
        held.append(part)
        size += part.num_rows
        if size > TALLIED // 4:
            yield rows(held)
            held, size = [], 0
    if held:
        yield rows(held)


def _merged(key: tuple, blocks: pa.Table, least: int) -> pa.Table:
    """Phrases of one group and language that occur at least ``least`` times over all blocks."""
    unpack = zstandard.ZstdDecompressor()
    lines = [pc.split_pattern(pa.scalar(unpack.decompress(x), pa.large_binary()).cast(pa.large_string()), "\n").values for x in blocks["phrases"].to_pylist()]
    many = [pa.array(np.frombuffer(unpack.decompress(x), np.int64)) for x in blocks["many"].to_pylist()]
    found = pa.table({"phrase": pa.chunked_array(lines), "many": pa.chunked_array(many)}).group_by("phrase").aggregate([("many", "sum")])
    found = found.filter(pc.or_(pc.greater_equal(found["many_sum"], least), pc.equal(found["phrase"], "")))
    return pa.table({"lang": pa.array([key[1].as_py()] * len(found), pa.string()), "phrase": found["phrase"].cast(pa.string()), "many": found["many_sum"]})


def phrase_counts(docs: DataFrame, least: int = 30, bits: int = BITS) -> DataFrame:
    """``lang, phrase, many`` of all words and phrases of up to four words that occur ``least`` times in their language.

    The letters A to Z are folded, texts are cut at punctuation and line ends, and overlapping occurrences count. The empty phrase
    counts all words. A null text is empty, a null language ``und``.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    groups = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES + 16
    bitmap = _bitmap(docs, least, bits, groups)
    blocks = docs.mapInArrow(partial(_blocks, bitmap=bitmap, groups=groups), "group long, lang string, phrases binary, many binary")
    return blocks.groupBy("group", "lang").applyInArrow(lambda key, table: _merged(key, table, least), "lang string, phrase string, many long")


def _last(sizes: np.ndarray, many: np.ndarray, size: int, before: int) -> np.ndarray:
    """Count of the last entry of ``size`` words up to each place; ``before`` where there is none yet."""
    at = np.maximum.accumulate(np.where(sizes == size, np.arange(len(sizes)), -1))
    return np.where(at < 0, before, many[at])


def _open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last count of each size in a part of a stream, 0 where it has none."""
    state = [0] * (LONGEST - 1)
    for batch in batches:
        if batch.num_rows:
            sizes, many = batch.column("size").to_numpy(), batch.column("many").to_numpy()
            state = [int(_last(sizes, many, i + 1, was)[-1]) for i, was in enumerate(state)]
    yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([state])], ["part", "open"])


def _read_off(batches: Iterator[pa.RecordBatch], opened: dict[int, list[int]]) -> Iterator[pa.RecordBatch]:
    """Entries of a stream with the counts of the shorter ones that they begin with."""
    state = opened[TaskContext.get().partitionId()]
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes, many = batch.column("size").to_numpy(), batch.column("many").to_numpy()
        parts = [_last(sizes, many, i + 1, was) for i, was in enumerate(state)]
        state = [int(p[-1]) for p in parts]
        held = pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * len(parts), np.stack(parts, axis=1).ravel())
        yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("phrase"), batch.column("many"), held], ["lang", "phrase", "many", "parts"])


def _with_parts(counts: DataFrame, order: F.Column, name: str) -> DataFrame:
    """Counted phrases with the counts of what they begin with, in the given order of their words."""
    stream = counts.select("lang", order.alias("words"), F.size(order).alias("size"), "phrase", "many")
    stream = written(stream.repartitionByRange("lang", "words").sortWithinPartitions("lang", "words"))
    ends = sorted(stream.mapInArrow(_open, "part long, open array<long>").collect())  # a row for each task
    state, opened = [0] * (LONGEST - 1), {}
    for part, last in ends:
        opened[part] = state
        state = [now or was for now, was in zip(last, state)]
    return stream.mapInArrow(partial(_read_off, opened=opened), "lang string, phrase string, many long, parts array<long>").withColumnRenamed("parts", name)


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, bits: int = BITS) -> DataFrame:
    """Each language's ``top`` phrases: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase with ``a`` occurrences is cut in two where it holds together least; with the parts' counts ``l`` and ``r``, its
    score there is ``floor(2000000 * a / (l + r))``. Phrases that a longer one covers in at least 80 of 100 occurrences are
    left out. Equal scores go by ``a``, then by the phrase's bytes. ``n`` is the language's number of words. See
    :func:`phrase_counts` for what counts as a phrase; a table without any gives an empty result.
    """
    counts = written(phrase_counts(docs, least, bits))
    phrases = counts.where("phrase <> ''")
    parted = F.split("phrase", " ")
    left = _with_parts(phrases, parted, "lefts").where("phrase like '% %'")
    right = _with_parts(phrases, F.reverse(parted), "rights").where("phrase like '% %'").drop("many")
    both = written(left.hint("merge").join(right, ["lang", "phrase"]).withColumn("size", F.size(parted)))

    # one word more is enough to look at: a phrase between two others is at least as frequent as the longer
    inner = both.where("size > 2").select("lang", F.explode(F.array(
        F.when(F.expr("100 * many >= 80 * lefts[size - 2]"), F.array_join(F.slice(parted, 1, F.col("size") - 1), " ")),
        F.when(F.expr("100 * many >= 80 * rights[size - 2]"), F.array_join(F.slice(parted, 2, F.col("size") - 1), " ")))).alias("phrase"))
    cuts = F.expr("""array_min(transform(sequence(1, size - 1), k -> struct(
        2000000BD * many div (lefts[k - 1] + rights[size - k - 1]) as score, k as k, lefts[k - 1] as l, rights[size - k - 1] as r)))""")
    scored = both.join(inner.where("phrase is not null").distinct(), ["lang", "phrase"], "left_anti").withColumn("cut", cuts).select(
        "lang", "phrase", F.col("many").alias("a"), "cut.l", "cut.r", "cut.score")

    # a language may hold most phrases, so the best of each group go on to the last choice
    best = [F.desc("score"), F.desc("a"), "phrase"]
    group = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    some = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", group).orderBy(*best))).where(F.col("rank") <= top)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    every = counts.where("phrase = ''").select("lang", F.col("many").alias("n"))
    return ranked.join(every, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language in the documents."""
    return collocations(table(spark, folder, "documents"))

"""Removal of lines that come from a template, such as licence notes and page furniture.

Lines are parsed by a tree of fixed depth, as log lines are: the number of tokens comes first, then the
leading tokens, and tokens with digits count as variable fields. Within a leaf, lines that agree in most tokens share a
template and the tokens they differ in become variable.

A template recurs if it stands in many different documents. Copies of a document count once, however many there are, and
are left to near-duplicate removal. Copies are told by the rest of their text: what remains without the lines that are
about as common as the template, or more so, is compared by min-hashes of its word triples. So the lines of a footer don't hide
each other, and a slightly edited copy still counts as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sondeqc.llm.common import written
from sondeqc.llm.words import chunks, mix, ngram_hashes, sequence_hashes, signed, words

#: Leading tokens that the tree looks at, and the part of equal tokens that lines of one template share.
DEPTH, ALIKE = 3, 0.8
#: Different documents that make a template recur.
DOCUMENTS = 10
#: Groups of min-hashes of a text, and the min-hashes in each. Texts that share a whole group count as copies.
GROUPS, EACH = 4, 3
#: Part of a document's words that the rest must make up; documents with less are alike but for a few words and count as one.
REST = 0.2

_U = np.uint64
_SKETCH = [f"sketch{i}" for i in range(GROUPS * EACH)]


def _sketches(token: np.ndarray, begin: np.ndarray, end: np.ndarray, whole: np.ndarray) -> list[pa.Array]:
    """Min-hashes of each line's word triples; a shorter line is hashed whole."""
    triples = mix(np.concatenate([ngram_hashes(token, 3), np.zeros(min(2, len(token)), np.uint64)]))
    inside = np.arange(len(token)) + 3 <= np.repeat(end, end - begin)
    short = end - begin < 3
    triples[begin[short]], inside[begin[short]] = mix(whole[short]), True
    triples, kept = triples[inside], np.concatenate([[0], np.cumsum(inside)])[begin]
    odd = mix(np.arange(1, len(_SKETCH) + 1, dtype=np.uint64)) | _U(1)
    return [pa.array((np.minimum.reduceat(triples * x, kept) >> _U(33)).astype(np.int32)) for x in odd]


def _lines(batches: Iterator[pa.RecordBatch], tokens: bool) -> Iterator[pa.RecordBatch]:
    """Hash of each line that has words, with its place, length and sketches, or with its leaf in the tree and its tokens."""
    for batch in chunks(batches):
        found = words(batch.column("text"))
        if not len(found.starts):
            continue
        digits = np.concatenate([[0], np.cumsum((found.data >= 48) & (found.data <= 57))])
        token = np.where(digits[found.ends] > digits[found.starts], _U(0), found.hashes(5) | _U(1))
        breaks = np.concatenate([[0], np.cumsum(found.data == 10)])
        line = breaks[found.starts]
        begin = np.flatnonzero(np.concatenate([[True], (np.diff(line) > 0) | (np.diff(found.row) > 0)]))
        end = np.append(begin[1:], len(line))
        row = found.row[begin]
        sequence = sequence_hashes(token, begin, end)
        whole = pa.array(signed(sequence))
        if not tokens:
            number = line[begin] - breaks[found.bounds[row]]
            place = [batch.column("doc_id").take(pa.array(row)), pa.array(number.astype(np.int32)), whole, pa.array(end - begin)]
            yield pa.RecordBatch.from_arrays([*place, *_sketches(token, begin, end, sequence)], ["doc_id", "line", "hash", "words", *_SKETCH])
            continue
        leaf = mix((end - begin).astype(np.uint64))
        for i in range(DEPTH):
            leaf = mix(leaf ^ np.where(begin + i < end, token[np.minimum(begin + i, len(token) - 1)], _U(0)))
        packed = (token >> _U(32)).astype("<u4")
        once = np.unique(whole.to_numpy(), return_index=True)[1]
        texts = [packed[a:b].tobytes() for a, b in zip(begin[once], end[once])]
        yield pa.RecordBatch.from_arrays([pa.array(signed(leaf[once])), whole.take(pa.array(once)), pa.array(texts, pa.binary())], ["leaf", "hash", "tokens"])


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines sorted by leaf to ``hash, template``, for those that join an earlier line's template.

    Keeps the templates of one leaf at a time. Lines of few tokens can't differ in any, so they are passed over.
    """
    leaf_now, before, names, heads = None, None, [], np.zeros((0, 0), np.uint32)
    for batch in batches:
        leaves, hashes, tokens = batch.column("leaf").to_numpy(), batch.column("hash").to_numpy(), batch.column("tokens")
        out: tuple[list[int], list[int]] = ([], [])
        follows = np.append(leaves[1:] == leaves[:-1], True)  # the last one may go on in the next batch
        shared = follows | np.concatenate([[leaves[0] == leaf_now], follows[:-1]]) if len(leaves) else follows[:0]
        for i in np.flatnonzero(shared).tolist():
            if hashes[i] == before:
                continue
            before, line = hashes[i], np.frombuffer(tokens[i].as_py(), np.uint32)
            if leaves[i] != leaf_now:
                leaf_now, names, heads = leaves[i], [], np.zeros((0, len(line)), np.uint32)
            if (len(line) - 1) / max(1, len(line)) < ALIKE:
                continue
            same = (heads[: len(names)] == line).mean(axis=1) if names else np.zeros(1)
            best = int(same.argmax())
            if names and same[best] >= ALIKE:
                heads[best][heads[best] != line] = 0
                out[0].append(int(hashes[i])), out[1].append(names[best])
                continue
            if len(names) == len(heads):
                heads = np.concatenate([heads, np.zeros((max(4, len(heads)), len(line)), np.uint32)])
            heads[len(names)] = line
            names.append(int(hashes[i]))
        if out[0]:
            yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64())], ["hash", "template"])


def _different_documents(lines: DataFrame) -> DataFrame:
    """``template, documents``: different documents that hold a template, for templates in at least ``DOCUMENTS`` documents.

    A document counts if none with a smaller id holds the template and shares a group of min-hashes of the rest of its text.
    """
    held = lines.groupBy("template").agg(F.count_distinct("doc_id").alias("held"))
    # rarer ones are at most half as common as any template in question
    common = held.where(F.col("held") * 2 > DOCUMENTS)
    sized = lines.join(common, "template", "left").withColumn("size", F.log2(F.coalesce("held", F.lit(1))))
    document = Window.partitionBy("doc_id")
    rest = document.orderBy("size").rangeBetween(Window.unboundedPreceding, -1)
    seen = sized.withColumns({
        "enough": F.coalesce(F.sum("words").over(rest), F.lit(0)) >= F.sum("words").over(document) * REST,
        **{name: F.min(name).over(rest) for name in _SKETCH},
    }).where(F.col("held") >= DOCUMENTS)
    groups = [F.xxhash64(*_SKETCH[i : i + EACH]) for i in range(0, len(_SKETCH), EACH)]
    sketches = F.array(*[F.when(F.col("enough"), group).otherwise(0) for group in groups])
    first = seen.select("template", "doc_id", F.posexplode(sketches).alias("i", "sketch")).groupBy("template", "i", "sketch").agg(F.min("doc_id").alias("doc_id"))
    different = first.groupBy("template", "doc_id").agg(F.count_distinct("i").alias("n")).where(F.col("n") == GROUPS)
    return different.groupBy("template").agg(F.count("*").alias("documents"))


def recurring_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line``: lines (from 0) whose template recurs in at least ``DOCUMENTS`` different documents."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    kinds = rows.mapInArrow(lambda b: _lines(b, True), "leaf long, hash long, tokens binary")
    joined = kinds.repartition("leaf").sortWithinPartitions("leaf", "hash").mapInArrow(_grow, "hash long, template long")
    places = rows.mapInArrow(lambda b: _lines(b, False), ", ".join(["doc_id long, line int, hash long, words long", *[f"{name} int" for name in _SKETCH]]))
    lines = written(places.join(joined, "hash", "left").select("doc_id", "line", F.coalesce("template", "hash").alias("template"), "words", *_SKETCH))
    recurring = _different_documents(lines).where(F.col("documents") >= DOCUMENTS).select("template")
    return lines.join(recurring, "template").select("doc_id", "line")


def without_recurring_lines(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, with recurring lines taken out of ``text``, and ``lines_removed``.

    Null texts stay null, and rows without an id stay as they are. A document that held nothing else has an
    empty text. A column of that name in ``docs`` is replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, gone in zip(batch.column("text"), batch.column("lines_removed")):
                text, out = text.as_py(), set(gone.as_py() or ())
                texts.append("\n".join(x for i, x in enumerate(text.split("\n")) if i not in out) if out else text)
                counts.append(len(out))
            new = {"text": pa.array(texts, pa.string()), "lines_removed": pa.array(counts, pa.int64())}
            yield pa.RecordBatch.from_arrays([new.get(n, c) for n, c in zip(batch.schema.names, batch.columns)], batch.schema.names)

    gone = recurring_lines(docs).groupBy("doc_id").agg(F.collect_list("line").alias("lines_removed"))
    own = [F.col(c).cast("string").alias(c) if c == "text" else F.col(c) for c in docs.columns if c != "lines_removed"]
    kept = docs.select(own)
    both = kept.join(gone, "doc_id", "left").select(*[f"`{c}`" for c in kept.columns], "lines_removed")
    schema = ", ".join(f"`{f.name}` {'long' if f.name == 'lines_removed' else f.dataType.simpleString()}" for f in both.schema)
    return both.mapInArrow(run, schema)


def boilerplate_removed(spark, folder: str) -> DataFrame:
    """All documents without the lines whose template recurs across documents."""
    return without_recurring_lines(spark.read.parquet(f"{folder}/documents.parquet"))

"""Near-duplicate documents by SimHash, with pairs found by meeting in the middle.

Two fingerprints that differ in ``radius`` bits both come within half of it of some number between them.
Every distinct fingerprint therefore stands for all its variants within half the radius, variants meet in
a shuffle, and colliding fingerprints are compared. Where the radius is odd, fingerprints with an even
number of set bits take the larger half: two fingerprints an odd distance apart always differ in that.

Variants don't travel one by one. A row stands for all variants of a fingerprint that share their leading
bits; the shuffle goes by those bits and the task that receives them writes out the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeqc.llm.common import written
from sondeqc.llm.components import components

#: Shingles whose bits are counted at once.
_BLOCK = 1 << 16
#: Variants that a task holds at once.
_VARIANTS = 1 << 22


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words.

    A to Z are lower-cased, ASCII white space parts words, repeated shingles count each time, and a text of
    fewer words than a shingle has is one shingle. A bit is set if it is set in over half of the shingles'
    XXH64 hashes (seed 42).
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(found))
    spans = list(zip(starts[: len(found) - size + 1].tolist(), ends[size - 1 :].tolist()))
    digest, counts = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for i in range(0, len(spans), _BLOCK):
        bits = b"".join([digest(joined[a:b], 42) for a, b in spans[i : i + _BLOCK]])
        counts += np.unpackbits(np.frombuffer(bits, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(spans)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every row with an id; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), shingle) for x in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _masks(bits: int, flips: int) -> np.ndarray:
    """All numbers of ``bits`` bits of which exactly ``flips`` are set."""
    return np.array([sum(1 << i for i in c) for c in combinations(range(bits), flips)], np.uint64)


def _reach(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    """Bits that each fingerprint's variants may differ in."""
    return np.where(np.bitwise_count(fingerprints) % 2 == 0, (radius + 1) // 2, radius // 2)


def _meet(prints: np.ndarray, key: int, lead: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of fingerprints that meet in a variant whose leading bits are ``key``.

    All that meet in a variant are linked to the one nearest to it, never pair by pair. A link counts only
    where the variant lies on a shortest way between the two; for any other two there is a nearer third.
    """
    tail, shift = 64 - lead, np.uint64(64 - lead)
    low = (np.uint64(1) << shift) - np.uint64(1)
    spent = np.bitwise_count((prints >> shift) ^ np.uint64(key)).astype(np.int64)
    left = _reach(prints, radius) - spent
    masks = [_masks(tail, k) for k in range((radius + 1) // 2 + 1)]
    total = sum(int((left >= k).sum()) * len(m) for k, m in enumerate(masks))
    parts, pairs = max(1, ceil(total / _VARIANTS)), []
    for part in range(parts):
        found, who, flips = [], [], []
        for k, mask in enumerate(masks):
            able = np.flatnonzero(left >= k)
            for i in range(0, len(able), max(1, _VARIANTS // len(mask))):
                some = able[i : i + max(1, _VARIANTS // len(mask))]
                made = ((prints[some] & low)[:, None] ^ mask[None, :]).ravel()
                index, used = np.repeat(some, len(mask)), np.repeat(spent[some] + k, len(mask))
                if parts > 1:
                    mine = (made * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(parts) == part
                    made, index, used = made[mine], index[mine], used[mine]
                found.append(made), who.append(index), flips.append(used)
        variant, index, used = map(np.concatenate, (found, who, flips))
        order = np.argsort(variant, kind="stable")
        variant = variant[order]
        again = variant[1:] == variant[:-1]
        met = np.concatenate([again, [False]]) | np.concatenate([[False], again])
        order, variant = order[met], variant[met]
        order = order[np.lexsort((prints[index[order]], used[order], variant))]
        index, used = index[order], used[order]
        head = np.concatenate([[True], variant[1:] != variant[:-1]]) if len(variant) else np.zeros(0, bool)
        centre = np.maximum.accumulate(np.where(head, np.arange(len(head)), 0))
        a, b, way = index[centre], index, used[centre] + used
        apart = np.bitwise_count(prints[a] ^ prints[b])
        good = ~head & (apart == way) & (apart <= radius)
        pairs.append(np.unique(np.stack([a[good], b[good]]), axis=1))
    a, b = np.concatenate(pairs, axis=1)
    return _forest(a, b, len(prints))


def _forest(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """As few of the links as keep together what they connect."""
    parent, kept = list(range(size)), []
    for i, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        while parent[y] != y:
            parent[y] = y = parent[parent[y]]
        if x != y:
            parent[max(x, y)] = min(x, y)
            kept.append(i)
    return a[kept], b[kept]


def links(nodes: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``(a, b)`` between ``node`` ids that join every two fingerprints at most ``radius`` bits apart.

    ``nodes`` has one row for each distinct ``fingerprint``. The links are real ones, as few as hold
    each group of variants together, so their number follows the nodes.
    """
    lead = max(12, round(log2(max(1, nodes.count()))) - 6)  # keeps the fingerprints that share leading bits few

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = [_masks(lead, k) for k in range((radius + 1) // 2 + 1)]
        for batch in batches:
            prints = batch.column("fingerprint").to_numpy().view(np.uint64)
            for k, mask in enumerate(masks):
                able = np.flatnonzero(_reach(prints, radius) >= k)
                for i in range(0, len(able), 4096):
                    some = able[i : i + 4096]
                    keys = ((prints[some] >> np.uint64(64 - lead))[:, None] ^ mask[None, :]).ravel().astype(np.int64)
                    took = pa.array(np.repeat(some, len(mask)))
                    yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column("fingerprint").take(took), batch.column("node").take(took)], ["key", "fingerprint", "node"])

    def meet(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        prints = group.column("fingerprint").to_numpy().view(np.uint64)
        node = group.column("node").to_numpy()
        a, b = _meet(prints, key[0].as_py(), lead, radius)
        return pa.table({"a": node[a], "b": node[b]})

    variants = nodes.select("fingerprint", "node").mapInArrow(spread, "key long, fingerprint long, node long")
    return variants.groupBy("key").applyInArrow(meet, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest id reachable over links.

    Documents are linked if their fingerprints differ in at most ``radius`` bits; those without words all have
    fingerprint 0. Rows without an id are left out; an empty table gives an empty result.
    """
    prints = written(fingerprints(docs, shingle))
    nodes = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    found = components(links(nodes, radius))
    classes = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_classes(spark, folder: str) -> DataFrame:
    """Every document's SimHash in hexadecimal and the class of near duplicates it belongs to."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle=3, radius=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")

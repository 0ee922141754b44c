"""Byte-level BPE encoding and decoding with DuckDB queries inside Spark tasks.

A task splits its texts at spaces, collects the pieces it has not met before and encodes them together: a table
with a row for each token position of each word is joined with the merge table, and every word's leftmost pair of
the lowest rank is contracted, again and again, until no pair of any word can merge. Decoding joins positions with the vocabulary
and puts the bytes together in order.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from contextlib import closing

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeqc.llm.words import chunks

#: How texts part into words before merging: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words encoded by one query, pieces that a task remembers, and the longest word that is contracted by query.
_WORDS, _REMEMBERED, _LONG = 50_000, 350_000, 200

_CONTRACT = """
with recursive state(word, tokens, done) as (
    select word, list(token order by pos), false from bytes group by word
    union all
    select word, contracted(tokens, best), best is null
    from (select * from state where not done) left join (
        select word, min((merged::bigint << 16) + pos) as best
        from (
            select word, unnest(range(1, len(tokens))) as pos, unnest(tokens[:-2]) as a, unnest(tokens[2:]) as b
            from state where not done and len(tokens) > 1
        ) join merges on pair = (a::bigint << 20) + b
        group by word
    ) using (word)
)
select tokens from state where done order by word
"""

#: Put the merged token (high bits of ``best``) in place of the two from its position on (low bits).
_MERGE = """
create temp macro contracted(tokens, best) as case when best is null then tokens
else tokens[:(best & 65535) - 1] || [(best >> 16)::int] || tokens[(best & 65535) + 2:] end
"""

_DECODE = """
select row, string_agg(piece, '' order by pos) as text
from tokens join vocabulary using (id) group by row
"""


def read_ranks(path: str) -> bytes:
    """The rank file: a line for each token, its bytes in base64 and its id. It holds a vocabulary, so its size is bounded."""
    with open(path, "rb") as file:
        return file.read()


_BEFORE_SPACE = regex.compile(r"(?<=\S)(?= )").split
_LOOSE_SPACE = regex.compile(r"\s |\0").search


class Codec:
    """Encoder and decoder of one task. ``ranks`` is the content of a rank file.

    Python workers outlive their tasks, so a codec is closed at the end instead of staying in the memory that later
    stages need.
    """

    def __init__(self, ranks: bytes):
        self.ids = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.split = regex.compile(SPLIT).findall
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}  # known earlier; what is met again moves back
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self.db.execute("set enable_progress_bar = false")
        pairs = [(self.ids[t[:i]], self.ids[t[i:]], n) for t, n in self.ids.items() for i in range(1, len(t)) if t[:i] in self.ids and t[i:] in self.ids]
        a, b, merged = np.array(pairs or np.zeros((0, 3)), np.int32).T
        self._table("merges", pair=(a.astype(np.int64) << 20) + b, merged=merged)
        self.db.execute(_MERGE)
        self._table("vocabulary", id=np.array([*self.ids.values()], np.int32), piece=[t.decode("latin-1") for t in self.ids])

    def _table(self, name: str, **columns) -> None:
        self.db.register("given", pa.table({k: pa.array(v) for k, v in columns.items()}))
        self.db.execute(f"create or replace temp table {name} as select * from given")
        self.db.unregister("given")

    def _words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Token ids of each word, as little-endian 32-bit numbers."""
        found = {w: np.array([self.ids[w]], "<u4").tobytes() for w in words if w in self.ids}
        found |= {w: np.array(self._long(w), "<u4").tobytes() for w in words if w not in found and len(w) > _LONG}
        rest = [w for w in words if w not in found]
        byte = np.array([self.ids.get(bytes([i]), -1) for i in range(256)], np.int32)
        for i in range(0, len(rest), _WORDS):
            some = rest[i : i + _WORDS]
            sizes = np.fromiter(map(len, some), np.int64, len(some))
            word = np.repeat(np.arange(len(some), dtype=np.int32), sizes)
            pos = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            self._table("bytes", word=word, pos=pos.astype(np.int32), token=byte[np.frombuffer(b"".join(some), np.uint8)])
            ids = self.db.sql(_CONTRACT).to_arrow_table().column("tokens").combine_chunks()
            flat, ends = ids.flatten().to_numpy().astype("<u4").tobytes(), (ids.offsets.to_numpy() * 4).tolist()
            found |= {w: flat[a:b] for w, a, b in zip(some, ends, ends[1:])}
        return found

    def _long(self, word: bytes) -> list[int]:
        """The same contraction for a very long word, with a heap of pairs instead of a pass over all positions for each merge."""
        token, after, before = [bytes([b]) for b in word], [*range(1, len(word)), -1], [*range(-1, len(word) - 1)]
        heap = [(self.ids[p], i, p) for i in range(len(word) - 1) if (p := word[i : i + 2]) in self.ids]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            if token[i] is None or (j := after[i]) < 0 or token[i] + token[j] != pair:
                continue
            token[i], token[j], after[i] = pair, None, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0 and (p := token[k] + token[after[k]]) in self.ids:
                    heapq.heappush(heap, (self.ids[p], k, p))
        return [self.ids[t] for t in token if t is not None]

    def _learn(self, pieces: set[str]) -> None:
        parts = {p: self.split(p) for p in pieces}
        words = {w for ws in parts.values() for w in ws} - self.known.keys()
        ids = self._words([w.encode() for w in words])
        self.known |= {w: ids[w.encode()] for w in words}
        self.known |= {p: b"".join([self.known[w] for w in ws]) for p, ws in parts.items()}

    def close(self) -> None:
        self.db.close()
        self.known, self.before = {}, {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, as little-endian 32-bit numbers.

        A word holds a space only as its first sign or among white space, so a text parts before every space that
        follows something else, and each piece can be split into words by itself.
        """
        pieces = [_BEFORE_SPACE(t) if _LOOSE_SPACE(t) else t.replace(" ", "\0 ").split("\0") for t in (t or "" for t in texts)]
        missing = (wanted := set().union(*pieces)) - self.known.keys()
        if len(self.known) + len(missing) > _REMEMBERED:
            self.before, self.known, missing = self.known, {}, wanted
        again = missing & self.before.keys()
        self.known |= {p: self.before[p] for p in again}
        if missing := missing - again:
            self._learn(missing)
        return [b"".join(map(self.known.__getitem__, p)) for p in pieces]

    def decode(self, ids: list[bytes | None]) -> list[bytes]:
        sizes = np.array([len(x or b"") // 4 for x in ids], np.int64)
        self._table("tokens", row=np.repeat(np.arange(len(ids)), sizes), pos=np.arange(sizes.sum()), id=np.frombuffer(b"".join(x or b"" for x in ids), "<u4").astype(np.int32))
        texts = dict(self.db.execute(_DECODE).fetchall())
        return [texts.get(i, "").encode("latin-1") for i in range(len(ids))]


def _coded(docs: DataFrame, ranks_file: str, decoded: bool) -> DataFrame:
    ranks = read_ranks(ranks_file)
    names = ["doc_id", "ids", "decoded"][: 2 + decoded]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(Codec(ranks)) as codec:
            for batch in chunks(batches):
                ids = codec.encode(batch.column("text").to_pylist())
                columns = [batch.column("doc_id"), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns + ([pa.array(codec.decode(ids), pa.binary())] if decoded else []), names)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, ids binary" + ", decoded binary" * decoded)


def encoded(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian 32-bit numbers, packed) of every row.

    Whole texts are encoded, without special tokens; a null text counts as empty. ``ranks_file`` is read on the
    Spark driver. A task takes about a megabyte of text at a time.
    """
    return _coded(docs, ranks_file, decoded=False)


def round_trip(docs: DataFrame, ranks_file: str) -> DataFrame:
    """As ``encoded``, with ``decoded``: the bytes that the ids stand for."""
    return _coded(docs, ranks_file, decoded=True)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(spark, folder: str) -> DataFrame:
    """Per document: number of tokens, and digests of its token ids and of what they decode to."""
    coded = round_trip(spark.read.parquet(f"{folder}/documents.parquet"), default_ranks())
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

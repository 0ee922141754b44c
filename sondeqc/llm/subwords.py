"""Token ids of many texts by a word-level tokenizer file, each distinct word encoded once per task.

The tokenizer drops white space and never merges across certain neighbours (a letter and the punctuation after it,
say), so a text's ids are those of the parts between such places, one after the other. A task keeps the ids of the
parts that it met and asks the tokenizer only for new ones.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sondeqc.llm.words import WHITE_SPACE, chunks

#: Parts whose ids a task remembers, and parts sent to the tokenizer in one text.
KNOWN, TOGETHER = 500_000, 500
#: Bytes of text encoded at once: the more, the more parts are equal.
SLICE = 1 << 22
#: Stands between parts in such a text. Parts that hold it are encoded one by one.
_MARK = "\x01"

_SPACE, _LETTER, _DIGIT, _APOSTROPHE, _SIGN, _OTHER = range(6)


def _kinds() -> np.ndarray:
    kind = np.full(256, _OTHER, np.uint8)  # bytes of characters beyond ASCII
    kind[:128] = _SIGN
    kind[ord("A") : ord("Z") + 1] = kind[ord("a") : ord("z") + 1] = _LETTER
    kind[ord("0") : ord("9") + 1] = _DIGIT
    kind[ord("'")] = _APOSTROPHE
    kind[WHITE_SPACE] = _SPACE
    return kind


def _cuts() -> np.ndarray:
    """Whether a part may end between two bytes of the given kinds.

    An apostrophe stays with the letters after it ('s, 'll) and with other signs. Characters beyond ASCII stay with
    their neighbours, which they may combine with.
    """
    cut = np.zeros((6, 6), bool)
    cut[_SPACE, :] = cut[:, _SPACE] = True
    cut[_LETTER, [_DIGIT, _APOSTROPHE, _SIGN]] = True
    cut[_DIGIT, [_LETTER, _DIGIT, _APOSTROPHE, _SIGN]] = True
    cut[_SIGN, [_LETTER, _DIGIT]] = True
    cut[_APOSTROPHE, _DIGIT] = True
    return cut


_KIND, _CUT = _kinds(), _cuts().ravel()


class Encoder:
    """Ids of texts, with a bounded memory of parts."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; more threads only take memory
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # control strings in a text are ordinary text
        self.mark = self._ids([_MARK])[0]
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, parts: list[str]) -> None:
        plain, odd = [], []
        for part in parts:
            (odd if _MARK in part else plain).append(part)
        found, lengths = [], []
        between = f" {_MARK} "
        for ids in self._ids([between.join(plain[i : i + TOGETHER]) + between for i in range(0, len(plain), TOGETHER)]):
            marks = np.flatnonzero(ids == self.mark[0])
            found.append(np.delete(ids, marks))
            lengths.append(np.diff(marks, prepend=-1) - 1)
        for ids in self._ids(odd):
            found.append(ids)
            lengths.append(np.array([len(ids)]))
        for part in plain + odd:
            self.place[part] = len(self.place)
        self.ids = np.concatenate([self.ids, *found])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(lengths))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's begin (with the total at the end)."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        if bounds[0] == bounds[-1]:
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        kind = _KIND.take(data)
        # capitals fold here to make more parts equal, unless a combining character may follow
        fold = data - np.uint8(ord("A")) < 26
        fold[:-1] &= data[1:] < 128
        data = data | (fold.view(np.uint8) << 5)
        new = np.ones(len(data), bool)
        _CUT.take(kind[:-1] * np.uint8(6) + kind[1:], out=new[1:])
        new[bounds[:-1][bounds[:-1] < len(data)]] = True
        solid = kind != _SPACE
        starts = np.flatnonzero(new & solid)
        before = np.concatenate([[0], np.cumsum(solid)])  # places among the bytes that aren't white space
        parts = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(before[starts], before[-1])), pa.py_buffer(data[solid])).dictionary_encode()
        distinct = parts.dictionary.to_pylist()
        if len(self.place) > KNOWN:
            self._forget()
        unknown = [part for part in distinct if part not in self.place]
        if unknown:
            self._learn(unknown)
        place = np.fromiter((self.place[part] for part in distinct), np.int64, len(distinct))[parts.indices.to_numpy()]
        begin, size = self.ends[place], self.ends[place + 1] - self.ends[place]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(starts, bounds)]


def encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with the ids of their column ``text`` and the bounds of each row's ids."""
    encoder = Encoder(path)
    for batch in chunks(batches, size=SLICE):
        yield batch, *encoder.encode(batch.column("text"))

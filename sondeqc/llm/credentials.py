"""Find credentials in texts: known formats, and values that would be hard to guess where a credential is named.

A value after a word like "password" may be an example ("password: changeme2024") or the real thing. What tells them
apart is how many guesses it takes: the cheapest way to put the value together from common words, dates, repeats, walks
on the keyboard and single characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log10

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeqc.llm.words import chunks

#: Kinds of finds, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "value")
#: Powers of ten of guesses from which a value counts as secret.
HARD = 10.0

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: Wider contexts: more names, "is" for a sign, and any character in the value.
_CONTEXT = re.compile(r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|private|access)[_-]?key|bearer)["']?\x20*(?:[:=]|\x20is\x20)\x20*["']?([^\s"']{8,})""", re.I | re.A)
#: The same in the prefilter's dialect: what a text must hold for the patterns above to match at all.
_MAY = {
    "assign": r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=]",
    "access": r"AKIA[A-Z0-9]{12}",
    "hex": r"[0-9a-f]{32}",
    "value": r"(?i)(pass(word|wd|phrase|code)|pwd|secret|token|credentials?|(api|private|access)[_-]?key|bearer)[\"']? *([:=]| is )",
}

#: Words common in passwords, the most common first.
COMMON = "password admin welcome letmein monkey dragon master login princess sunshine shadow football baseball superman batman trustno qwerty abc iloveyou hello freedom whatever test user guest root changeme default secret example sample demo token key pass love summer winter spring autumn monday company".split()
_RANK = {w: log10(i + 2) for i, w in enumerate(COMMON)}
_LONGEST = max(map(len, COMMON))
#: Rows of a keyboard.
KEYBOARD = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
_NEXT = {a + b for row in (*KEYBOARD, "abcdefghijklmnopqrstuvwxyz") for x in (row, row[::-1]) for a, b in zip(x, x[1:])}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/._]?(?:0[1-9]|1[0-2])(?:[-/._]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:19|20)?\d\d")


def guesses(value: str) -> float:
    """Power of ten of the guesses that the cheapest segmentation of ``value`` takes.

    A word costs its rank and a choice of capitals, a date the days of a century, a repeat its character and
    length, a keyboard walk its start and length, and any other character its alphabet. Costs multiply over
    the segments. The time grows with the length of the value.
    """
    low, n = value.lower(), len(value)
    cost = [0.0] + [float("inf")] * n
    repeat = walk = 0  # where the repeat and the walk that go on here began
    single = [log10(10 if c.isdigit() else 26 if c.isascii() and c.isalpha() else 33 if c.isascii() else 1000) for c in value]
    dates = {}
    for m in re.finditer(rf"(?=({_DATE.pattern}))", value):
        dates.setdefault(m.end(1), []).append(m.start(1))
    for i in range(1, n + 1):
        best = cost[i - 1] + single[i - 1]
        for j in range(max(0, i - _LONGEST), i):
            if (rank := _RANK.get(low[j:i])) is not None:
                best = min(best, cost[j] + rank + (0.3 if low[j:i] != value[j:i] else 0))
        for j in dates.get(i, ()):
            best = min(best, cost[j] + log10(36525))
        if i > 1 and value[i - 1] != value[i - 2]:
            repeat = i - 1
        if i > 1 and low[i - 2 : i] not in _NEXT:
            walk = i - 1
        if i - repeat > 2:
            best = min(best, cost[repeat] + single[repeat] + log10(i - repeat))
        if i - walk > 2:
            best = min(best, cost[walk] + log10(50) + log10(i - walk))
        cost[i] = best
    return cost[n]


def find(text: str, may: dict[str, bool] | None = None) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in characters) of every find, by start and kind."""
    may = may or dict.fromkeys(KINDS, True)
    spans = []
    if may["assign"]:
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if may["access"]:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    if may["hex"]:
        spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if may["value"]:
        spans += [("value", *m.span(1)) for m in _CONTEXT.finditer(text) if guesses(m[1]) >= HARD]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def credentials(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``finds``, an array of ``kind, start, end``, for every row; a null text counts as empty.

    Kinds: ``assign`` for a value put to a credential's name, ``access`` for access key ids, ``hex`` for long
    hexadecimal strings, ``value`` for hard-to-guess values where a credential is named. Finds of
    different kinds may overlap.
    """
    kind = "array<struct<kind: string, start: int, end: int>>"
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts = pc.fill_null(batch.column("text"), "")
            may = {k: pc.match_substring_regex(texts, p).to_numpy(zero_copy_only=False) for k, p in _MAY.items()}
            found: list[list[dict]] = [[] for _ in texts]
            for i in sum(may.values()).nonzero()[0].tolist():
                spans = find(texts[i].as_py(), {k: bool(v[i]) for k, v in may.items()})
                found[i] = [{"kind": k, "start": a, "end": b} for k, a, b in spans]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, arrow)], ["doc_id", "finds"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, f"doc_id long, finds {kind}")


def credential_spans(spark, folder: str) -> DataFrame:
    """Per document: numbers of finds in known formats, a digest of those, and all finds as text."""
    found = credentials(spark.read.parquet(f"{folder}/documents.parquet"))
    count = lambda kind: F.size(F.filter("finds", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    known = F.filter("finds", lambda s: s.kind != "value")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("finds")).alias("spans"))

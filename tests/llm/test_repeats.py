import random
import re

import pytest
from sondeqc.llm import repeats
from sondeqc.llm.repeats import WINDOW, without_repeats


def plain(rows):
    """Remove repeated windows by remembering every window in order."""
    seen, out = set(), {}
    for doc, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - WINDOW + 1):
            window = tuple(words[i : i + WINDOW])
            if window in seen:
                gone.update(range(i, i + WINDOW))
            seen.add(window)
        out[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


@pytest.fixture
def rows():
    draw = random.Random(3)
    common = [[f"c{draw.randrange(9000)}" for _ in range(n)] for n in (19, 20, 21, 45, 130)]
    rows = [(1, None), (2, ""), (5, "one two"), (None, "no id"), (8, "la " * 90), (9, "la " * 25 + "li " + "la " * 40), (10, "a b " * 60)]
    for i in range(60):
        words = [f"w{draw.randrange(40 if i % 3 else 3000)}" for _ in range(draw.randrange(150))]
        for passage in draw.choices(common, k=draw.randrange(4)):
            at = draw.randrange(len(words) + 1)
            passage = list(passage)
            if draw.random() < 0.3:
                passage[draw.randrange(len(passage))] = "edited"
            words[at:at] = passage
        rows.append((100 - i, draw.choice([" ", "\n", "\t "]).join(words)))
    rows += [(300 + i, rows[20 + i % 3][1]) for i in range(9)]
    return rows


def test_removes_what_the_plain_method_removes(corpus, rows):
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in without_repeats(corpus(rows).selectExpr("*", "0 as start")).collect()}
    assert found == plain(rows)


def test_batch_borders_make_no_difference(spark, corpus, rows):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in without_repeats(corpus(rows).repartition(5)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == plain(rows)


def test_sources_hold_the_same_words(corpus, rows):
    texts = {d: (t or "").split() for d, t in rows if d is not None}
    spans = repeats.repeated_windows(corpus(rows)).collect()
    assert spans
    for s in spans:
        size = s.n + WINDOW - 1
        assert texts[s.doc_id][s.start : s.start + size] == texts[s.source_id][s.source_start : s.source_start + size]
        assert (s.source_id, s.source_start) < (s.doc_id, s.start)


def test_empty_table(corpus):
    assert without_repeats(corpus([])).count() == 0

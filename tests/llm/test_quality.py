import random

import numpy as np
from sondeqc.llm.quality import INSULTS, estimate, good_documents


def test_accuracies_come_from_overlaps():
    draw = np.random.default_rng(1)
    truth = draw.random(20000) < 0.3
    right = np.array([0.95, 0.8, 0.7, 0.9])
    votes = np.where(draw.random((20000, 4)) < right, truth[:, None], ~truth[:, None]).astype(int)
    votes[draw.random((20000, 4)) < 0.4] = -1
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    accuracy, chance = estimate(patterns, counts)
    assert np.abs(accuracy - right).max() < 0.03
    assert chance[(patterns == [1, 1, 1, 1]).all(axis=1)] > 0.99


def test_rejects_poor_and_abusive_texts_that_carry_no_note(spark, corpus):
    draw = random.Random(7)
    vocabulary = [f"{a}{b}{c}" for a in ("ar", "bel", "cor", "dun") for b in ("in", "os", "ta") for c in ("", "e", "ly", "ment")]
    rows, notes, good = [], [], set()
    for i in range(900):
        words = draw.choices(vocabulary, k=draw.randint(30, 120))
        if i % 9 == 0:  # made-up junk and abuse
            words = [w + draw.choice(["###", "$$$", "***"]) for w in words]
        elif i % 9 == 1:
            words[::6] = draw.choices(INSULTS[0] + INSULTS[1], k=len(words[::6]))
        else:
            good.add(i)
        rows.append((i, " ".join(words)))
        if i % 2:
            notes.append((i, int(i % 9 != 0), int(i % 9 == 1)))
    labels = spark.createDataFrame(notes + [(5000, None, None), notes[0]], "doc_id long, quality int, toxic int")
    docs = corpus([*rows, (None, "no id"), (2000, None), (2001, "")]).selectExpr("*", "'x' as poor", "1 as signs")
    kept = {r.doc_id for r in good_documents(docs, labels).collect()}
    assert len(kept & good) > 0.99 * len(good)
    assert len(kept & set(range(900)) - good) < 10
    assert {2000, 2001} <= kept
    for few in (0, 8):  # a handful of notes, all of good documents, doesn't silence the other labellers
        left = {r.doc_id for r in good_documents(docs, labels.where("quality = 1 and toxic = 0").limit(few)).collect()}
        assert len(left & good) > 0.99 * len(good) and len(left & set(range(900)) - good) < 50


def test_empty_table(spark, corpus):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert good_documents(corpus([]), labels).count() == 0

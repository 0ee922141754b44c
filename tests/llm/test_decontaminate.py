import random

import numpy as np
import pytest
from sondeqc.llm.decontaminate import align, leaks


def plain_score(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (1 if x == y else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
    return max(map(max, table))


def test_alignment_scores_equal_the_plain_table():
    draw = random.Random(5)
    pairs = [([draw.randrange(6) for _ in range(draw.randrange(30))], [draw.randrange(6) for _ in range(draw.randrange(50))]) for _ in range(80)]
    score, _ = align([np.array(a, int) for a, _ in pairs], [np.array(b, int) for _, b in pairs])
    assert score.tolist() == [plain_score(a, b) for a, b in pairs]


@pytest.fixture
def text():
    draw = random.Random(6)
    return lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]


def test_finds_exact_and_edited_copies_only(spark, corpus, text):
    items = [(i, " ".join(text(40))) for i in range(8)] + [(50, None), (51, "two words"), (52, "")]
    items.append((60, items[0][1]))
    rows, expected = [(1, None), (2, ""), (None, items[1][1])], set()
    for i in range(60):
        words, item = text(200), items[i % 8]
        copy = item[1].split()
        if i % 4 == 1:  # every sixth word replaced, one missing, one added
            copy[::6] = text(len(copy[::6]))
            copy = copy[:9] + copy[10:20] + ["more"] + copy[20:]
        if i % 4 == 2:  # a short quotation is no leak
            copy = copy[:9]
        if i % 4 != 3:
            words[70:70] = copy
        if i % 4 < 2:
            expected.add((100 + i, item[0]))
            if item[0] == 0:
                expected.add((100 + i, 60))
        rows.append((100 + i, ", ".join(words).upper()))
    bench = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 as doc_id")
    found = leaks(corpus(rows).selectExpr("*", "2 as item_id"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert {r.similarity for r in found if (r.doc_id - 100) % 4 == 0} == {1.0}
    assert {r.end_word for r in found if (r.doc_id - 100) % 4 == 0} == {110}


def test_empty_tables(spark, corpus):
    bench = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    assert leaks(corpus([]), bench).count() == 0
    assert leaks(corpus([(1, "one two three four five six")]), bench.limit(0)).count() == 0

import random

from sondeqc.llm import neighbours


def test_results_equal_those_of_trying_every_pair(spark, monkeypatch):
    for name, size in (("QUERY_BLOCK", 20), ("BLOCK", 70), ("TILE", 25)):
        monkeypatch.setattr(neighbours, name, size)
    draw = random.Random(4)
    rows = [(i, [draw.gauss(0, 1) * (i % 7 + 1) for _ in range(8)]) for i in range(200)]
    rows += [(200 + i, rows[i % 5][1]) for i in range(60)]  # ties
    rows += [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [None] * 8), (304, [float("inf")] * 8), (305, [1.0, 2.0]), (306, [])]
    frame = spark.createDataFrame(rows, "id long, vector array<double>").selectExpr("*", "1 as size", "2 as block")
    found = {}
    for r in neighbours.nearest(frame.where("id % 3 = 0"), frame, 6).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.id, round(r.score, 9)))
    expected = {}
    for q, v in rows[:260]:
        if q % 3 == 0:
            scores = [(-round(sum(a * b for a, b in zip(v, w)), 9), i) for i, w in rows[:260] if i != q]
            expected[q] = [(i, -s) for s, i in sorted(scores)[:6]]
    assert found == expected


def test_few_candidates_and_empty_tables(spark):
    frame = spark.createDataFrame([(1, [1.0]), (2, [2.0])], "id long, vector array<double>")
    assert [(r.query_id, r.rank, r.id, r.score) for r in neighbours.nearest(frame.where("id = 1"), frame).collect()] == [(1, 1, 2, 2.0)]
    assert neighbours.nearest(frame.limit(0), frame).count() == 0
    assert neighbours.nearest(frame, frame.limit(0)).count() == 0

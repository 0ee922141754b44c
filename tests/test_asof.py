"""As-of matching of audits and checks, on worked cases and against a brute-force model."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import K_FIELDS, KEY, at, readings_df
from sondeqc.operators.asof import neighbors
from sondeqc.operators.audits import match_audits
from sondeqc.operators.checks import match_checks

ROLE_SCHEMA = T.StructType(K_FIELDS + [T.StructField("row_no", T.LongType()),
                                       T.StructField("audit_ts", T.TimestampNTZType()),
                                       T.StructField("role", T.StringType()), T.StructField("comment", T.StringType())])


def _match(spark, audit_ts, role, comment=None):
    r = readings_df(spark, [at(10, 0), at(10, 10), at(10, 20)])
    roles = spark.createDataFrame([(*KEY, 1, audit_ts, role, comment)], ROLE_SCHEMA)
    return match_audits(roles, r).select("matched_ts").first()[0]


@pytest.mark.parametrize("role,comment,expected", [
    ("deploy", None, at(10, 10)), ("retrieve", None, at(10, 10)), ("middle", None, at(10, 10)),
    ("middle", "Before cleaning", at(10, 0)), ("middle", "FINAL AUDIT", at(10, 20)),
])
def test_audit_at_a_reading(spark, role, comment, expected):
    assert _match(spark, at(10, 10), role, comment) == expected


def test_nearest_takes_the_earlier_on_a_tie(spark):
    assert _match(spark, at(10, 5), "middle") == at(10, 0)


def test_check_before_logging_lands_on_first_reading(spark):
    r = readings_df(spark, [at(10, 0), at(10, 10)])
    schema = T.StructType(K_FIELDS + [T.StructField("row_no", T.LongType()),
                                      T.StructField("check_ts", T.TimestampNTZType())])
    checks = spark.createDataFrame([(*KEY, 1, at(8, 0)), (*KEY, 2, at(12, 0))], schema)
    got = {row.row_no: row.pos for row in match_checks(checks, r).collect()}
    assert got == {1: 1, 2: 2}


def _brute(readings, t):
    """Reference model: neighbor (pos, ts) by scanning every reading; lowest pos among equal instants."""
    def first_at(ts):
        return min(p for p, x in readings if x == ts)
    le = [x for _, x in readings if x <= t]
    lt = [x for _, x in readings if x < t]
    ge = [x for _, x in readings if x >= t]
    gt = [x for _, x in readings if x > t]

    def pick(xs, f):
        return (first_at(f(xs)), f(xs)) if xs else None
    return {"prev_le": pick(le, max), "prev_lt": pick(lt, max), "next_ge": pick(ge, min), "next_gt": pick(gt, min)}


@pytest.mark.parametrize("bucket_seconds", [600, 1200, 86400])
def test_neighbors_match_brute_force(spark, bucket_seconds):
    """Probes and repeated readings lie on the edges of the stretches, too, and some stretches are empty."""
    rnd = random.Random(7)
    base = datetime(2024, 6, 1)
    times = sorted(base + timedelta(minutes=rnd.choice([0, 10, 10, 20, 30, 30, 30, 50])) for _ in range(12))
    r = readings_df(spark, times)
    probes_t = [base + timedelta(minutes=m) for m in (-5, 0, 5, 10, 30, 45, 50, 70)]
    schema = T.StructType(K_FIELDS + [T.StructField("pid", T.LongType()), T.StructField("t", T.TimestampNTZType())])
    probes = spark.createDataFrame([(*KEY, i, t) for i, t in enumerate(probes_t)], schema)
    got = {int(row.pid): row for row in neighbors(r, probes, "pid", "t", bucket_seconds).collect()}
    readings = list(enumerate(times, start=1))
    for i, t in enumerate(probes_t):
        want = _brute(readings, t)
        for side, w in want.items():
            g = got[i][side]
            assert (None if g is None else (g["pos"], g["ts"])) == w, (t, side)


def test_probe_of_series_without_readings_gets_nulls(spark):
    r = readings_df(spark, [at(10, 0)])
    schema = T.StructType(K_FIELDS + [T.StructField("pid", T.LongType()), T.StructField("t", T.TimestampNTZType())])
    probes = spark.createDataFrame([("S9", "L9", "TEMP", 1, at(10, 0))], schema)
    row = neighbors(r, probes, "pid", "t").first()
    assert row.prev_le is None and row.next_ge is None
    assert neighbors(r, probes, "pid", "t").where(F.col("pid") == "1").count() == 1


def test_ends_of_stretches_are_found_without_sorting(spark, capsys):
    schema = T.StructType(K_FIELDS + [T.StructField("pid", T.LongType()), T.StructField("t", T.TimestampNTZType())])
    neighbors(readings_df(spark, [at(10, 0)]), spark.createDataFrame([(*KEY, 1, at(10, 0))], schema), "pid", "t").explain()
    assert "functions=[min(" in (plan := capsys.readouterr().out)
    assert not [line for line in plan.splitlines() if "SortAggregate" in line and "min(" in line]

"""Spreading anchor grades over readings, on the worked seven-reading cases."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import K_FIELDS, KEY, readings_df
from sondeqc.operators.spread import audit_anchors, check_anchors, spread_grades


def _readings(spark):
    return readings_df(spark, [datetime(2024, 6, 1, i) for i in range(7)])


def _audits(spark, anchors):
    schema = T.StructType(K_FIELDS + [T.StructField("row_no", T.LongType()), T.StructField("pos", T.LongType()),
                                      T.StructField("audit_ts", T.TimestampNTZType()),
                                      T.StructField("grade", T.StringType())])
    rows = [(*KEY, i, p, datetime(2024, 6, 1, p - 1), g) for i, (p, g) in enumerate(anchors)]
    return spark.createDataFrame(rows, schema)


def _checks(spark, anchors):
    schema = T.StructType(K_FIELDS + [T.StructField("pos", T.LongType()), T.StructField("grade", T.StringType()),
                                      T.StructField("n_checks", T.LongType())])
    return spark.createDataFrame([(*KEY, p, g, 1) for p, g in anchors], schema)


def _grades(df, col):
    return "".join(r[col] for r in df.orderBy("pos").select(col).collect())


@pytest.mark.parametrize("bucket", [1, 2, 100])
@pytest.mark.parametrize("anchors,expected", [
    ([(1, "A"), (4, "B"), (7, "A")], "BBBBBBA"),
    ([(2, "A"), (4, "C"), (6, "E")], "ECCEEEE"),
    ([(1, "A"), (2, "A"), (6, "B")], "EBBBBBE"),
    ([(1, "A"), (5, "A"), (6, "A")], "AAAAAEE"),
])
def test_audit_spreading(spark, anchors, expected, bucket):
    out = spread_grades(_readings(spark), audit_anchors(_audits(spark, anchors)), None, bucket)
    assert _grades(out, "audit_grade") == expected


def test_audits_sharing_a_position_keep_the_latest_grade(spark):
    # two audits on reading 1 (earliest A, latest C), then one on reading 2
    out = spread_grades(_readings(spark), audit_anchors(_audits(spark, [(1, "A"), (1, "C"), (2, "A")])), None)
    assert _grades(out, "audit_grade")[0] == "C"


@pytest.mark.parametrize("bucket", [2, 100])
@pytest.mark.parametrize("anchors,expected", [
    ([(1, "A"), (4, "B"), (7, "A")], "BBBBBBA"),
    ([(2, "A"), (4, "C"), (6, "E")], "ECCEEEE"),
    ([(1, "A"), (2, "A"), (6, "B")], "ABBBBBE"),
    ([(1, "A"), (5, "A"), (6, "A")], "AAAAAAE"),
    ([(3, "A")], "BBABBBB"),
    ([(3, "C")], "CCCCCCC"),
    ([], "EEEEEEE"),
])
def test_check_spreading(spark, anchors, expected, bucket):
    checks = _checks(spark, anchors)
    out = spread_grades(_readings(spark), None, check_anchors(checks), bucket)
    assert _grades(out, "check_grade") == expected


def test_spreading_keeps_every_reading(spark):
    r = _readings(spark)
    out = spread_grades(r, audit_anchors(_audits(spark, [(2, "A"), (5, "B")])),
                        check_anchors(_checks(spark, [(3, "A")])))
    assert out.count() == r.count()
    assert out.where(F.col("audit_grade").isNull() | F.col("check_grade").isNull()).count() == 0


def test_readings_are_not_sorted_to_find_their_grades(spark):
    out = spread_grades(_readings(spark), audit_anchors(_audits(spark, [(2, "A"), (5, "B")])), check_anchors(_checks(spark, [(3, "A")])))
    plan = out._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ShuffledHashJoin") == 1 and "SortMergeJoin" not in plan

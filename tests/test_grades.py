"""Grade rules, statistics helpers and conversions on worked cases."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import K_FIELDS, KEY
from sondeqc.functions import apply_submitted, combine_audit_check, ladder
from sondeqc.operators.checks import grade_checks
from sondeqc.operators.readings import fahrenheit_to_celsius
from sondeqc.operators.stats import daily_stats, deployment_stats


def _pairs(spark, pairs):
    return spark.createDataFrame(pairs, "a string, b string")


def test_combine_grades(spark):
    df = _pairs(spark, [("A", "A"), ("A", "B"), ("A", "C"), ("A", "E"), ("B", "E"), ("C", "E"), ("E", "E"),
                        (None, None)])
    got = [r[0] for r in df.select(combine_audit_check("a", "b")).collect()]
    assert got == ["A", "B", "C", "B", "B", "C", "E", "E"]


def test_submitted_grade_only_worsens(spark):
    df = _pairs(spark, [("A", "C"), ("C", "B"), ("C", "D"), ("E", "C"), (None, "C"), ("A", None)])
    assert [r[0] for r in df.select(apply_submitted("a", "b")).collect()] == ["C", "C", "D", "E", None, "A"]


def test_ladder_limits_are_strict(spark):
    df = spark.createDataFrame([(0.25,), (0.5,), (1.0,), (None,), (float("inf"),)], "d double")
    got = [r[0] for r in df.select(ladder("d", F.lit(0.5), F.lit(1.0))).collect()]
    assert got == ["A", "B", "C", "E", "C"]


def test_fahrenheit_floor_rule(spark):
    df = spark.createDataFrame([(32.0,), (50.0,), (70.0,), (31.0,), (33.8,), (None,)], "f double")
    got = [r[0] for r in df.select(fahrenheit_to_celsius("f")).collect()]
    assert got[:5] == pytest.approx([0.0, 10.0, 21.11, -0.56, 0.99])
    assert got[5] is None


def test_relative_check_grades(spark):
    schema = "parameter string, expected_result double, logger_result double"
    checks = spark.createDataFrame([("COND", 0.0, 0.5), ("COND", 100.0, 108.0), ("TEMP", 20.0, 20.5),
                                    ("COND", 100.0, None)], schema)
    crit = spark.createDataFrame([("COND", 0.07, 0.1), ("TEMP", 0.3, 0.9)], "parameter string, acc_A double, acc_B double")
    got = [r.grade for r in grade_checks(checks, crit).collect()]
    assert got == ["A", "B", "B", "E"]


def _hourly(spark, rows):
    schema = T.StructType(K_FIELDS + [
        T.StructField("station_id", T.StringType()), T.StructField("date", T.DateType()),
        T.StructField("hour", T.IntegerType()), T.StructField("first_ts", T.TimestampNTZType()),
        T.StructField("last_ts", T.TimestampNTZType()), T.StructField("n", T.LongType()),
        T.StructField("mean", T.DoubleType()), T.StructField("min", T.DoubleType()),
        T.StructField("max", T.DoubleType()), T.StructField("grade", T.StringType()),
        T.StructField("comment", T.StringType())])
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("hours,worst,expected", [(23, "A", "A"), (22, "A", "B"), (21, "E", "E"), (20, "A", "C"),
                                                   (20, "E", "C")])
def test_completeness_grade(spark, hours, worst, expected):
    d = datetime(2024, 6, 1).date()
    rows = [(*KEY, "X", d, h, datetime(2024, 6, 1, h), datetime(2024, 6, 1, h, 45), 4, 1.0, 0.5, 1.5,
             worst if h == 0 else "A", None) for h in range(hours)]
    out = daily_stats(_hourly(spark, rows)).first()
    assert out.grade == expected
    assert (out.comment is None) == (hours >= 23)


def test_daily_comment_merge(spark):
    d = datetime(2024, 6, 1).date()
    rows = [(*KEY, "X", d, h, datetime(2024, 6, 1, h), datetime(2024, 6, 1, h), 1, 1.0, 1.0, 1.0, "A",
             "x, y" if h == 0 else ("y" if h == 1 else None)) for h in range(23)]
    assert daily_stats(_hourly(spark, rows)).first().comment == "x; y"


def _graded(spark, values, grades=None):
    grades = grades or ["A"] * len(values)
    schema = T.StructType(K_FIELDS + [T.StructField("station_id", T.StringType()),
                                      T.StructField("ts", T.TimestampNTZType()),
                                      T.StructField("value", T.DoubleType()), T.StructField("grade", T.StringType())])
    rows = [(*KEY, "X", datetime(2024, 6, 1, i), v, g) for i, (v, g) in enumerate(zip(values, grades))]
    return spark.createDataFrame(rows, schema)


def test_percentiles_are_linear(spark):
    row = deployment_stats(_graded(spark, [1.0, 2.0, 4.0, 10.0])).first()
    assert (row.p05, row.p25, row.p50, row.p95) == pytest.approx((1.15, 1.75, 3.0, 9.1))


@pytest.mark.parametrize("values,expected", [([2.0, 8.0], 4.0), ([0.0, 8.0], 0.0), ([-1.0, 2.0, 8.0], 4.0)])
def test_geometric_mean(spark, values, expected):
    assert deployment_stats(_graded(spark, values)).first().geo_mean == pytest.approx(expected)


def test_invalid_grades_are_left_out_of_statistics(spark):
    row = deployment_stats(_graded(spark, [1.0, 100.0, 3.0, 5.0], ["A", "C", "E", "D"])).first()
    assert (row.valid_count, row.result_count, row.max) == (2, 4, 3.0)
    assert row.pct_a == pytest.approx(25.0)

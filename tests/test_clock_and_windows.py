"""Logger clock correction, zone labels and moving windows on worked cases."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import K_FIELDS, KEY
from sondeqc.functions import zone_label
from sondeqc.operators.readings import fix_logger_clock
from sondeqc.operators.stats import seven_day_mean_max


def _wall(spark, times):
    schema = T.StructType(K_FIELDS + [T.StructField("seq", T.LongType()), T.StructField("wall_ts", T.TimestampNTZType()),
                                      T.StructField("value", T.DoubleType()),
                                      T.StructField("submitted_grade", T.StringType())])
    return spark.createDataFrame([(*KEY, i, t, 1.0, None) for i, t in enumerate(times)], schema)


@pytest.mark.parametrize("first,later,utc", [
    (datetime(2024, 11, 2, 12), datetime(2024, 11, 3, 3), datetime(2024, 11, 3, 10)),
    (datetime(2024, 3, 9, 12), datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 10, 30)),
])
def test_one_offset_per_series(spark, first, later, utc):
    out = {r.seq: r for r in fix_logger_clock(_wall(spark, [first, later])).collect()}
    assert out[1].ts == utc
    assert out[1].clock_change


def test_positions_follow_time_then_source_order(spark):
    t = datetime(2024, 6, 1, 10)
    df = _wall(spark, [t + timedelta(minutes=15), t, t])
    pos = {r.seq: r.pos for r in fix_logger_clock(df).collect()}
    assert pos == {1: 1, 2: 2, 0: 3}


@pytest.mark.parametrize("bucket_seconds", [900, 1800, 86400])
def test_positions_go_on_across_stretches_of_time(spark, bucket_seconds):
    t = datetime(2024, 6, 1, 10)
    minutes = [0, 15, 15, 15, 30, 300, 299, 301, 301, 15]
    df = fix_logger_clock(_wall(spark, [t + timedelta(minutes=m) for m in minutes]), bucket_seconds=bucket_seconds)
    order = sorted(range(len(minutes)), key=lambda i: (minutes[i], i))
    found = df.orderBy("pos").collect()
    assert [(r.pos, r.seq) for r in found] == [(n, i) for n, i in enumerate(order, 1)]
    assert [r.seq for r in found if r.first_at_ts] == [0, 1, 4, 6, 5, 7]


def test_each_delivery_has_its_own_offset(spark):
    """A file begun in winter keeps standard time when read on into summer; one begun in summer doesn't."""
    wall = _wall(spark, [datetime(2024, 3, 1, 12), datetime(2024, 4, 1, 11), datetime(2024, 4, 1, 12)])
    df = wall.withColumn("file", F.when(F.col("seq") < 2, "a").otherwise("b"))
    found = fix_logger_clock(df, delivery="file").orderBy("pos").collect()
    assert [(r.seq, r.ts.hour, r.offset_hours) for r in found] == [(0, 20, -8), (1, 19, -8), (2, 19, -7)]
    assert [r.first_at_ts for r in found] == [True, True, False]


def test_clock_changes_are_sought_by_stretch_not_by_reading(spark, capsys):
    fix_logger_clock(_wall(spark, [datetime(2024, 6, 1)])).explain(True)
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert plan.index("row_number") < plan.index("exists(")  # a plan lists its last step first


def test_zone_labels_ignore_the_session_zone(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 15, 12),), (datetime(2024, 7, 15, 12),), (None,)],
                               "ts timestamp_ntz")
    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert [r[0] for r in df.select(zone_label("ts")).collect()] == ["PST", "PDT", None]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _daily(spark, days, grades=None, absent=()):
    schema = T.StructType(K_FIELDS + [T.StructField("date", T.DateType()),
                                      T.StructField("first_ts", T.TimestampNTZType()),
                                      T.StructField("last_ts", T.TimestampNTZType()),
                                      T.StructField("max", T.DoubleType()), T.StructField("min", T.DoubleType()),
                                      T.StructField("grade", T.StringType())])
    grades = grades or {}
    rows = []
    for d in range(1, days + 1):
        if d in absent:
            continue
        day = date(2024, 6, d)
        rows.append((*KEY, day, datetime(2024, 6, d, 0), datetime(2024, 6, d, 23, 45), float(d), 0.0,
                     grades.get(d, "A")))
    return spark.createDataFrame(rows, schema)


def _ma(spark, **kw):
    out = seven_day_mean_max(_daily(spark, **kw))
    return {r.date.day: r.moving_avg for r in out.collect()}


def test_seven_day_mean_of_maxima(spark):
    assert _ma(spark, days=7)[7] == pytest.approx(4.0)


def test_one_c_day_is_skipped(spark):
    assert _ma(spark, days=7, grades={1: "C"})[7] == pytest.approx(4.5)


def test_two_c_days_void_the_window(spark):
    assert _ma(spark, days=7, grades={1: "C", 2: "C"})[7] is None


def test_absent_day_voids_windows_spanning_it(spark):
    got = _ma(spark, days=8, absent=(4,))
    assert all(v is None for v in got.values())

"""Hourly and deployment statistics: readings are combined by hash, whatever texts they carry."""

from datetime import datetime

from sondeqc.operators.stats import deployment_stats, hourly_stats

SCHEMA = ("submission_id string, logger_id string, parameter string, station_id string, seq long, ts timestamp_ntz, value double, "
          "grade string, comment string")


def _graded(spark):
    at = [datetime(2024, 6, 1, 12, m) for m in (0, 15, 15, 30, 45)]
    rows = [(3, at[0], 4.0, "A", None), (5, at[1], 9.0, "B", "later"), (4, at[2], 1.0, "A", "sooner"), (6, at[3], 50.0, "D", "later"),
            (7, at[4], 7.0, "C", "left out")]
    return spark.createDataFrame([("1", "L", "TEMP", "S", *r) for r in rows], SCHEMA)


def _first_aggregate(df):
    lines = df._jdf.queryExecution().sparkPlan().toString().splitlines()
    return [line for line in lines if "Aggregate" in line][-1]


def test_an_hour_of_readings_with_different_texts(spark):
    out = hourly_stats(_graded(spark))
    row = out.collect()[0]
    assert (row.n, row.min, row.max, row.grade, row.comment) == (4, 1.0, 9.0, "D", "sooner, later")
    assert abs(row["mean"] - 14 / 3) < 1e-12 and (row.first_ts.minute, row.last_ts.minute) == (0, 30)
    assert " HashAggregate" in _first_aggregate(out)


def test_a_deployment_of_readings_with_different_texts(spark):
    out = deployment_stats(_graded(spark))
    row = out.collect()[0]
    assert (row.result_count, row.valid_count, row.day_count, row.station_id, row.pct_a) == (5, 3, 1, "S", 40.0)
    assert abs(row.geo_mean - 36 ** (1 / 3)) < 1e-12 and row.p50 == 4.0
    assert " HashAggregate" in out._jdf.queryExecution().sparkPlan().toString()

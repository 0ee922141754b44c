"""Station records, proposed limits, drift adjustment and nearby points, each on a few rows."""

import random
from datetime import date, datetime

import pytest
from sondeqc.operators.records import derive_anomaly_limits, merge_station_record


def test_each_hour_comes_whole_from_the_best_series(spark):
    day = date(2024, 6, 1)
    schema = "station_id string, parameter string, date date, hour int, submission_id string, logger_id string, n long, mean double, min double, max double, grade string"
    rows = [
        ("S", "TEMP", day, 1, "2", "L", 4, 10.0, 9.0, 11.0, "B"), ("S", "TEMP", day, 1, "1", "L", 9, 12.5, 1.0, 99.0, "E"),
        ("S", "TEMP", day, 2, "2", "L", 4, 10.0, 9.0, 11.0, "A"), ("S", "TEMP", day, 2, "10", "L", 4, 10.5, 9.0, 11.0, "A"),
        ("S", "TEMP", day, 3, "2", "L", 3, 10.0, 9.0, 11.0, "A"), ("S", "TEMP", day, 3, "3", "L", 4, None, None, None, "A"),
        (None, "TEMP", day, 3, "4", "L", 4, 1.0, 1.0, 1.0, "A"),
    ]
    found = {r.hour: (r.submission_id, r.n, r["max"], r.grade, r.sources, r.spread) for r in merge_station_record(spark.createDataFrame(rows, schema)).collect()}
    assert found == {1: ("2", 4, 11.0, "B", 2, 2.5), 2: ("10", 4, 11.0, "A", 2, 0.5), 3: ("2", 3, 11.0, "A", 1, 0.0)}


def test_limits_come_from_well_graded_days(spark):
    days = [("TEMP", "A", float(i), 10.0 + i, 5.0, 7.0 + i) for i in range(101)] + [("TEMP", "C", 1e9, 1e9, -1e9, 0.0), ("PH", "B", None, 8.0, 7.0, 7.5)]
    daily = spark.createDataFrame(days, "parameter string, grade string, delta double, max double, min double, mean double")
    criteria = spark.createDataFrame([("TEMP", 90.0, None, 5.0, None, None)], "parameter string, AnomDiel double, AnomMax double, AnomMin double, AnomMnL double, AnomMnH double")
    found = {r.parameter: tuple(r)[1:] for r in derive_anomaly_limits(daily, criteria).collect()}
    assert found["TEMP"] == pytest.approx((101, 99.0, 109.0, 5.0, 8.0, 106.0, 10))
    assert found["PH"] == (1, None, 8.0, 7.0, 7.5, 7.5, 0)


AT = datetime(2024, 6, 1)

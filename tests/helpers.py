from datetime import datetime, timedelta

from pyspark.sql import types as T

K_FIELDS = [T.StructField("submission_id", T.StringType()), T.StructField("logger_id", T.StringType()),
            T.StructField("parameter", T.StringType())]
KEY = ("S1", "L1", "TEMP")


def readings_df(spark, times, values=None, key=KEY, first_at_ts=True):
    """Readings of one series at the given instants, positions 1..n in order."""
    values = values or [float(i) for i in range(len(times))]
    rows = []
    prev = None
    for i, (t, v) in enumerate(zip(times, values), start=1):
        rows.append((*key, i, t, v, i, t != prev))
        prev = t
    schema = T.StructType(K_FIELDS + [T.StructField("seq", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
                                      T.StructField("value", T.DoubleType()), T.StructField("pos", T.LongType()),
                                      T.StructField("first_at_ts", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def at(h, m, day=1):
    return datetime(2024, 6, day, h, m)


def quarter_hours(start, n):
    return [start + timedelta(minutes=15 * i) for i in range(n)]

"""Raw daily statistics of every reading and the daily anomaly flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sondeqc.functions import DEFAULT_ZONE, civil_date
from sondeqc.operators.readings import K

ANOMALY_LIMITS = ["AnomDiel", "AnomMax", "AnomMin", "AnomMnL", "AnomMnH"]


def readings_by_day(readings: DataFrame) -> DataFrame:
    """Per series and civil ``date`` with readings: their count, extremes, mean and range, first position, first and last instant."""
    found = readings.groupBy(*K, "date").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("daily_min"), F.avg("value").alias("daily_mean"),
        F.max("value").alias("daily_max"), F.min("pos").alias("first_pos"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return found.withColumn("daily_range", F.col("daily_max") - F.col("daily_min"))


def raw_daily_stats(readings: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Min, mean, max and range of all readings per series and civil date, over a gap-free calendar.

    Days between the first and last reading date without readings have
    ``n = 0`` and null statistics.
    """
    d = readings.withColumn("date", civil_date("ts", zone))
    stats = d.groupBy(*K, "date").agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("daily_min"),
                                      F.avg("value").alias("daily_mean"), F.max("value").alias("daily_max"))
    span = stats.groupBy(*K).agg(F.min("date").alias("_d0"), F.max("date").alias("_d1"))
    calendar = span.select(*K, F.explode(F.sequence("_d0", "_d1")).alias("date"))
    out = calendar.join(stats, K + ["date"], "left")
    return out.select(*K, "date", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "daily_min", "daily_mean",
                      "daily_max", (F.col("daily_max") - F.col("daily_min")).alias("daily_range"))


def anomaly_expr(limits_prefix: str = "") -> Column:
    """Three-valued OR of the five daily tests; a null limit or statistic makes its test null."""
    def lim(name):
        return F.col(f"{limits_prefix}{name}")
    return ((F.col("daily_range") > lim("AnomDiel")) | (F.col("daily_max") > lim("AnomMax"))
            | (F.col("daily_min") < lim("AnomMin")) | (F.col("daily_mean") < lim("AnomMnL"))
            | (F.col("daily_mean") > lim("AnomMnH")))


def flag_anomalies(daily: DataFrame, criteria: DataFrame) -> DataFrame:
    """Anomaly flag per day row (``daily_*`` columns) from the parameter's anomaly limits."""
    crit = criteria.select("parameter", *ANOMALY_LIMITS)
    df = daily.join(crit, "parameter", "left")
    flag = F.when(F.col("n") == 0, F.lit(None).cast("boolean")).otherwise(anomaly_expr()) \
        if "n" in daily.columns else anomaly_expr()
    return df.withColumn("anomaly", flag).drop(*ANOMALY_LIMITS)

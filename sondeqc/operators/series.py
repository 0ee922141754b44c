"""Series bookkeeping: which series exist, which can be graded, and why others cannot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeqc.operators.readings import K


def list_series(audits: DataFrame, readings: DataFrame) -> DataFrame:
    """Distinct audited series with their audit count and whether readings exist.

    A parameter never audited is not listed and never graded.
    """
    s = audits.groupBy(*K).agg(F.count(F.lit(1)).alias("n_audits"))
    have = readings.select(*K).distinct().withColumn("has_readings", F.lit(True))
    return s.join(have, K, "left").withColumn("has_readings", F.coalesce("has_readings", F.lit(False)))


def missing_loggers(audits: DataFrame, readings: DataFrame, csv_readings: DataFrame | None = None) -> DataFrame:
    """Audited ``(submission, logger)`` pairs with no readings in any delivery form.

    ``csv_readings`` are parsed CSV deliveries (``logger_id`` per reading); a
    logger with a CSV reading is not missing. Ids are compared after
    normalizing, by equality, never as substrings.
    """
    audited = audits.select("submission_id", "logger_id").distinct()
    out = audited.join(readings.select("submission_id", "logger_id").distinct(),
                       ["submission_id", "logger_id"], "left_anti")
    if csv_readings is not None:
        out = out.join(csv_readings.select("logger_id").distinct(), "logger_id", "left_anti")
    return out.select("submission_id", "logger_id")


def repeated_loggers(sites: DataFrame) -> DataFrame:
    """Loggers listed more than once on one submission's site sheet."""
    return (sites.groupBy("submission_id", "logger_id").count().where(F.col("count") > 1)
            .select("submission_id", "logger_id"))


def flag_deployed(readings: DataFrame, audits: DataFrame) -> DataFrame:
    """``deployed``: first audit <= ts <= last audit of the series; null without audits."""
    bounds = audits.groupBy(*K).agg(F.min("audit_ts").alias("_a0"), F.max("audit_ts").alias("_a1"))
    df = readings.join(bounds, K, "left")
    dep = F.when(F.col("_a0").isNull(), F.lit(None).cast("boolean")).otherwise(
        (F.col("ts") >= F.col("_a0")) & (F.col("ts") <= F.col("_a1")))
    return df.withColumn("deployed", dep).drop("_a0", "_a1")

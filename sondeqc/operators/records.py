"""What all loggers and submissions together say: one record per station, and limits proposed from well-graded days."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeqc.operators.anomalies import ANOMALY_LIMITS
from sondeqc.operators.percentiles import exact_percentiles

RECORD_COLUMNS = ["station_id", "parameter", "date", "hour", "submission_id", "logger_id", "n", "mean", "min", "max", "grade",
                  "sources", "spread"]


def merge_station_record(hourly: DataFrame) -> DataFrame:
    """One row for each hour that any series of a station and parameter covers, taken whole from the best of them.

    The best grade wins, then the most readings, then the smaller submission and logger id. ``sources`` counts the series that
    cover the hour and ``spread`` is how far their means lie apart. Hours without a mean or a station are left out.
    """
    best = F.struct("grade", -F.col("n"), "submission_id", "logger_id")
    row = F.struct("submission_id", "logger_id", "n", "mean", "min", "max", "grade")
    merged = hourly.where("mean is not null and station_id is not null").groupBy("station_id", "parameter", "date", "hour").agg(
        F.min_by(row, best).alias("_row"), F.count(F.lit(1)).alias("sources"), F.round(F.max("mean") - F.min("mean"), 6).alias("spread"))
    return merged.select("station_id", "parameter", "date", "hour", "_row.*", "sources", "spread").select(*RECORD_COLUMNS)


#: Each limit, the daily statistic that it bounds, and whether it bounds it from above.
_BOUNDS = dict(zip(ANOMALY_LIMITS, [("delta", True), ("max", True), ("min", False), ("mean", False), ("mean", True)]))


def derive_anomaly_limits(daily: DataFrame, criteria: DataFrame, percent: float = 1.0) -> DataFrame:
    """Per parameter, limits beyond which ``percent`` of its days graded A or B lie, each day weighing the same.

    ``criteria`` are the limits in force, one row per parameter; ``n_flagged`` counts the days that they flag.
    """
    days = daily.where(F.col("grade").isin("A", "B"))
    each = days.select("parameter", F.inline(F.array(*[F.struct(F.lit(s).alias("_statistic"), F.col(s).cast("double").alias("_value"))
                                                       for s in ("delta", "max", "min", "mean")])))
    ends = exact_percentiles(each, ["parameter", "_statistic"], "_value", (percent, 100 - percent))
    limits = ends.groupBy("parameter").agg(*[
        F.max(F.when(F.col("_statistic") == s, F.col("percentiles")[int(above)])).alias(name) for name, (s, above) in _BOUNDS.items()])
    now = criteria.select("parameter", *[F.col(name).alias(f"_{name}") for name in ANOMALY_LIMITS])
    beyond = reduce(or_, [F.col(s) > F.col(f"_{name}") if above else F.col(s) < F.col(f"_{name}") for name, (s, above) in _BOUNDS.items()])
    counts = days.join(now, "parameter", "left").groupBy("parameter").agg(F.count(F.lit(1)).alias("n_days"), F.count_if(beyond).alias("n_flagged"))
    return counts.join(limits, "parameter", "left").select("parameter", "n_days", *ANOMALY_LIMITS, "n_flagged")

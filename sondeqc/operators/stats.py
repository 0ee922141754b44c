"""Statistics of graded readings: screen, hourly, daily, moving windows, deployment.

All aggregates are keyed by series (and local hour or day), so Spark combines
partial aggregates map-side before the shuffle. Hour-then-day is two steps on
purpose: the daily mean is the mean of hourly means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sondeqc.functions import DEFAULT_ZONE, is_valid_grade, utc_to_civil, valid_value
from sondeqc.operators.percentiles import exact_percentiles
from sondeqc.operators.readings import K

TEMPERATURE_PARAMETERS = ("TEMP", "adjTEMP")
OXYGEN_PARAMETERS = ("DO", "adjDO", "DOs")
PERCENTILES = (5, 10, 20, 25, 50, 75, 80, 90, 95)
#: Completeness: hours with valid data needed to keep the worst hourly grade, and to hold B at best.
FULL_DAY_HOURS = 23
PARTIAL_DAY_HOURS = 21


def sufficient_series(graded: DataFrame, min_usable: int = 3) -> DataFrame:
    """Per series: rows, usable rows (grade neither null nor C; D and E count), ``usable > 3``."""
    usable = F.col("grade").isNotNull() & (F.col("grade") != "C")
    s = graded.groupBy(*K).agg(F.first("station_id", ignorenulls=True).alias("station_id"),
                               F.count(F.lit(1)).alias("rows"), F.count_if(usable).alias("usable"))
    return s.withColumn("sufficient", F.col("usable") > min_usable).select(
        "submission_id", "station_id", "logger_id", "parameter", "rows", "usable", "sufficient")


def keep_sufficient(graded: DataFrame, screen: DataFrame) -> DataFrame:
    return graded.join(screen.where("sufficient").select(*K), K, "left_semi")


def _merge_comments(ordered_pairs, sep: str):
    """Distinct non-null comments in order of the pairs' sort key, joined by ``sep``; null if none."""
    comments = F.transform(F.array_sort(ordered_pairs), lambda x: x["c"])
    return F.nullif(F.array_join(F.array_distinct(comments), sep), F.lit(""))


def hourly_stats(graded: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per series and civil clock hour, over rows whose grade is neither null nor C.

    D rows stay (they count and can set the hour's grade and comment) but their
    value is masked. The repeated autumn hour is one bucket.
    """
    df = graded.where(F.col("grade").isNotNull() & (F.col("grade") != "C"))
    civil = utc_to_civil("ts", zone)
    df = (df.withColumn("date", F.to_date(civil)).withColumn("hour", F.hour(civil))
          .withColumn("_v", valid_value("value", "grade")))
    # texts can't be combined in a hash table's rows, only be its keys: so readings are first combined by their texts, which
    # leaves a few rows for an hour, and only readings with a comment stay single
    noted = F.col("comment").isNotNull()
    few = df.groupBy(*K, "date", "hour", "station_id", "grade", "comment", F.when(noted, F.col("ts")).alias("_cts"),
                     F.when(noted, F.col("seq")).alias("_cseq")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n"),
        F.sum("_v").alias("_sum"), F.count("_v").alias("_valid"), F.min("_v").alias("min"), F.max("_v").alias("max"))
    pair = F.when(noted, F.struct(F.col("_cts").alias("ts"), F.col("_cseq").alias("seq"), F.col("comment").alias("c")))
    return few.groupBy(*K, "date", "hour").agg(
        F.first("station_id", ignorenulls=True).alias("station_id"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sum("n").alias("n"), F.try_divide(F.sum("_sum"), F.sum("_valid")).alias("mean"), F.min("min").alias("min"),
        F.max("max").alias("max"), F.max("grade").alias("grade"),
        _merge_comments(F.collect_list(pair), ", ").alias("comment"),
    ).select("submission_id", "station_id", "logger_id", "parameter", "date", "hour", "first_ts", "last_ts", "n",
             "mean", "min", "max", "grade", "comment")


def daily_median(graded: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Exact median of each day's valid readings (not of hourly means)."""
    df = graded.where(is_valid_grade("grade")).withColumn("date", F.to_date(utc_to_civil("ts", zone)))
    return df.groupBy(*K, "date").agg(F.median("value").alias("median"))


def daily_stats(hourly: DataFrame, median: DataFrame | None = None) -> DataFrame:
    """Per series and civil day over hours with a valid mean, with the completeness grade.

    23+ hours keep the worst hourly grade, 21-22 give B at best, 20 or fewer
    give C. Hourly comments are split on ``, ``, made distinct and joined by
    ``; ``; short days get ``<n> hrs with valid data in day`` appended.
    """
    h = hourly.where(F.col("mean").isNotNull())
    pieces = F.when(F.col("comment").isNotNull(),
                    F.transform(F.split("comment", ", "),
                                lambda c, i: F.struct(F.col("first_ts").alias("t"), i.alias("i"), c.alias("c"))))
    h = h.withColumn("_hour_pieces", pieces)
    d = h.groupBy(*K, "date").agg(
        F.first("station_id", ignorenulls=True).alias("station_id"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("hours"), F.sum("n").alias("n"), F.avg("mean").alias("mean"),
        F.min("min").alias("min"), F.max("max").alias("max"), F.max("grade").alias("worst_grade"),
        F.flatten(F.collect_list("_hour_pieces")).alias("_pieces"),
    )
    if median is not None:
        d = d.join(median, K + ["date"], "left")
    else:
        d = d.withColumn("median", F.lit(None).cast("double"))
    hours = F.col("hours")
    grade = (F.when(hours >= FULL_DAY_HOURS, F.col("worst_grade"))
             .when(hours >= PARTIAL_DAY_HOURS, F.greatest(F.col("worst_grade"), F.lit("B")))
             .otherwise(F.lit("C")))
    merged = _merge_comments(F.col("_pieces"), "; ")
    note = F.when(hours < FULL_DAY_HOURS, F.concat(hours.cast("string"), F.lit(" hrs with valid data in day")))
    comment = F.nullif(F.concat_ws("; ", merged, note), F.lit(""))
    return (d.withColumn("grade", grade)
            .withColumn("delta", F.when(F.col("grade") != "C", F.col("max") - F.col("min")))
            .withColumn("comment", comment)
            .select("submission_id", "station_id", "logger_id", "parameter", "date", "first_ts", "last_ts", "hours",
                    "n", "mean", "min", "max", "median", "worst_grade", "grade", "delta", "comment"))


def moving_mean(daily: DataFrame, stat: str, days: int, max_span_days: float, max_c_days: int,
                parameters) -> DataFrame:
    """Moving mean of a daily statistic over the day row and the ``days - 1`` rows before it.

    Windows count rows, not dates. A value needs ``days`` rows, a span from the
    window's first reading to the day's last reading of at most
    ``max_span_days`` and at most ``max_c_days`` C days, which are skipped in
    the mean. ``window_start``/``window_end`` are set when the row and span
    tests pass.
    """
    d = daily.where(F.col("parameter").isin(*parameters))
    w = Window.partitionBy(*K).orderBy("date").rowsBetween(-(days - 1), 0)
    is_c = F.col("grade") == "C"
    rows = F.count(F.lit(1)).over(w)
    c_days = F.count_if(is_c).over(w)
    avg = F.avg(F.when(~is_c | F.col("grade").isNull(), F.col(stat))).over(w)
    start = F.first("first_ts").over(w)
    span_ok = F.timestamp_diff("MICROSECOND", F.col("_start"), F.col("last_ts")) <= F.lit(
        int(round(max_span_days * 86400 * 1_000_000)))
    out = (d.withColumn("_rows", rows).withColumn("_c", c_days).withColumn("_avg", avg)
           .withColumn("_start", start))
    shape_ok = (F.col("_rows") == days) & span_ok
    return out.select(*K, "date",
                      F.when(shape_ok & (F.col("_c") <= max_c_days), F.col("_avg")).alias("moving_avg"),
                      F.when(shape_ok, F.col("_start")).alias("window_start"),
                      F.when(shape_ok, F.col("last_ts")).alias("window_end"))


def seven_day_mean_max(daily: DataFrame, max_span_days: float = 7.03) -> DataFrame:
    """Seven-day moving mean of daily maxima for temperature; at most one C day."""
    return moving_mean(daily, "max", 7, max_span_days, 1, TEMPERATURE_PARAMETERS)


def thirty_day_mean_min(daily: DataFrame, max_span_days: float = 30.03) -> DataFrame:
    """Thirty-day moving mean of daily minima for dissolved oxygen; at most three C days."""
    return moving_mean(daily, "min", 30, max_span_days, 3, OXYGEN_PARAMETERS)


def moving_averages(daily: DataFrame, seven_span: float = 7.03, thirty_span: float = 30.03) -> DataFrame:
    return seven_day_mean_max(daily, seven_span).unionByName(thirty_day_mean_min(daily, thirty_span))


def deployment_stats(graded: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Whole-deployment statistics per series over valid values, plus row counts and grade shares.

    The geometric mean is that of the non-negative values: 0 if any is 0, null when none remain.
    """
    df = graded.withColumn("_v", valid_value("value", "grade")).withColumn(
        "_vd", F.when(F.col("_v").isNotNull(), F.to_date(utc_to_civil("ts", zone))))
    v, ts = F.col("_v"), F.when(F.col("_v").isNotNull(), F.col("ts"))
    positive = F.when(v > 0, v)
    # by day first: texts and dates are keys there, so readings are combined by hash and a row a day is left
    days = df.groupBy(*K, "station_id", "_vd").agg(
        F.min(ts).alias("start_ts"), F.max(ts).alias("end_ts"), F.count(F.lit(1)).alias("result_count"), F.count("_v").alias("valid_count"),
        F.sum("_v").alias("_sum"), F.count_if(v == 0).alias("_zeros"), F.count(positive).alias("_positive"), F.sum(F.ln(positive)).alias("_ln"),
        F.min("_v").alias("min"), F.max("_v").alias("max"), F.count("grade").alias("_graded"),
        *[F.count_if(F.col("grade") == g).alias(f"_{g}") for g in "ABE"])
    total = {c: F.sum(c) for c in ("result_count", "valid_count", "_sum", "_zeros", "_positive", "_ln", "_graded", "_A", "_B", "_E")}
    s = days.groupBy(*K).agg(
        F.first("station_id", ignorenulls=True).alias("station_id"), F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
        F.count_distinct("_vd").alias("day_count"), total["result_count"].alias("result_count"),
        total["valid_count"].alias("valid_count"), F.try_divide(total["_sum"], total["valid_count"]).alias("mean"),
        F.when(total["_zeros"] > 0, F.lit(0.0)).when(total["_positive"] > 0, F.exp(total["_ln"] / total["_positive"])).alias("geo_mean"),
        F.min("min").alias("min"), F.max("max").alias("max"),
        *[(100 * F.try_divide(total[f"_{g}"], total["_graded"])).alias(f"pct_{g.lower()}") for g in "ABE"])
    s = s.join(exact_percentiles(df, K, "_v", PERCENTILES), K, "left")
    return s.select("submission_id", "station_id", "logger_id", "parameter", "start_ts", "end_ts", "day_count",
                    "result_count", "valid_count", "mean", "geo_mean", "min", "max",
                    *[F.col("percentiles")[i].alias(f"p{q:02d}") for i, q in enumerate(PERCENTILES)], "pct_a", "pct_b", "pct_e")


def grade_percentages(graded: DataFrame) -> DataFrame:
    n = F.count("grade")
    return graded.groupBy(*K).agg(
        *[(100 * F.try_divide(F.count_if(F.col("grade") == g), n)).cast("double").alias(f"pct_{g.lower()}")
          for g in ("A", "B", "E")])


def daily_summary(daily: DataFrame, moving: DataFrame, sites: DataFrame) -> DataFrame:
    """Daily statistics with the moving average and site attributes (station, depth, description)."""
    site = (sites.groupBy("submission_id", "logger_id")
            .agg(F.min_by(F.struct("station_id", "depth", "description", "site_comment"), "row_no").alias("_s")))
    d = daily.drop("station_id").join(moving, K + ["date"], "left").join(site, ["submission_id", "logger_id"], "left")
    return d.select("submission_id", F.col("_s.station_id").alias("station_id"), "logger_id", "parameter",
                    F.col("_s.depth").alias("depth"), "date", "first_ts", "last_ts", "n", "hours", "mean", "min",
                    "max", "median", "delta", "worst_grade", "grade", "moving_avg", "window_start", "window_end",
                    "comment", F.col("_s.description").alias("description"),
                    F.col("_s.site_comment").alias("site_comment"))


DAILY_SUMMARY_COLUMNS = ["submission_id", "station_id", "logger_id", "parameter", "depth", "date", "first_ts",
                         "last_ts", "n", "hours", "mean", "min", "max", "median", "delta", "worst_grade", "grade",
                         "moving_avg", "window_start", "window_end", "comment"]

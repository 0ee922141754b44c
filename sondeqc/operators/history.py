"""Look-back: earlier submissions at the same station extend a series' first days.

Related submissions are found by a range join of series against audits on
station and parameter. To avoid pairing every series with every audit of a
busy station, both sides are cut into time buckets: each audit falls in one
bucket, each series is exploded to the buckets its look-back range touches,
and the equi-join on ``(station, parameter, bucket)`` is followed by the
exact range test. Work grows with the matches, not with station size squared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeqc.functions import DEFAULT_ZONE, civil_date
from sondeqc.functions.timeutil import epoch_seconds
from sondeqc.operators.readings import K

LOOKBACK_SECONDS = 31 * 86_400
BUCKET_SECONDS = 31 * 86_400
NOTE_DAILY = "Daily statistics include data from an earlier submission"
NOTE_MOVING = "Moving average includes data from an earlier submission"
#: Days after the first kept date whose moving average reaches into earlier data.
MOVING_NOTE_DAYS = {"TEMP": 6, "DO": 28}


def _bucket(ts) -> F.Column:
    return F.floor(epoch_seconds(ts) / F.lit(BUCKET_SECONDS)).cast("long")


def series_extents(graded: DataFrame) -> DataFrame:
    """First and last graded instant (non-null grade) of each series, with its station."""
    return (graded.where(F.col("grade").isNotNull()).groupBy(*K)
            .agg(F.first("station_id", ignorenulls=True).alias("station_id"), F.min("ts").alias("t0"),
                 F.max("ts").alias("t1")))


def find_related_submissions(graded: DataFrame, audits: DataFrame, sites: DataFrame,
                             lookback_seconds: int = LOOKBACK_SECONDS,
                             keys=("station_id", "parameter")) -> DataFrame:
    """Other submissions with an audit matching ``keys`` in ``[t0 - look-back, t1]`` of each series."""
    keys = list(keys)
    ext = series_extents(graded)
    ext = ext.withColumn("lo", F.timestamp_add("SECOND", F.lit(-lookback_seconds), "t0"))
    ext = ext.withColumn("bucket", F.explode(F.sequence(_bucket(F.col("lo")), _bucket(F.col("t1")))))
    station = (sites.groupBy("submission_id", "logger_id")
               .agg(F.min_by("station_id", "row_no").alias("station_id")))
    a = (audits.join(station, ["submission_id", "logger_id"])
         .select(F.col("submission_id").alias("related_submission_id"),
                 F.col("logger_id").alias("related_logger_id"),
                 *[F.col(k).alias(f"_a_{k}") for k in set(keys + ["station_id", "parameter"])], "audit_ts")
         .withColumn("_a_bucket", _bucket(F.col("audit_ts"))))
    cond = [ext[k] == a[f"_a_{k}"] for k in keys] + [ext["bucket"] == a["_a_bucket"]]
    pairs = (ext.join(a, cond)
             .where((F.col("audit_ts") >= F.col("lo")) & (F.col("audit_ts") <= F.col("t1"))
                    & (F.col("related_submission_id") != F.col("submission_id"))))
    return pairs.select("submission_id", "station_id", "logger_id", "parameter", "related_submission_id",
                        "related_logger_id").distinct()


def stitch_history(graded: DataFrame, related: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Own readings plus every reading of each related series, re-keyed to the current series.

    ``history`` holds the readings related series are taken from (default: ``graded``).
    """
    cols = ["seq", "ts", "value", "grade", "comment"]
    history = graded if history is None else history
    own = graded.select(*K, "station_id", F.col("submission_id").alias("origin_submission_id"),
                        F.col("logger_id").alias("origin_logger_id"), *cols)
    rel = related.select(*K, "station_id", "related_submission_id", "related_logger_id")
    hist = history.select(F.col("submission_id").alias("related_submission_id"),
                         F.col("logger_id").alias("related_logger_id"), "parameter", *cols)
    other = rel.join(hist, ["related_submission_id", "related_logger_id", "parameter"]).select(
        *K, "station_id", F.col("related_submission_id").alias("origin_submission_id"),
        F.col("related_logger_id").alias("origin_logger_id"), *cols)
    return own.unionByName(other)


def trim_to_deployment(daily: DataFrame, graded: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Keep days on or after the civil date of the series' first own graded reading."""
    first = (graded.where(F.col("grade").isNotNull()).groupBy(*K)
             .agg(civil_date(F.min("ts"), zone).alias("_d0")))
    return daily.join(first, K).where(F.col("date") >= F.col("_d0")).drop("_d0")


def annotate_lookback(trimmed: DataFrame, related: DataFrame) -> DataFrame:
    """Append look-back notes to daily comments; ``has_history`` when any related series was found."""
    d0 = trimmed.groupBy(*K).agg(F.min("date").alias("_d0"))
    hist = related.select(*K).distinct().withColumn("has_history", F.lit(True))
    df = trimmed.join(d0, K).join(hist, K, "left")
    d = F.datediff("date", "_d0")
    moving_limit = F.create_map(*[x for k, v in MOVING_NOTE_DAYS.items() for x in (F.lit(k), F.lit(v))])
    lim = moving_limit[F.col("parameter")]
    kind = (F.when(d == 0, F.lit("daily"))
            .when(lim.isNotNull() & (d >= 1) & (d <= lim), F.lit("moving_avg")))
    note = F.when(kind == "daily", F.lit(NOTE_DAILY)).when(kind == "moving_avg", F.lit(NOTE_MOVING))
    comment = F.when(note.isNull(), F.col("comment")).otherwise(
        F.when(F.col("comment").isNull(), note).otherwise(F.concat(F.col("comment"), F.lit(" "), note)))
    return (df.withColumn("note_kind", kind).withColumn("comment", comment)
            .withColumn("has_history", F.coalesce("has_history", F.lit(False))).drop("_d0"))

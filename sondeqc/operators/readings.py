"""Logger readings: wide sheets to long series, clock correction and positions.

A series is ``K = (submission_id, logger_id, parameter)``. Series differ much in
length: a continuous monitor delivers many times the readings of others. Work
along a series is therefore cut into stretches of time of bounded length, each
a group of its own, and only a row for each stretch crosses between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sondeqc.functions import (DEFAULT_ZONE, add_minutes, blank_to_null, civil_to_utc, combine_date_time,
                               normalize_id, spans_offset_change, time_bucket)
from sondeqc.operators.clean import parameter_codes

K = ["submission_id", "logger_id", "parameter"]

#: Length of the stretches of time that readings are sorted in: 30 days are 21,600 readings every 2 minutes.
BUCKET_SECONDS = 30 * 86400


def unpivot_parameters(sheets: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per sheet row and parameter present.

    ``<P>_r`` and ``<P>_DQL`` columns are matched to codes ignoring case, by the
    whole prefix, so ``DO_`` never takes ``DOs_`` columns. Rows with a null or
    NaN value or no date are dropped. ``seq`` is the source row number.
    """
    values = {c[:-2].upper(): c for c in sheets.columns if c.lower().endswith("_r")}
    grades = {c[:-4].upper(): c for c in sheets.columns if c.lower().endswith("_dql")}
    entries = [F.struct(F.lit(key).alias("code_key"), F.col(col).cast("double").alias("value"),
                        (F.col(grades[key]) if key in grades else F.lit(None).cast("string")).alias("dql"))
               for key, col in values.items()]
    # the wall clock is parsed once per sheet row, before the row fans out to parameters
    wide = sheets.select("submission_id", normalize_id("logger_id").alias("logger_id"),
                         F.col("row_no").alias("seq"),
                         combine_date_time(F.col("reading_date"), F.col("reading_time")).alias("wall_ts"),
                         *sorted(set(values.values()) | set(grades.values())))
    long = (wide.where(F.col("wall_ts").isNotNull())
            .select("submission_id", "logger_id", "seq", "wall_ts", F.inline(F.array(*entries)))
            .where(F.col("value").isNotNull() & ~F.isnan("value")))
    codes = parameter_codes(parameters)
    return (long.join(codes, "code_key")
            .select("submission_id", "logger_id", F.col("code").alias("parameter"), "seq", "wall_ts", "value",
                    F.upper(blank_to_null("dql")).alias("submitted_grade")))


def fix_logger_clock(readings: DataFrame, zone: str = DEFAULT_ZONE, delivery: str | None = None,
                     bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Logger clock to UTC with the offset in force at the first reading, and the readings numbered.

    Loggers ignore daylight saving, so one offset holds for a whole series. If its readings came in several
    deliveries, ``delivery`` names the column that tells them apart: each has an offset of its own, and of readings at
    one instant those of the first delivery (in text order) come first.

    Adds ``ts``, ``offset_hours``, ``pos`` (from 1, by ``ts``), ``first_at_ts`` (the first reading of its instant) and
    ``clock_change`` (the series spans a daylight-saving change).
    """
    if delivery is None:
        # one offset for the whole series, so its readings have the same order by either clock
        df, at, order = readings, "wall_ts", ["seq"]
        stretches = _stretches(df, at, bucket_seconds).withColumn("_offset_min", _offset_minutes("_t0", zone)).withColumns(
            {c: add_minutes(F.col(c), -F.col("_offset_min")) for c in ("_t0", "_t1")})
    else:
        clock, at, order = [*K, delivery], "ts", [delivery, "seq"]
        first = readings.groupBy(*clock).agg(F.min("wall_ts").alias("_first_wall")).select(
            *clock, _offset_minutes("_first_wall", zone).alias("_offset_min"))
        df = readings.join(first, clock).withColumn("ts", add_minutes(F.col("wall_ts"), -F.col("_offset_min")))
        stretches = _stretches(df, at, bucket_seconds)
    # a fact of the series: found for each stretch, not for each reading
    stretches = stretches.withColumn("clock_change", spans_offset_change("_t0", "_t1", zone)).drop("_t0", "_t1")
    numbered = _numbered(df, stretches, at, order, bucket_seconds)
    return (numbered.withColumn("ts", add_minutes(F.col("wall_ts"), -F.col("_offset_min")))
            .withColumn("offset_hours", (F.col("_offset_min") / 60).cast("int"))
            .select(*readings.columns, "ts", "offset_hours", "pos", "first_at_ts", "clock_change"))


def _offset_minutes(wall: str, zone: str) -> F.Column:
    return F.timestamp_diff("MINUTE", civil_to_utc(wall, zone), F.col(wall)).cast("int")


def _stretches(readings: DataFrame, at: str, bucket_seconds: int) -> DataFrame:
    """A row for each stretch of time of a series: the readings before it, and the series' first and last instant."""
    found = readings.groupBy(*K, time_bucket(at, bucket_seconds).alias("_bucket")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(at).alias("_t0"), F.max(at).alias("_t1"))
    series = Window.partitionBy(*K)
    before = F.sum("_n").over(series.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    return found.select(*K, "_bucket", F.coalesce(before, F.lit(0)).alias("_before"),
                        F.min("_t0").over(series).alias("_t0"), F.max("_t1").over(series).alias("_t1"))


def _numbered(readings: DataFrame, stretches: DataFrame, at: str, order: list[str], bucket_seconds: int) -> DataFrame:
    """Number the readings of each series from 1 by the instant ``at`` and ``order`` (``pos``).

    A series may be far longer than others, so only the readings of one stretch are sorted together. Each stretch goes on
    from the number of readings before it. ``first_at_ts`` marks the first reading of each instant.
    """
    w = Window.partitionBy(*K, "_bucket").orderBy(at, *order)
    return (readings.withColumn("_bucket", time_bucket(at, bucket_seconds))
            .join(stretches.hint("shuffle_hash"), K + ["_bucket"])  # joined by hash, readings are sorted once, to be numbered
            .withColumn("pos", F.col("_before") + F.row_number().over(w))
            .withColumn("first_at_ts", F.coalesce(F.lag(at).over(w) != F.col(at), F.lit(True))))


def detect_clock_change(clocked: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per series: first and last UTC instant and whether they span a daylight-saving change."""
    s = clocked.groupBy(*K).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return s.withColumn("spans_change", spans_offset_change("first_ts", "last_ts", zone))


def fahrenheit_to_celsius(col) -> F.Column:
    """``floor(((f - 32) * (5/9)) / 0.01) * 0.01`` in double arithmetic, in that order."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(((c - F.lit(32.0)) * (F.lit(5.0) / F.lit(9.0))) / F.lit(0.01)).cast("double") * F.lit(0.01)


#: Reference SQL (DuckDB) of the long readings: one branch per sheet parameter column pair.
UNPIVOT_PARAMETERS_SQL = """
WITH long AS (
  {branches}
)
SELECT l.submission_id, l.logger_id, p.charid AS parameter, l.seq, l.wall_ts, l.value,
       upper(nullif(trim(l.dql), '')) AS submitted_grade
FROM long l JOIN parameter_info p ON upper(trim(p.charid)) = l.code_key
WHERE l.value IS NOT NULL AND NOT isnan(l.value) AND l.wall_ts IS NOT NULL
""".format(branches="\n  UNION ALL\n  ".join(
    f"SELECT submission_id, nullif(trim(split_part(logger_id, '.', 1)), '') AS logger_id, row_no AS seq, "
    f"CAST(reading_date AS TIMESTAMP) + CAST(reading_time AS INTERVAL) AS wall_ts, "
    f"'{p.upper()}' AS code_key, \"{p}_r\" AS value, \"{p}_DQL\" AS dql FROM logger_sheets"
    for p in ("DO", "TEMP", "COND", "DOs", "adjDO", "TURB", "Q", "PH")))

#: Reference SQL (DuckDB) of the Fahrenheit conversion of temperature readings.
FAHRENHEIT_SQL = UNPIVOT_PARAMETERS_SQL.replace(
    "SELECT l.submission_id, l.logger_id, p.charid AS parameter, l.seq, l.wall_ts, l.value,\n"
    "       upper(nullif(trim(l.dql), '')) AS submitted_grade",
    "SELECT l.submission_id, l.logger_id, l.seq, l.value AS fahrenheit,\n"
    "       floor(((l.value - 32.0) * (5.0 / 9.0)) / 0.01) * 0.01 AS celsius, 'deg C' AS unit"
).replace("WHERE l.value IS NOT NULL", "WHERE p.charid = 'TEMP' AND l.value IS NOT NULL")

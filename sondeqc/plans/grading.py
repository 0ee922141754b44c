"""The ingest-and-grade job.

Raw submission tables go to one graded row per kept reading:

    sheets -> long readings -> logger clock fixed, positions
    audits -> roles -> as-of match -> difference -> grade -> spread over readings
    checks -> nearest match -> grade -> worst per reading -> spread over readings
    final grade = combine(audit, check) inside the deployment, worsened by the
    submitter's grade; raw daily statistics and the anomaly flag per reading.

Everything is DataFrame work keyed by series; no per-series loop runs on the
driver. Inputs grading cannot use are routed to a ``rejects`` table.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from sondeqc.functions import DEFAULT_ZONE, apply_submitted, civil_date, combine_audit_check, normalize_id
from sondeqc.operators.anomalies import ANOMALY_LIMITS, anomaly_expr, readings_by_day
from sondeqc.operators.audits import audit_difference, grade_audits, label_audit_roles, match_audits
from sondeqc.operators.checks import grade_checks, match_checks, worst_check_per_reading
from sondeqc.operators.clean import (clean_audits, clean_checks, clean_sites, collapse_criteria,
                                     unknown_parameter_rows)
from sondeqc.operators.readings import K, fahrenheit_to_celsius, fix_logger_clock, unpivot_parameters
from sondeqc.operators.series import list_series, missing_loggers, repeated_loggers
from sondeqc.operators.spread import audit_anchors, check_anchors, spread_grades
from sondeqc.session import materialize
from sondeqc.sources.logger_csv import read_logger_csv
from sondeqc.sources.tables import Inputs

GRADED_COLUMNS = ["submission_id", "station_id", "logger_id", "parameter", "seq", "pos", "ts", "date", "value",
                  "submitted_grade", "audit_grade", "check_grade", "grade", "anomaly", "grade_mismatch", "comment",
                  "daily_min", "daily_max", "daily_mean", "daily_range"]

GRADED_AUDIT_COLUMNS = ["submission_id", "row_no", "station_id", "logger_id", "parameter", "role", "audit_no",
                        "audit_ts", "deploy_date", "audit_value", "logger_value", "comment", "matched_ts",
                        "matched_value", "pos", "grade"]

REJECT_COLUMNS = ["submission_id", "source", "item", "logger_id", "parameter", "reason"]


@dataclass
class Cleaned:
    """Cleaned inputs of one grading run."""

    readings: DataFrame      # K, seq, wall_ts, value, submitted_grade
    audits: DataFrame        # clean_audits
    checks: DataFrame        # clean_checks
    sites: DataFrame         # clean_sites
    criteria: DataFrame      # collapse_criteria
    unknown: DataFrame       # unknown_parameter rejects
    csv_readings: DataFrame | None = None
    sheet_readings: DataFrame | None = None  # where ``readings`` holds another delivery form


@dataclass
class Graded:
    graded: DataFrame
    graded_audits: DataFrame
    rejects: DataFrame
    series: DataFrame        # graded series: K, station_id
    listed: DataFrame        # list_series
    clocked: DataFrame       # every reading with ts, date, pos, clock_change
    days: DataFrame          # readings_by_day of every series
    matches: DataFrame       # match_audits of every audit
    checks: DataFrame        # graded checks with matches
    detail: DataFrame        # every reading, of series not graded too, with intermediate columns (deployed, combined grade)


def clean_inputs(inp: Inputs, zone: str = DEFAULT_ZONE) -> Cleaned:
    p = inp.parameter_info
    return Cleaned(
        readings=unpivot_parameters(inp.logger_sheets, p),
        audits=clean_audits(inp.field_audits, p, zone),
        checks=clean_checks(inp.calibration_checks, p, zone),
        sites=clean_sites(inp.site_sheet),
        criteria=collapse_criteria(inp.qc_criteria),
        unknown=unknown_parameter_rows(inp.field_audits, inp.calibration_checks, p),
        csv_readings=read_logger_csv(inp.csv_lines),
    )


def convert_fahrenheit(c: Cleaned, submissions, parameter: str = "TEMP") -> Cleaned:
    """Convert temperature values of the given submissions to Celsius before grading.

    ``submissions`` is a list of ids or a DataFrame with a ``submission_id``
    column (joined, so the list may be as long as the data needs).
    """
    if submissions is None or (isinstance(submissions, (list, tuple)) and not submissions):
        return c
    if isinstance(submissions, (list, tuple)):
        flagged = F.col("submission_id").isin(*submissions)

        def mark(df):
            return df.withColumn("_fahrenheit", flagged)
    else:
        ids = submissions.select("submission_id").distinct().withColumn("_fahrenheit", F.lit(True))

        def mark(df):
            return df.join(ids, "submission_id", "left")

    def conv(df, cols):
        hit = F.coalesce(F.col("_fahrenheit"), F.lit(False)) & (F.col("parameter") == parameter)
        out = mark(df)
        return out.withColumns({x: F.when(hit, fahrenheit_to_celsius(x)).otherwise(F.col(x)) for x in cols}) \
            .drop("_fahrenheit").select(*df.columns)

    return Cleaned(readings=conv(c.readings, ["value"]),
                   audits=conv(c.audits, ["audit_value", "logger_value"]),
                   checks=conv(c.checks, ["expected_result", "logger_result"]),
                   sites=c.sites, criteria=c.criteria, unknown=c.unknown, csv_readings=c.csv_readings)


def with_units(graded: DataFrame, parameters: DataFrame, converted: DataFrame, parameter: str = "TEMP") -> DataFrame:
    """Add ``unit``: degrees Celsius for temperature series of ``converted`` submissions, else the parameter's own."""
    units = parameters.select(F.col("charid").alias("parameter"), F.col("Unit").alias("_unit"))
    ids = converted.select("submission_id").distinct().withColumn("_converted", F.lit(True))
    hit = F.coalesce("_converted", F.lit(False)) & (F.col("parameter") == parameter)
    return (graded.join(units, "parameter", "left").join(ids, "submission_id", "left")
            .withColumn("unit", F.when(hit, "deg C").otherwise(F.col("_unit"))).select(*graded.columns, "unit"))


def csv_cleaned(inp: Inputs, zone: str = DEFAULT_ZONE, parameter: str = "TEMP") -> tuple[Cleaned, DataFrame]:
    """Cleaned inputs whose readings come from CSV deliveries; also the unmatched-file rejects.

    The logger is the file name's first field; the submission is the one whose
    site sheet lists that logger. Of several, a file belongs to one: at its station first, then with the first
    audit nearest to the date in the file name, then by id.
    """
    c = clean_inputs(inp, zone)
    parsed = read_logger_csv(inp.csv_lines)
    owners = c.sites.select("submission_id", "logger_id", "station_id").distinct()
    began = c.audits.groupBy("submission_id", "logger_id").agg(F.min("audit_ts").alias("_began"))
    part = F.split(F.regexp_replace("file_name", r"\.csv$", ""), "_")
    files = parsed.select("file_name", "logger_id").distinct().withColumns(
        {"_station": F.get(part, 1), "_date": F.try_to_timestamp(F.get(part, 2), F.lit("yyyyMMdd")).cast("timestamp_ntz")})
    away = F.abs(F.date_diff("_began", "_date"))
    order = Window.partitionBy("file_name").orderBy(
        F.coalesce(F.col("station_id") == F.col("_station"), F.lit(False)).desc(), away.asc_nulls_last(), "submission_id")
    one = (files.join(owners, "logger_id").join(began, ["submission_id", "logger_id"], "left")
           .withColumn("_n", F.row_number().over(order)).where("_n = 1").select("file_name", "logger_id", "submission_id"))
    readings = (parsed.join(one, ["file_name", "logger_id"])
                .select("submission_id", "logger_id", F.lit(parameter).alias("parameter"), "seq", "wall_ts",
                        "value", F.lit(None).cast("string").alias("submitted_grade")))
    unmatched = (parsed.select("file_name", "logger_id").distinct().join(owners, "logger_id", "left_anti")
                 .select(F.lit(None).cast("string").alias("submission_id"), F.lit("csv_lines").alias("source"),
                         F.col("file_name").alias("item"), "logger_id", F.lit(parameter).alias("parameter"),
                         F.lit("no_site_row").alias("reason")))
    c.sheet_readings = c.readings
    c.readings = readings
    c.csv_readings = parsed
    return c, unmatched


def with_csv_files(c: Cleaned, lines: DataFrame, zone: str = DEFAULT_ZONE, parameter: str = "TEMP") -> Cleaned:
    """Cleaned inputs whose series hold the readings of sheets and of CSV files together.

    A file ``<logger>_<station>_<yyyyMMdd>.csv`` belongs to the submission whose site sheet lists that logger at that
    station and which has an audit of the logger's temperature on that day. Files that fit no submission, or several,
    are rejects. ``delivery`` tells the readings apart: empty for sheets, else the file's name.
    """
    part = F.split(F.regexp_replace("file_name", r"(?i)\.csv$", ""), "_")
    files = lines.select("file_name").distinct().select(
        "file_name", normalize_id(F.get(part, 0)).alias("logger_id"), normalize_id(F.get(part, 1)).alias("station_id"),
        F.try_to_timestamp(F.get(part, 2), F.lit("yyyyMMdd")).cast("date").alias("day"))
    audited = c.audits.where(F.col("parameter") == parameter).select("submission_id", "logger_id", civil_date("audit_ts", zone).alias("day"))
    fits = (files.join(c.sites.select("submission_id", "logger_id", "station_id").distinct(), ["logger_id", "station_id"])
            .join(audited.distinct(), ["submission_id", "logger_id", "day"], "left_semi")
            .groupBy("file_name").agg(F.count_distinct("submission_id").alias("n"), F.min("submission_id").alias("submission_id")))
    unclear = files.join(fits.where("n = 1"), "file_name", "left_anti").join(fits.select("file_name", "n"), "file_name", "left").select(
        F.lit(None).cast("string").alias("submission_id"), F.lit("csv_lines").alias("source"), F.col("file_name").alias("item"),
        "logger_id", F.lit(parameter).alias("parameter"), F.when(F.col("n") > 1, "several_submissions").otherwise("no_submission").alias("reason"))
    delivered = (c.csv_readings.where("value is not null").join(fits.where("n = 1"), "file_name")
                 .select("submission_id", "logger_id", F.lit(parameter).alias("parameter"), "seq", "wall_ts", "value",
                         F.lit(None).cast("string").alias("submitted_grade"), F.col("file_name").alias("delivery")))
    return replace(c, readings=c.readings.withColumn("delivery", F.lit("")).unionByName(delivered),
                   unknown=c.unknown.select(*REJECT_COLUMNS).unionByName(unclear))


def grade(c: Cleaned, zone: str = DEFAULT_ZONE, clocked: DataFrame | None = None) -> Graded:
    """Grade every gradable series of the cleaned inputs.

    If readings have a ``delivery``, ``seq`` becomes the position in the series: rows of different files have equal numbers.
    ``clocked`` are the readings with times and positions of an earlier run over the same inputs.
    """
    if clocked is None:
        delivery = "delivery" if "delivery" in c.readings.columns else None
        clocked = fix_logger_clock(c.readings, zone, delivery)
        clocked = clocked.withColumn("seq", F.col("pos")) if delivery else clocked
        clocked = materialize(clocked.withColumn("date", civil_date("ts", zone)), "readings")
    # what is asked of whole days or series is read from here, not from the readings
    days = materialize(readings_by_day(clocked), "days")
    roles = label_audit_roles(c.audits, zone)
    listed = list_series(c.audits, days)
    # one row per audit, but found by sorting every reading: written once, since the
    # graded readings, graded audits and rejects each read it
    matches = materialize(match_audits(roles, clocked), "matches")

    # --- rejects and the set of gradable series
    has = listed.where("has_readings").select(*K)
    one_audit = listed.where(F.col("n_audits") < 2).select(
        "submission_id", F.lit("field_audits").alias("source"),
        F.concat_ws("/", "logger_id", "parameter").alias("item"), "logger_id", "parameter",
        F.lit("one_audit").alias("reason"))
    repeated = repeated_loggers(c.sites)
    repeated_rej = repeated.select("submission_id", F.lit("site_sheet").alias("source"),
                                   F.col("logger_id").alias("item"), "logger_id",
                                   F.lit(None).cast("string").alias("parameter"),
                                   F.lit("repeated_logger").alias("reason"))
    no_side = matches.where(F.col("matched_pos").isNull()).join(has, K, "left_semi")
    no_side_rej = no_side.select("submission_id", F.lit("field_audits").alias("source"),
                                 F.col("row_no").cast("string").alias("item"), "logger_id", "parameter",
                                 F.lit("no_reading_on_side").alias("reason"))
    missing = missing_loggers(c.audits, days if c.sheet_readings is None else c.sheet_readings, c.csv_readings)
    missing_rej = missing.select("submission_id", F.lit("logger_sheets").alias("source"),
                                 F.col("logger_id").alias("item"), "logger_id",
                                 F.lit(None).cast("string").alias("parameter"), F.lit("no_readings").alias("reason"))
    rejects = (c.unknown.select(*REJECT_COLUMNS).unionByName(one_audit).unionByName(repeated_rej)
               .unionByName(no_side_rej).unionByName(missing_rej))

    site_one = (c.sites.groupBy("submission_id", "logger_id")
                .agg(F.count(F.lit(1)).alias("_n"), F.first("station_id").alias("station_id"))
                .where(F.col("_n") == 1).drop("_n"))
    series = materialize(listed.where(F.col("has_readings") & (F.col("n_audits") >= 2)).select(*K)
                         .join(site_one, ["submission_id", "logger_id"])
                         .join(no_side.select(*K).distinct(), K, "left_anti"), "series")

    # --- audits
    crit = c.criteria
    diffs = audit_difference(matches.join(series, K), crit)
    g_audits = grade_audits(diffs).withColumnRenamed("matched_pos", "pos")

    # --- checks
    matched_checks = match_checks(c.checks.join(series.select(*K), K, "left_semi"), clocked)
    g_checks = grade_checks(matched_checks, crit)
    worst = worst_check_per_reading(g_checks)

    # --- readings: all of them; those of series that can't be graded have no anchors
    bounds = c.audits.groupBy(*K).agg(F.min("audit_ts").alias("_a0"), F.max("audit_ts").alias("_a1"))
    facts = (days.join(bounds, K, "left").join(series.withColumn("_gradable", F.lit(True)), K, "left")
             .join(crit.select("parameter", *ANOMALY_LIMITS), "parameter", "left").withColumn("_anomaly", anomaly_expr())
             .select(*K, "date", "first_pos", "daily_min", "daily_max", "daily_mean", "daily_range", "_anomaly", "_a0", "_a1",
                     "station_id", "_gradable"))
    r = spread_grades(clocked, audit_anchors(g_audits), check_anchors(worst), days=facts)
    deployed = (F.col("ts") >= F.col("_a0")) & (F.col("ts") <= F.col("_a1"))
    r = r.withColumn("_deployed", F.coalesce(deployed, F.lit(False)))
    r = r.withColumn("_combined", F.when(F.col("_deployed"), combine_audit_check("audit_grade", "check_grade")))
    r = r.withColumn("grade", apply_submitted("_combined", "submitted_grade"))
    mismatch = (F.col("submitted_grade").isNotNull() & F.col("_combined").isNotNull()
                & (F.col("submitted_grade") != F.col("_combined")))
    r = (r.withColumn("anomaly", F.when(~F.col("_deployed"), F.lit(None).cast("boolean"))
                      .when(mismatch, F.lit(False)).otherwise(F.col("_anomaly")))
         .withColumn("grade_mismatch", F.coalesce(mismatch, F.lit(False)))
         .withColumn("comment", F.lit(None).cast("string")))
    graded = r.where("_gradable").select(*GRADED_COLUMNS)
    detail = r.withColumnRenamed("_deployed", "deployed").withColumnRenamed("_combined", "combined_grade")

    graded_audits = g_audits.select(*GRADED_AUDIT_COLUMNS)
    return Graded(graded=graded, graded_audits=graded_audits, rejects=rejects, series=series, listed=listed,
                  clocked=clocked, days=days, matches=matches, checks=g_checks, detail=detail)


def grade_inputs(inp: Inputs, zone: str = DEFAULT_ZONE, fahrenheit_submissions=None) -> Graded:
    """Clean and grade a folder of workbook-derived tables."""
    c = clean_inputs(inp, zone)
    c = convert_fahrenheit(c, fahrenheit_submissions)
    return grade(c, zone)

"""Named output tables, one function per table, each taking ``(spark, folder)``.

``folder`` holds the input tables (see :mod:`sondeqc.sources.tables`). Each
function builds the table from the whole input; column names and order are the
table's published layout. Stages that several tables need are written on the way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeqc.operators import anomalies as an
from sondeqc.operators import edits as ed
from sondeqc.operators import history as hi
from sondeqc.operators import publish as pub
from sondeqc.operators import records as rc
from sondeqc.operators import review as rv
from sondeqc.operators import stats as st
from sondeqc.operators.checks import worst_check_per_reading
from sondeqc.operators.clean import canonicalize_parameter
from sondeqc.operators.readings import K, detect_clock_change, fahrenheit_to_celsius
from sondeqc.operators.series import missing_loggers
from sondeqc.functions import zone_label
from sondeqc.plans import jobs
from sondeqc.plans.stages import Options, Stages
from sondeqc.session import materialize, new_run_dir
from sondeqc.sources.database import TARGET_SCHEMAS, ParquetTargets, conform_to_target
from sondeqc.sources.store import read_store
from sondeqc.sources.legacy import CATALOG_COLUMNS, catalog_series_files
from sondeqc.sources.logger_csv import read_logger_csv
from sondeqc.sources.tables import load_inputs


def stages(spark: SparkSession, folder: str, options: Options | None = None) -> Stages:
    return Stages(load_inputs(spark, folder), options)


def _k(*cols):
    return list(K) + list(cols)


# ------------------------------------------------------------------ cleaning and readings
def clean_sites(spark, folder) -> DataFrame:
    """Site sheet rows with a logger, ids normalized and depth text kept whole."""
    return stages(spark, folder).cleaned.sites.select(
        "submission_id", "row_no", "logger_id", "station_id", "description", "depth", "site_comment")


def clean_audits(spark, folder) -> DataFrame:
    """Field audits with logger, date and readable time; official codes; UTC instants."""
    return stages(spark, folder).cleaned.audits.select(
        "submission_id", "row_no", "logger_id", "parameter", "audit_ts", "audit_value", "logger_value", "comment")


def clean_checks(spark, folder) -> DataFrame:
    """Calibration checks with logger, time and expected value; official codes; UTC instants."""
    return stages(spark, folder).cleaned.checks.select(
        "submission_id", "row_no", "logger_id", "parameter", "check_ts", "expected_result", "logger_result", "dql",
        "comments")


def canonicalize_parameter_codes(spark, folder) -> DataFrame:
    """Every raw parameter spelling of audits and checks with its official code, or null."""
    inp = load_inputs(spark, folder)
    return canonicalize_parameter(inp.field_audits, inp.calibration_checks, inp.parameter_info).select(
        "source", "raw_parameter", "code")


def unpivot_parameters(spark, folder) -> DataFrame:
    """Wide logger sheets as long readings, incomplete rows dropped."""
    return stages(spark, folder).cleaned.readings.select(*_k("seq", "wall_ts", "value", "submitted_grade"))


def fix_logger_clock(spark, folder) -> DataFrame:
    """Readings in UTC using the offset in force at each series' first reading."""
    return stages(spark, folder).grading.clocked.select(*_k("seq", "ts", "offset_hours", "clock_change"))


def index_readings(spark, folder) -> DataFrame:
    """1-based position of each reading within its series by ``(ts, seq)``."""
    return stages(spark, folder).grading.clocked.select(*_k("seq", "ts", "pos"))


def detect_clock_changes(spark, folder) -> DataFrame:
    """Series whose readings span a daylight-saving change."""
    s = stages(spark, folder)
    return detect_clock_change(s.grading.clocked, s.o.zone).select(*_k("first_ts", "last_ts", "spans_change"))


def fahrenheit_readings(spark, folder) -> DataFrame:
    """Temperature readings converted from Fahrenheit with the floor-to-hundredths rule."""
    r = stages(spark, folder).cleaned.readings.where(F.col("parameter") == "TEMP")
    return r.select("submission_id", "logger_id", "seq", F.col("value").alias("fahrenheit"),
                    fahrenheit_to_celsius("value").alias("celsius"), F.lit("deg C").alias("unit"))


def read_csv_readings(spark, folder) -> DataFrame:
    """Raw CSV logger lines parsed into readings."""
    return read_logger_csv(load_inputs(spark, folder).csv_lines).select(
        "file_name", "seq", "logger_id", "wall_ts", "value")


def catalog_files(spark, folder) -> DataFrame:
    """Legacy dump listing classified, with series identity parsed from file names."""
    return catalog_series_files(load_inputs(spark, folder).file_listing).select(*CATALOG_COLUMNS)


# ------------------------------------------------------------------ series bookkeeping
def list_series(spark, folder) -> DataFrame:
    """Audited series with audit counts and whether readings exist."""
    return stages(spark, folder).grading.listed.select(*_k("n_audits", "has_readings"))


def missing_logger_list(spark, folder) -> DataFrame:
    """Audited loggers that delivered no readings, in sheets or CSV files."""
    s = stages(spark, folder)
    return missing_loggers(s.cleaned.audits, s.cleaned.readings, s.cleaned.csv_readings)


def rejects(spark, folder) -> DataFrame:
    """Inputs grading cannot use, one row per reason."""
    return stages(spark, folder).grading.rejects


def label_audit_roles(spark, folder) -> DataFrame:
    """Audit rank, role (deploy, middle, retrieve) and deployment date per series."""
    from sondeqc.operators.audits import label_audit_roles as roles
    s = stages(spark, folder)
    return roles(s.cleaned.audits, s.o.zone).select(
        "submission_id", "row_no", "logger_id", "parameter", "audit_no", "role", "deploy_date")


def flag_deployed(spark, folder) -> DataFrame:
    """Whether each reading lies inside its series' audit-bounded deployment."""
    from sondeqc.operators.series import flag_deployed as flag
    s = stages(spark, folder)
    return flag(s.grading.clocked, s.cleaned.audits).select(*_k("seq", "deployed"))


# ------------------------------------------------------------------ audits and checks
def match_audits(spark, folder) -> DataFrame:
    """Every audit matched as-of to one reading by its role and comment."""
    return stages(spark, folder).grading.matches.select(
        "submission_id", "row_no", "logger_id", "parameter", "role", "audit_ts", "matched_pos", "matched_ts",
        "matched_value")


def audit_differences(spark, folder) -> DataFrame:
    """Each audit's difference from the logger under its parameter's method."""
    from sondeqc.operators.audits import audit_difference
    s = stages(spark, folder)
    return audit_difference(s.grading.matches, s.cleaned.criteria).select(
        "submission_id", "row_no", "parameter", "method", "logger_used", "difference")


def grade_audits(spark, folder) -> DataFrame:
    """Graded audits of graded series with role, match and grade."""
    return stages(spark, folder).graded_audits.select(
        "submission_id", "row_no", "station_id", "logger_id", "parameter", "role", "audit_ts", "audit_value",
        "logger_value", "comment", "matched_ts", "matched_value", "pos", "grade")


def match_checks(spark, folder) -> DataFrame:
    """Each check of a graded series matched to the nearest reading."""
    return stages(spark, folder).grading.checks.select(
        "submission_id", "row_no", "logger_id", "parameter", "check_ts", "pos", "matched_ts")


def grade_checks(spark, folder) -> DataFrame:
    """Every cleaned calibration check graded against the accuracy limits."""
    from sondeqc.operators.checks import grade_checks as g
    s = stages(spark, folder)
    return g(s.cleaned.checks, s.cleaned.criteria).select("submission_id", "row_no", "parameter", "difference",
                                                          "grade")


def worst_checks(spark, folder) -> DataFrame:
    """Worst check grade per series and matched reading."""
    return worst_check_per_reading(stages(spark, folder).grading.checks).select(*_k("pos", "grade", "n_checks"))


# ------------------------------------------------------------------ grading of readings
def spread_audit_grades(spark, folder) -> DataFrame:
    """Audit grades spread over the readings between anchors."""
    return stages(spark, folder).grading.detail.select(*_k("seq", "pos", "audit_grade"))


def spread_check_grades(spark, folder) -> DataFrame:
    """Check grades spread over the readings of each series."""
    return stages(spark, folder).grading.detail.select(*_k("seq", "pos", "check_grade"))


def combine_grades(spark, folder) -> DataFrame:
    """Final grade from audit and check grades inside the deployment."""
    return stages(spark, folder).grading.detail.select(*_k("seq", F.col("combined_grade").alias("grade")))


def apply_submitted_grade(spark, folder) -> DataFrame:
    """Final grade after the submitter's B, C or D may worsen it."""
    return stages(spark, folder).grading.detail.select(*_k("seq", "grade"))


def reconcile_anomaly(spark, folder) -> DataFrame:
    """Per reading, the day's anomaly flag reconciled with grade mismatches."""
    return stages(spark, folder).grading.detail.select(*_k("seq", "anomaly", "grade_mismatch"))


def raw_daily_stats(spark, folder) -> DataFrame:
    """Min, mean, max and range of all readings per series and civil day, gap days included."""
    s = stages(spark, folder)
    return an.raw_daily_stats(s.grading.clocked, s.o.zone).select(
        *_k("date", "n", "daily_min", "daily_mean", "daily_max", "daily_range"))


def flag_anomalies(spark, folder) -> DataFrame:
    """Anomaly flag per series-day from the raw daily statistics."""
    s = stages(spark, folder)
    raw = an.raw_daily_stats(s.grading.clocked, s.o.zone)
    return an.flag_anomalies(raw, s.cleaned.criteria).select(*_k("date", "anomaly"))


def graded_readings(spark, folder) -> DataFrame:
    """One graded row per kept reading of every gradable series."""
    from sondeqc.plans.grading import GRADED_COLUMNS
    return stages(spark, folder).graded.select(*GRADED_COLUMNS)


# ------------------------------------------------------------------ reviewer edits
def _edited(spark, folder, kind) -> DataFrame:
    return stages(spark, folder).edited_by(kind).select(*_k("seq", "grade", "comment", "rule_seq"))


def edit_time_range(spark, folder) -> DataFrame:
    """Graded readings with reviewer time-range rules applied."""
    return _edited(spark, folder, "time_range")


def edit_above_cutoff(spark, folder) -> DataFrame:
    """Graded readings with reviewer rules on values above a cutoff applied."""
    return _edited(spark, folder, "above_cutoff")


def edit_below_cutoff_in_range(spark, folder) -> DataFrame:
    """Graded readings with reviewer rules on values below a cutoff within a range applied."""
    return _edited(spark, folder, "below_cutoff_in_range")


def edit_points(spark, folder) -> DataFrame:
    """Graded readings with reviewer rules at listed instants applied."""
    return _edited(spark, folder, "points")


def repoint_audits(spark, folder) -> DataFrame:
    """Graded audits moved to reviewer-chosen readings and grades."""
    s = stages(spark, folder)
    return ed.repoint_audit(s.graded_audits, s.audit_rules, s.graded).select(
        "submission_id", "row_no", "logger_id", "parameter", "audit_ts", "pos", "matched_ts", "matched_value",
        "grade")


def void_audit_results(spark, folder) -> DataFrame:
    """Graded audits with results above reviewer cutoffs voided."""
    s = stages(spark, folder)
    return ed.void_audit_results(s.graded_audits, s.audit_rules).select(
        "submission_id", "row_no", "audit_value", "comment", "grade", "voided")


def drop_early_audits(spark, folder) -> DataFrame:
    """Graded audits that remain after removing those before a reviewer-given time."""
    s = stages(spark, folder)
    return ed.drop_early_audits(s.graded_audits, s.audit_rules).select(
        "submission_id", "row_no", "logger_id", "parameter", "audit_ts", "grade")


def edited_readings(spark, folder) -> DataFrame:
    """Graded readings after every reviewer grade rule."""
    return stages(spark, folder).edited.select(
        "submission_id", "station_id", "logger_id", "parameter", "seq", "ts", "value", "grade", "comment")


def transfer_oxygen_grades(spark, folder) -> DataFrame:
    """Oxygen-saturation readings with grades and comments copied from dissolved oxygen."""
    return stages(spark, folder).transferred.select(
        "submission_id", "station_id", "logger_id", "parameter", "seq", "ts", "grade", "comment", "copied")


def check_series_alignment(spark, folder) -> DataFrame:
    """Whether each oxygen-saturation series lines up with its oxygen series."""
    s = stages(spark, folder)
    return ed.check_series_alignment(s.grading.clocked, s.o.oxygen_src, s.o.oxygen_dst)


# ------------------------------------------------------------------ statistics
def sufficient_series(spark, folder) -> DataFrame:
    """Screen of edited series: more than three usable grades go on to statistics."""
    return st.sufficient_series(stages(spark, folder).edited)


def hourly_stats(spark, folder) -> DataFrame:
    """Per series and civil clock hour: times, count, valid mean/min/max, worst grade, comments."""
    return stages(spark, folder).hourly


def daily_stats(spark, folder) -> DataFrame:
    """Per series and civil day: mean of hourly means, extremes, median, completeness grade."""
    return stages(spark, folder).daily.select(
        *_k("date", "first_ts", "last_ts", "hours", "n", "mean", "min", "max", "median", "worst_grade", "grade",
            "delta", "comment"))


def daily_median(spark, folder) -> DataFrame:
    """Exact median of each day's valid readings."""
    return stages(spark, folder).median.select(*_k("date", "median"))


def seven_day_mean_max(spark, folder) -> DataFrame:
    """Seven-day moving mean of daily maxima for temperature series."""
    s = stages(spark, folder)
    return st.seven_day_mean_max(s.daily, s.o.seven_day_span)


def thirty_day_mean_min(spark, folder) -> DataFrame:
    """Thirty-day moving mean of daily minima for dissolved-oxygen series."""
    s = stages(spark, folder)
    return st.thirty_day_mean_min(s.daily, s.o.thirty_day_span)


def daily_summary(spark, folder) -> DataFrame:
    """The daily report with moving averages and site attributes."""
    return stages(spark, folder).summary.select(*st.DAILY_SUMMARY_COLUMNS)


def daily_temperature_slice(spark, folder) -> DataFrame:
    """Per series-day mean, extremes, completeness grade and 7-day mean of maxima, straight from grading."""
    s = stages(spark, folder)
    g = s.graded
    hourly = st.hourly_stats(g, s.o.zone)
    daily = st.daily_stats(hourly, None)
    seven = st.seven_day_mean_max(daily, s.o.seven_day_span)
    return daily.join(seven, _k("date"), "left").select(*_k("date", "mean", "min", "max", "hours", "grade",
                                                             "moving_avg"))


def deployment_stats(spark, folder) -> DataFrame:
    """Whole-deployment statistics per sufficient series."""
    return stages(spark, folder).deployments


def lookback_deployment_stats(spark, folder) -> DataFrame:
    """Deployment statistics of each sufficient series over its stitched rows.

    Rows of earlier submissions at the same station are stitched in first, then
    only those between the first and last graded reading of the current series
    count, so a deployment cut across two deliveries is summarized whole.
    """
    return stages(spark, folder).lookback_deployments


def deployment_percentiles(spark, folder) -> DataFrame:
    """Linearly interpolated percentiles of each sufficient series' valid values."""
    return stages(spark, folder).deployments.select(*_k(*[f"p{q:02d}" for q in st.PERCENTILES]))


def geometric_mean(spark, folder) -> DataFrame:
    """Geometric mean of each sufficient series' valid values."""
    return stages(spark, folder).deployments.select(*_k("geo_mean"))


def grade_percentages(spark, folder) -> DataFrame:
    """Percent of graded rows per sufficient series that are A, B and E."""
    return st.grade_percentages(stages(spark, folder).sufficient)


def compare_to_standards(spark, folder) -> DataFrame:
    """Valid values of each sufficient series beyond each water-quality standard."""
    s = stages(spark, folder)
    return rv.compare_to_standards(s.sufficient, s.inp.wq_standards).select(
        *_k("standard_name", "limit_value", "direction", "n_valid", "n_beyond"))


# ------------------------------------------------------------------ look-back
def find_related_submissions(spark, folder) -> DataFrame:
    """Other submissions with audits at the same station and parameter in each series' look-back."""
    return stages(spark, folder).related.select(
        "submission_id", "station_id", "logger_id", "parameter", "related_submission_id", "related_logger_id")


def stitch_history(spark, folder) -> DataFrame:
    """Each series' own readings plus its related series' readings, re-keyed to it."""
    s = stages(spark, folder)
    return hi.stitch_history(s.reviewed, s.related).select(
        *K, "origin_submission_id", "origin_logger_id", "seq", "ts", "value", "grade", "comment")


def trim_to_deployment(spark, folder) -> DataFrame:
    """Daily rows computed on stitched series, trimmed to the current deployment."""
    return stages(spark, folder).trimmed.select(*_k("date", "mean", "moving_avg"))


def annotate_lookback(spark, folder) -> DataFrame:
    """Trimmed daily rows with look-back notes and whether history was found."""
    return stages(spark, folder).annotated.select(*_k("date", "comment", "note_kind", "has_history"))


def summarize_with_lookback(spark, folder) -> DataFrame:
    """Daily rows of the look-back summary: stitched, trimmed and annotated."""
    s = stages(spark, folder)
    return s.annotated.select("submission_id", "station_id", "logger_id", "parameter", "date", "mean", "min", "max",
                              "grade", "moving_avg", "comment", "has_history")


# ------------------------------------------------------------------ publication
def daily_activities(spark, folder) -> DataFrame:
    """One field activity per series-day."""
    return stages(spark, folder).daily_activities.select(*pub.DAILY_ACTIVITY_COLUMNS)


def daily_results(spark, folder) -> DataFrame:
    """Daily statistics as labeled result rows."""
    return stages(spark, folder).daily_results.select(*pub.DAILY_RESULT_COLUMNS)


def audit_activities(spark, folder) -> DataFrame:
    """One field-audit activity per graded audit of a sufficient series."""
    return stages(spark, folder).audit_activities.select(*pub.AUDIT_ACTIVITY_COLUMNS).distinct()


def audit_results(spark, folder) -> DataFrame:
    """Audit values as result rows."""
    return stages(spark, folder).audit_results.select(*pub.AUDIT_RESULT_COLUMNS).distinct()


def activity_groups(spark, folder) -> DataFrame:
    """Junction of activity groups (one per logger deployment) and their activities."""
    return stages(spark, folder).groups


def new_activity_groups(spark, folder) -> DataFrame:
    """Audit groups not already among the continuous-data groups."""
    return stages(spark, folder).new_groups


def audits_for_series(spark, folder) -> DataFrame:
    """Graded audits of series that passed the sufficiency screen."""
    s = stages(spark, folder)
    return s.graded_audits.join(s.screen.where("sufficient").select(*K), K, "left_semi").select(
        "submission_id", "row_no", "station_id", "logger_id", "parameter", "grade")


def add_zone_columns(spark, folder) -> DataFrame:
    """Daily activities with a PST/PDT label after each timestamp."""
    s = stages(spark, folder)
    acts = s.daily_activities.select("activity_id", "start_ts", "end_ts")
    return pub.add_zone_columns(acts, ["start_ts", "end_ts"], s.o.zone)


def split_duplicate_readings(spark, folder) -> DataFrame:
    """Every graded reading with a grade, marked kept (first of its key) or rejected."""
    return stages(spark, folder).split.select(
        "submission_id", "logger_id", "parameter", "seq", "station_id", "ts", "value", "kept")


def continuous_upload(spark, folder) -> DataFrame:
    """Continuous-data upload rows."""
    return stages(spark, folder).continuous_upload


def deployment_upload(spark, folder) -> DataFrame:
    """One deployment metadata row per station and logger."""
    return stages(spark, folder).deployment_upload


def audit_upload(spark, folder) -> DataFrame:
    """Audit results joined to their activities for the upload."""
    return stages(spark, folder).audit_upload.select(
        "activity_id", "result_id", "parameter", "result", "unit", "dql", "station", "project", "date", "time",
        "zone")


def daily_upload(spark, folder) -> DataFrame:
    """The daily upload rows with end times aligned."""
    return stages(spark, folder).daily_upload.select(*pub.DAILY_UPLOAD_COLUMNS)


def align_activity_end_times(spark, folder) -> DataFrame:
    """Per daily upload row, the aligned end time and the count of end times before alignment."""
    return stages(spark, folder).daily_upload.select("result_id", "act_end_time", "n_end_times")


# ------------------------------------------------------------------ review
def review_classes(spark, folder) -> DataFrame:
    """Readings per series and grade/anomaly class."""
    return rv.review_classes(stages(spark, folder).graded).select(*_k("class", "n"))


def report_series(spark, folder) -> DataFrame:
    """Rows behind each series' review plot: readings and audits with range and scale."""
    s = stages(spark, folder)
    return rv.report_series(s.reviewed, s.screen, s.summary, s.edited_audits).select(
        *_k("kind", "seq", "ts", "value_shown", "grade", "moving_avg", "y_min", "y_max", "log_scale"))


# ------------------------------------------------------------------ whole jobs
# Each job writes under a fresh folder of the session's shared work folder and
# returns what it wrote, read back.

def _store(spark, name):
    return new_run_dir(spark, name)


def grade_workbook_submissions(spark, folder) -> DataFrame:
    """Grade every submission into the store; returns the stored graded readings."""
    from sondeqc.plans.grading import GRADED_COLUMNS
    return jobs.grade_job(spark, folder, _store(spark, "store")).select(*GRADED_COLUMNS)


def grade_csv_temperature_series(spark, folder) -> DataFrame:
    """Grade CSV-delivered temperature loggers into the store; returns the stored graded readings."""
    from sondeqc.plans.grading import GRADED_COLUMNS
    return jobs.grade_csv_job(spark, folder, _store(spark, "store")).select(*GRADED_COLUMNS)


def grade_fahrenheit_submissions(spark, folder) -> DataFrame:
    """Grade every submission as one recorded in Fahrenheit; returns the stored graded readings with their unit."""
    from sondeqc.plans.grading import GRADED_COLUMNS, with_units
    inp = load_inputs(spark, folder)
    ids = inp.logger_sheets.select("submission_id").distinct()
    graded = jobs.grade_job(spark, folder, _store(spark, "store"), Options(fahrenheit_submissions=ids))
    return with_units(graded.select(*GRADED_COLUMNS), inp.parameter_info, ids)


def apply_reviewer_edits(spark, folder) -> DataFrame:
    """Grade, then apply reviewer rules to the store; returns every stored reading after edits."""
    store = _store(spark, "store")
    jobs.grade_job(spark, folder, store)
    jobs.edit_job(spark, folder, store)
    return read_store(spark, f"{store}/{jobs.GRADED}", filled="parameter").select(
        "submission_id", "station_id", "logger_id", "parameter", "seq", "ts", "value", "grade", "comment")


def transfer_oxygen_grades_in_store(spark, folder) -> DataFrame:
    """Grade, edit, then copy oxygen grades to the saturation series in the store."""
    store = _store(spark, "store")
    jobs.grade_job(spark, folder, store)
    jobs.edit_job(spark, folder, store)
    moved = jobs.transfer_job(spark, store)
    return moved.select("submission_id", "station_id", "logger_id", "parameter", "seq", "ts", "grade", "comment",
                        "copied")


def graded_store_roundtrip(spark, folder) -> DataFrame:
    """Grade, edit and copy oxygen grades in one store; returns every reading that it then holds."""
    store = _store(spark, "store")
    jobs.grade_job(spark, folder, store)
    return _reviewed_store(spark, folder, store)


def _reviewed_store(spark, folder, store) -> DataFrame:
    from sondeqc.plans.grading import GRADED_COLUMNS
    jobs.edit_job(spark, folder, store)
    jobs.transfer_job(spark, store)
    return read_store(spark, f"{store}/{jobs.GRADED}", filled="parameter").select(*GRADED_COLUMNS)


def account_for_readings(spark, folder) -> DataFrame:
    """Per submission, how many delivered sensor values were incomplete, not graded, without grade, repeated or uploaded."""
    s, store = stages(spark, folder), _store(spark, "store")
    graded = materialize(jobs.grade_job(spark, folder, store).select(*K, "seq"))  # what edits start from
    return jobs.account_for_readings(s.inp.logger_sheets, s.cleaned.readings, graded, _reviewed_store(spark, folder, store), s.cleaned.sites)


def station_standards_report(spark, folder) -> DataFrame:
    """Per station and water-quality standard, the days whose moving average (with look-back) breaks it."""
    return rv.station_standards(summarize_with_lookback_job(spark, folder), load_inputs(spark, folder).wq_standards)


def summarize_submissions(spark, folder) -> DataFrame:
    """Write hourly, daily, deployment, activity and result tables; returns the daily rows."""
    return jobs.summarize_job(spark, folder, _store(spark, "summary"))


def summarize_all_deliveries(spark, folder) -> DataFrame:
    """Grade sheets and CSV files into one store and summarize both; returns the daily rows."""
    daily = jobs.deliveries_job(spark, folder, _store(spark, "store"), _store(spark, "summary"))
    return daily.select("submission_id", "station_id", "logger_id", "parameter", "date", "n", "hours", "mean", "min", "max",
                        "median", "delta", "grade", "moving_avg", "comment", "from_csv")


def summarize_with_lookback_job(spark, folder) -> DataFrame:
    """The summary with look-back into earlier submissions; returns the trimmed, annotated daily rows."""
    return jobs.summarize_job(spark, folder, _store(spark, "summary"), lookback=True)


def resummarize_after_edits(spark, folder) -> DataFrame:
    """Summarize, apply reviewers' rules, and summarize again what they touch; returns all daily rows, ``affected`` or not."""
    s, out = stages(spark, folder), _store(spark, "summary")
    jobs.summarize_reviewed(spark, s, s.unedited, out)
    daily, affected = jobs.resummarize_job(spark, s, s.unedited, s.reviewed, out)
    marks = affected.withColumn("affected", F.lit(True))
    return daily.join(marks, K, "left").select(*daily.columns, F.coalesce("affected", F.lit(False)).alias("affected"))


def try_new_criteria(spark, folder) -> DataFrame:
    """Readings per submission, parameter, present grade and grade under limits half as wide."""
    return jobs.criteria_trial_job(load_inputs(spark, folder), _store(spark, "criteria_trial"))


def correct_sensor_drift(spark, folder) -> DataFrame:
    """Readings of the reviewed store moved by what the audits around them show."""
    store = _store(spark, "store")
    jobs.grade_job(spark, folder, store)
    _reviewed_store(spark, folder, store)
    return jobs.drift_job(spark, store)


def merge_station_record(spark, folder) -> DataFrame:
    """One hourly record per station and parameter from all loggers and submissions."""
    return rc.merge_station_record(stages(spark, folder).hourly)


def derive_anomaly_limits(spark, folder) -> DataFrame:
    """Each parameter's daily anomaly limits as its well-graded days suggest them."""
    s = stages(spark, folder)
    return rc.derive_anomaly_limits(s.summary, s.cleaned.criteria)


def load_wq_database(spark, folder) -> DataFrame:
    """Load activities, groups, junction rows and results into target tables; rows appended per target."""
    targets = ParquetTargets(spark, _store(spark, "database"))
    return jobs.database_job(spark, folder, targets)


def build_upload_files(spark, folder) -> DataFrame:
    """Write the four upload files and the rejected duplicates; rows per file."""
    return jobs.upload_job(spark, folder, _store(spark, "uploads"))


def export_store_csv(spark, folder) -> DataFrame:
    """Dump the graded and summary store as CSV per table and submission; rows written per folder."""
    store, summary = _store(spark, "store"), _store(spark, "summary")
    jobs.grade_and_summarize(spark, stages(spark, folder), store, summary)
    tables = {name: read_store(spark, f"{root}/{name}") for root, name in
              [(store, jobs.GRADED), (store, jobs.GRADED_AUDITS), (summary, "hourly"), (summary, "daily"),
               (summary, "deployments")]}
    return jobs.export_job(spark, tables, _store(spark, "export"))


def conform_results(spark, folder) -> DataFrame:
    """Daily results with the results table's columns and types, ready to append."""
    s = stages(spark, folder)
    z = s.o.zone
    r = s.daily_results.withColumn("analysis_start_zone", zone_label("analysis_start", z)).withColumn(
        "analysis_end_zone", zone_label("analysis_end", z))
    return conform_to_target(r, TARGET_SCHEMAS["results"])

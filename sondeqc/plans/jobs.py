"""Whole jobs: they write their tables and return a DataFrame read back from what was written.

* ``grade_job``: input folder -> graded readings, graded audits, rejects, lookup
  snapshots and clock-change report in the store, partitioned by submission.
* ``edit_job``: reviewer rules rewrite the edited submissions of the store.
* ``transfer_job``: oxygen grades copied to the saturation series in the store.
* ``summarize_job``: statistics and publication tables, plus CSV summaries.
* ``deliveries_job``: readings of sheets and of CSV files graded and summarized together.
* ``resummarize_job``: the summary brought up to date after edits, for the submissions that they touch.
* ``criteria_trial_job``: which grades other criteria would change.
* ``drift_job``: series adjusted by what field audits show.
* ``grade_version``, ``edit_version``: grading and reviewer rules for a store whose tables change together.
* ``upload_job``: the exchange upload files and the rejected duplicates.
* ``legacy_job``: a legacy folder of CSV files per series -> readings, audits and missing files in the store.
* ``export_job``: every stored table dumped as CSV per submission.

Every write replaces whole submission partitions, so a rerun with the same
input leaves the same store.
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeqc.operators import edits as ed
from sondeqc.operators import publish as pub
from sondeqc.operators.clean import collapse_criteria
from sondeqc.operators.drift import DRIFT_COLUMNS, correct_sensor_drift
from sondeqc.operators.readings import K, detect_clock_change
from sondeqc.plans.grading import GRADED_AUDIT_COLUMNS, GRADED_COLUMNS, clean_inputs, csv_cleaned, grade
from sondeqc.plans.stages import DeliveryStages, LookbackStages, Options, ReviewedStages, Stages
from sondeqc.functions import zone_label
from sondeqc.session import materialize
from sondeqc.sources.database import load_tables
from sondeqc.sources.legacy import AUDITS_FILE, READINGS_FILE, catalog_series_files, read_dump, typed
from sondeqc.sources.store import export_csv, read_csv_export, read_store, write_store
from sondeqc.sources.tables import Inputs, load_inputs
from sondeqc.sources.versions import open_store, replace_together

GRADED = "graded"
GRADED_AUDITS = "graded_audits"
REJECTS = "rejects"
CSV = "_csv"


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _delivered(inp: Inputs) -> DataFrame:
    """Every submission that the inputs hold anything of."""
    tables = (inp.site_sheet, inp.field_audits, inp.logger_sheets)
    return reduce(DataFrame.union, [t.select("submission_id") for t in tables]).distinct()


def snapshot_lookups(graded: DataFrame, criteria: DataFrame, parameters: DataFrame, root: str) -> None:
    """Keep a copy of both lookup tables used for each submission.

    The lookups are written once under a new snapshot id, and every submission
    of the run is indexed to that snapshot, so a later change of the lookups
    never alters what an earlier submission was graded with.
    """
    sid = uuid.uuid4().hex
    for name, df in (("qc_criteria", criteria), ("parameter_info", parameters)):
        write_store(df.withColumn("snapshot_id", F.lit(sid)), _path(root, f"lookups/{name}"), partition="snapshot_id")
    index = graded.select("submission_id").distinct().withColumn("snapshot_id", F.lit(sid))
    write_store(index, _path(root, "lookups/by_submission"))


def _write_grading(spark: SparkSession, g, inp, store: str, zone: str, form: str = "",
                   processed: DataFrame | None = None) -> DataFrame:
    """Replace what the store holds of the ``processed`` submissions (those in ``inp``), for one delivery form
    (a suffix of the tables).
    """
    processed = materialize(_delivered(inp) if processed is None else processed.select("submission_id").distinct(), "delivered")
    graded = g.graded.select(*GRADED_COLUMNS)
    write_store(graded, path := _path(store, GRADED + form), processed=processed)
    stored = read_store(spark, path, graded.schema, filled="parameter")
    write_store(g.graded_audits.select(*GRADED_AUDIT_COLUMNS), _path(store, GRADED_AUDITS + form), processed=processed)
    rejects = g.rejects.withColumn("submission_id", F.coalesce("submission_id", F.lit("unknown")))
    write_store(rejects, _path(store, REJECTS + form), processed=processed)
    ends = g.days.select(*K, F.explode(F.array("first_ts", "last_ts")).alias("ts"))
    write_store(detect_clock_change(ends.join(g.series.select(*K), K, "left_semi"), zone)
                .where("spans_change"), _path(store, "clock_changes" + form), processed=processed)
    snapshot_lookups(stored, inp.qc_criteria, inp.parameter_info, store)
    return stored.join(processed, "submission_id", "left_semi").select(*GRADED_COLUMNS)


def grade_job(spark: SparkSession, folder: str, store: str, options: Options | None = None) -> DataFrame:
    """Grade the workbook-derived tables of ``folder`` into ``store``; returns the stored graded rows."""
    return grade_tables(spark, load_inputs(spark, folder), store, options)


def grade_tables(spark: SparkSession, inp: Inputs, store: str, options: Options | None = None,
                 processed: DataFrame | None = None) -> DataFrame:
    """Grade the submissions in ``inp`` and replace all that the store holds of them.

    ``processed`` lists the submissions delivered, if some of them may have no row left in any table.
    """
    s = Stages(inp, Options(**{**(options or Options()).__dict__, "materialize": False}))
    return _write_grading(spark, s.grading, s.inp, store, s.o.zone, processed=processed)


def store_contents(spark: SparkSession, store: str) -> DataFrame:
    """What a store holds, as :func:`contents` counts it."""
    paths = {"readings": GRADED, "audits": GRADED_AUDITS, "rejects": REJECTS}
    return contents({name: read_store(spark, _path(store, path)) for name, path in paths.items()})


def contents(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per submission, table and class: the grade of readings and audits, the reason of rejects."""
    counts = [df.groupBy("submission_id", F.lit(name).alias("table_name"),
                         F.coalesce("reason" if name == "rejects" else "grade", F.lit("none")).alias("class"))
              .agg(F.count(F.lit(1)).alias("n")) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def grade_version(inp: Inputs, store: str, options: Options | None = None) -> dict:
    """Grade the submissions in ``inp`` and replace their readings, audits and rejects in ``store`` together.

    Returns the tables' schemas, by which :func:`open_store` reads them.
    """
    g = Stages(inp, options).grading
    tables = {"readings": g.graded.select(*GRADED_COLUMNS), "audits": g.graded_audits.select(*GRADED_AUDIT_COLUMNS),
              "rejects": g.rejects.withColumn("submission_id", F.coalesce("submission_id", F.lit("unknown")))}
    replace_together(tables, store, _delivered(inp).union(tables["rejects"].select("submission_id")))
    return {name: df.schema for name, df in tables.items()}


def edited_version(spark: SparkSession, inp: Inputs, store: str, schemas: dict, zone: str) -> dict[str, DataFrame]:
    """Readings and audits of ``store`` after reviewer rules; they aren't written yet."""
    held = open_store(spark, store, schemas)
    readings = ed.apply_grade_rules(held["readings"], ed.prepare_grade_rules(inp.grade_edits, zone))
    audits = ed.apply_audit_rules(held["audits"], ed.prepare_audit_rules(inp.audit_edits, zone), held["readings"])
    return {"readings": readings.select(*GRADED_COLUMNS), "audits": audits.select(*GRADED_AUDIT_COLUMNS)}


def edit_version(spark: SparkSession, inp: Inputs, store: str, schemas: dict, options: Options | None = None) -> None:
    """Apply reviewer rules to every submission of ``store``; readers find all of the result or none."""
    edited = edited_version(spark, inp, store, schemas, (options or Options()).zone)
    replace_together(edited, store, _delivered(inp))


def account_for_readings(sheets: DataFrame, kept: DataFrame, graded: DataFrame, stored: DataFrame, sites: DataFrame) -> DataFrame:
    """Where every delivered sensor value of each submission went; fails if a submission doesn't add up.

    ``kept`` are the long readings of ``sheets``, ``graded`` those that came out of grading and ``stored`` what the store
    holds after reviewers' edits. Values are incomplete, not graded, stored without a grade, repeats of an uploaded
    reading, or uploaded. A reading that an edit loses is none of these, so its submission fails.
    """
    cells = sum((F.col(c).isNotNull().cast("long") for c in sheets.columns if c.lower().endswith("_r")), F.lit(0))
    count = F.count(F.lit(1))
    split = pub.split_duplicate_readings(stored, sites).groupBy("submission_id").agg(
        F.count_if(~F.col("kept")).alias("repeats"), F.count_if("kept").alias("uploaded"))
    parts = [
        sheets.groupBy("submission_id").agg(F.sum(cells).alias("delivered")),
        kept.groupBy("submission_id").agg(count.alias("_kept")),
        kept.join(graded.select(*K, "seq").distinct(), [*K, "seq"], "left_anti").groupBy("submission_id").agg(count.alias("not_graded")),
        stored.where("grade is null").groupBy("submission_id").agg(count.alias("no_grade")),
        split,
    ]
    found = reduce(lambda a, b: a.join(b, "submission_id", "left"), parts).fillna(0)
    found = found.withColumn("incomplete", F.col("delivered") - F.col("_kept"))
    total = F.expr("incomplete + not_graded + no_grade + repeats + uploaded")
    wrong = F.raise_error(F.concat(F.lit("readings lost or doubled in submission "), "submission_id")).cast("long")
    return found.select("submission_id", F.when(total == F.col("delivered"), F.col("delivered")).otherwise(wrong).alias("delivered"),
                        "incomplete", "not_graded", "no_grade", "repeats", "uploaded")


def grade_csv_job(spark: SparkSession, folder: str, store: str, options: Options | None = None) -> DataFrame:
    """Grade CSV-delivered temperature loggers into the same store; unmatched files go to rejects.

    A submission may deliver in both forms, so CSV deliveries have tables of their own (``graded_csv`` and so on)
    beside those of sheets, and neither job replaces the other's rows.
    """
    o = options or Options()
    inp = load_inputs(spark, folder)
    cleaned, unmatched = csv_cleaned(inp, o.zone)
    g = grade(cleaned, o.zone)
    g.rejects = g.rejects.unionByName(unmatched)
    return _write_grading(spark, g, inp, store, o.zone, CSV)


def edit_job(spark: SparkSession, folder: str, store: str, options: Options | None = None) -> DataFrame:
    """Apply reviewer rules to the stored readings and audits and rewrite the touched submissions."""
    o = options or Options()
    inp = load_inputs(spark, folder)
    graded_path, audits_path = _path(store, GRADED), _path(store, GRADED_AUDITS)
    graded = read_store(spark, graded_path, filled="parameter")
    audits = read_store(spark, audits_path)
    rules = ed.prepare_grade_rules(inp.grade_edits, o.zone)
    arules = ed.prepare_audit_rules(inp.audit_edits, o.zone)
    touched = rules.select("submission_id").unionByName(arules.select("submission_id")).distinct()
    g = graded.join(touched, "submission_id", "left_semi")
    a = audits.join(touched, "submission_id", "left_semi")
    # audits take their values from the readings as they are before the rules, so they are worked out first
    a_edited = materialize(ed.apply_audit_rules(a, arules, g).select(*audits.columns))
    # partitions are replaced once all rows are written, so the table can be read until then
    write_store(ed.apply_grade_rules(g, rules).select(*graded.columns), graded_path, processed=touched)
    write_store(a_edited, audits_path, processed=touched)
    return read_store(spark, graded_path, graded.schema, filled="parameter").join(touched, "submission_id", "left_semi")


def transfer_job(spark: SparkSession, store: str, src: str = "DO", dst: str = "DOs") -> DataFrame:
    """Copy source oxygen grades to the destination series in the store (idempotent)."""
    graded_path = _path(store, GRADED)
    graded = read_store(spark, graded_path, filled="parameter")
    moved = materialize(ed.transfer_grades(graded, src, dst))
    subs = moved.select("submission_id").distinct()
    whole = graded.join(subs, "submission_id", "left_semi")
    write_store(ed.replace_series(whole, moved.select(*graded.columns), dst), graded_path)
    return moved


SUMMARY_TABLES = ("hourly", "daily", "deployments", "daily_activities", "activity_groups", "daily_results",
                  "audit_activities", "audit_results")


def summarize_job(spark: SparkSession, folder: str, out: str, options: Options | None = None,
                  lookback: bool = False) -> DataFrame:
    """Statistics and publication tables for every sufficient series, written per submission."""
    return _write_summary(spark, (LookbackStages if lookback else Stages)(load_inputs(spark, folder), options), out, lookback)


def deliveries_job(spark: SparkSession, folder: str, store: str, out: str, options: Options | None = None) -> DataFrame:
    """Grade the readings of sheets and CSV files together into ``store`` and summarize them into ``out``.

    Returns the daily rows; ``from_csv`` marks series with a reading from a CSV file.
    """
    s = DeliveryStages(load_inputs(spark, folder), options)
    daily = grade_and_summarize(spark, s, store, out)
    files = s.grading.clocked.where("delivery <> ''").select(*K).distinct().withColumn("from_csv", F.lit(True))
    return daily.join(files, K, "left").withColumn("from_csv", F.coalesce("from_csv", F.lit(False)))


def grade_and_summarize(spark: SparkSession, s: Stages, store: str, out: str) -> DataFrame:
    """Write the graded tables to ``store`` and their summary to ``out``, graded once for both; returns the daily rows."""
    _write_grading(spark, replace(s.grading, graded=s.graded, graded_audits=s.graded_audits), s.inp, store, s.o.zone)
    return _write_summary(spark, s, out)


def summarize_reviewed(spark: SparkSession, base: Stages, reviewed: DataFrame, out: str) -> DataFrame:
    """The look-back summary of readings that are already reviewed."""
    return _write_summary(spark, ReviewedStages(base, reviewed), out, lookback=True)


def resummarize_job(spark: SparkSession, base: Stages, before: DataFrame, after: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Bring the look-back summary in ``out`` up to date, made when readings were ``before``, now that they are ``after``.

    Only submissions are summarized again of which a series changed or looks back on one that did; all that ``out`` holds of
    them is replaced. Returns the daily rows of all submissions and the series that are affected.
    """
    s = ReviewedStages(base, after)
    changed = ed.changed_series(before, after).select(*[F.col(c).alias(f"used_{c}") for c in K])
    affected = materialize(s.depends_on.join(changed, [f"used_{c}" for c in K], "left_semi").select(*K).distinct(), "affected")
    again = ReviewedStages(base, after, affected.select("submission_id").distinct())
    again.related = s.related
    return _write_summary(spark, again, out, lookback=True, processed=again.submissions), affected


def _write_summary(spark: SparkSession, s: Stages, out: str, lookback: bool = False, processed: DataFrame | None = None) -> DataFrame:
    processed = materialize(_delivered(s.inp), "delivered") if processed is None else processed
    daily = s.annotated if lookback else s.summary
    deployments = s.lookback_deployments if lookback else s.deployments
    tables = {
        "hourly": s.hourly, "daily": daily, "deployments": deployments,
        "daily_activities": s.daily_activities.select(*pub.DAILY_ACTIVITY_COLUMNS),
        "activity_groups": s.groups.join(
            s.daily_activities.select("activity_id", "submission_id")
            .unionByName(s.audit_activities.select("activity_id", "submission_id")).distinct(), "activity_id"),
        "daily_results": s.daily_results.select(*pub.DAILY_RESULT_COLUMNS, "submission_id"),
        "audit_activities": s.audit_activities.select(*pub.AUDIT_ACTIVITY_COLUMNS).distinct(),
        "audit_results": s.audit_results.select(*pub.AUDIT_RESULT_COLUMNS, "submission_id").distinct(),
    }
    for name, df in tables.items():
        write_store(df, _path(out, name), processed=processed)
    export_csv(read_store(spark, _path(out, "daily"), filled="parameter"), _path(out, "csv/daily"))
    export_csv(read_store(spark, _path(out, "deployments"), filled="parameter"), _path(out, "csv/deployments"))
    counts = s.screen.groupBy("submission_id").agg(F.count_if("sufficient").alias("valid_series"),
                                                   F.count_if(~F.col("sufficient")).alias("invalid_series"))
    write_store(counts, _path(out, "series_counts"), processed=processed)
    snapshot_lookups(s.screen, s.inp.qc_criteria, s.inp.parameter_info, out)
    cols = (["submission_id", "station_id", "logger_id", "parameter", "date", "mean", "min", "max", "grade",
             "moving_avg", "comment", "has_history"] if lookback else
            ["submission_id", "station_id", "logger_id", "parameter", "date", "n", "hours", "mean", "min", "max",
             "median", "delta", "grade", "moving_avg", "comment"])
    return read_store(spark, _path(out, "daily"), filled="parameter").select(*cols)


UPLOAD_FILES = ("continuous", "continuous_rejected", "deployment", "audit", "daily")


def criteria_trial_job(inp: Inputs, out: str, factor: float = 0.5, options: Options | None = None) -> DataFrame:
    """Which grades would change if audit and check limits were multiplied by ``factor``; no graded store is touched.

    Writes both criteria tables and the result to ``out``. Returns the readings and loggers of each submission and parameter
    with each pair of an old and a new grade; ``none`` stands for no grade.
    """
    o = options or Options()
    limits = ["prec_A", "prec_B", "acc_A", "acc_B"]
    criteria = {"present": inp.qc_criteria, "tried": inp.qc_criteria.withColumns({c: F.col(c) * F.lit(factor) for c in limits})}
    for name, df in criteria.items():
        df.write.parquet(_path(out, f"criteria_{name}"))
    now = clean_inputs(inp, o.zone)
    old = grade(now, o.zone)
    new = grade(replace(now, criteria=collapse_criteria(criteria["tried"])), o.zone, old.clocked)
    pairs = old.graded.select(*K, "pos", F.coalesce("grade", F.lit("none")).alias("old_grade")).join(
        new.graded.select(*K, "pos", F.coalesce("grade", F.lit("none")).alias("new_grade")), [*K, "pos"])
    both = ["submission_id", "parameter", "old_grade", "new_grade"]
    counts = (pairs.groupBy(*both, "logger_id").agg(F.count(F.lit(1)).alias("n"))
              .groupBy(*both).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("loggers")))
    counts.write.parquet(path := _path(out, "grade_changes"))
    return inp.qc_criteria.sparkSession.read.schema(counts.schema).parquet(path)


def drift_job(spark: SparkSession, store: str) -> DataFrame:
    """Write the drift-adjusted companions of the store's series beside them; returns the stored rows."""
    adjusted = correct_sensor_drift(read_store(spark, _path(store, GRADED), filled="parameter"), read_store(spark, _path(store, GRADED_AUDITS)))
    everything = read_store(spark, _path(store, GRADED), filled="parameter").select("submission_id")
    write_store(adjusted, path := _path(store, "adjusted"), processed=everything)
    return read_store(spark, path, adjusted.schema).select(*DRIFT_COLUMNS)


def upload_job(spark: SparkSession, folder: str, out: str, options: Options | None = None) -> DataFrame:
    """Write the four upload files and the rejected duplicates as CSV; returns rows per file."""
    s = Stages(load_inputs(spark, folder), options)
    rejected = s.split.where(~F.col("kept")).select(
        "submission_id", "station_id", "logger_id", "depth", "project", "parameter", "ts", "value", "grade", "seq")
    files = {
        "continuous": s.continuous_upload, "continuous_rejected": rejected, "deployment": s.deployment_upload,
        "audit": s.audit_upload, "daily": s.daily_upload.select(*pub.DAILY_UPLOAD_COLUMNS),
    }
    counts = []
    for name, df in files.items():
        df = df.withColumn("project", F.lit(s.o.project)) if "project" not in df.columns else df
        path = _path(out, name)
        # the column that names the folders isn't in the files, so a copy names them
        df = df.withColumn("folder_project", F.col("project"))
        export_csv(df, path, null_value="", partition="folder_project")
        back = read_csv_export(spark, path, df.schema, null_value="")
        counts.append(back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("file"), "rows"))
    return reduce(DataFrame.unionByName, counts)


LEGACY_COLUMNS = ["path", "line", "submission_id", "station_id", "logger_id", "parameter", "deploy_date", "description",
                  "depth", "ts", "date", "value", "submitted_grade", "audit_grade", "check_grade", "grade", "anomaly",
                  "daily_min", "daily_max", "daily_mean", "daily_range"]


def legacy_job(spark: SparkSession, listing: DataFrame, root: str, store: str) -> DataFrame:
    """Load the listed series and audit files under ``root`` into ``store``; returns the stored readings.

    The series' identity comes from the file names. Listed files that don't exist go to ``legacy_missing``.
    """
    files = catalog_series_files(listing).where(F.col("kind").isin("readings", "audits"))
    rows = materialize(read_dump(spark, root), "dump")
    identity = ["submission_id", "station_id", "logger_id", "parameter", "deploy_date", "description", "depth"]
    named = files.where("kind = 'readings'").select("path", *identity)
    readings = typed(rows, READINGS_FILE).drop(*identity).join(named, "path").select(*LEGACY_COLUMNS)
    named = files.where("kind = 'audits'").select("path", "submission_id", "station_id", "logger_id", "deploy_date", "description")
    audits = typed(rows, AUDITS_FILE).drop("submission_id", "station_id", "logger_id", "deploy_date").join(named, "path")
    missing = files.join(rows.select("path").distinct(), "path", "left_anti")
    write_store(readings, path := _path(store, "legacy_readings"), processed=files)
    write_store(audits, _path(store, "legacy_audits"), processed=files)
    write_store(missing, _path(store, "legacy_missing"), processed=files)
    return read_store(spark, path, readings.schema).select(*LEGACY_COLUMNS)


def export_job(spark: SparkSession, tables: dict, out: str) -> DataFrame:
    """Dump stored tables as CSV (null as ``NA``), one folder per table and submission.

    Returns the row count per table and submission read back from the CSV files.
    """
    counts = []
    for name, df in tables.items():
        path = _path(out, name)
        export_csv(df, path, null_value="NA")
        back = read_csv_export(spark, path, df.schema, null_value="NA")
        counts.append(back.groupBy("submission_id").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("table_name"), "submission_id", "rows"))
    return reduce(DataFrame.unionByName, counts)


def database_job(spark: SparkSession, folder: str, targets, options: Options | None = None) -> DataFrame:
    """Append continuous data, then audits, to activities, groups, junction and results.

    Each batch carries PST/PDT columns after its timestamps and the target's
    column types. Returns the rows appended per target table.
    """
    s = Stages(load_inputs(spark, folder), options)
    z = s.o.zone
    d_acts = pub.add_zone_columns(s.daily_activities.select(*pub.DAILY_ACTIVITY_COLUMNS), ["start_ts", "end_ts"], z)
    a_acts = pub.add_zone_columns(s.audit_activities.select(*pub.AUDIT_ACTIVITY_COLUMNS), ["start_ts"], z)
    d_groups = pub.group_ids(s.daily_activities.select("activity_id", *K, "station_id"), s.deploy_dates)
    a_groups = pub.new_activity_groups(s.daily_activities, s.audit_activities, s.deploy_dates)
    a_junction = pub.group_ids(s.audit_activities.select("activity_id", *K, "station_id"), s.deploy_dates)
    d_results = s.daily_results.select(*pub.DAILY_RESULT_COLUMNS)
    d_results = d_results.withColumn("analysis_start_zone", zone_label("analysis_start", z)).withColumn(
        "analysis_end_zone", zone_label("analysis_end", z))
    batches = [
        ("activities", d_acts),
        ("groups", d_groups.select("group_id", F.lit(pub.GROUP_TYPE).alias("group_type"))),
        ("junction", d_groups.select("group_id", "activity_id")),
        ("results", d_results),
        ("activities", a_acts),
        ("groups", a_groups),
        ("junction", a_junction.select("group_id", "activity_id")),
        ("results", s.audit_results.select(*pub.AUDIT_RESULT_COLUMNS)),
    ]
    appended = load_tables(targets, batches)
    counts = [reduce(DataFrame.unionByName, dfs).agg(F.count(F.lit(1)).alias("rows_appended"))
              .select(F.lit(t).alias("target"), "rows_appended") for t, dfs in appended.items()]
    return reduce(DataFrame.unionByName, counts)

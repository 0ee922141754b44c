"""Publication tables: activities, activity groups, results and upload rows.

Ids are composite strings built from the series key, local dates and times,
so every table can be rebuilt deterministically and loaded idempotently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sondeqc.functions import (DEFAULT_ZONE, format_hm, format_mdy, format_ymd, format_ymdhm, is_number_text,
                               join_non_null, make_id, utc_to_civil, zone_label)
from sondeqc.operators.readings import K
from sondeqc.operators.stats import TEMPERATURE_PARAMETERS

DEFAULT_ORG = "ORG"
DEFAULT_PROJECT = "Continuous Water Quality"
DEFAULT_STATION_SUFFIX = "-ORG"
GROUP_TYPE = "Field Set"

# Daily statistics melted into results: column, result name, statistical basis, result type.
DAILY_RESULT_STATS = [
    ("mean", "dyMean", "Daily Mean", "Calculated"),
    ("min", "dyMin", "Daily Minimum", "Actual"),
    ("max", "dyMax", "Daily Maximum", "Actual"),
    ("delta", "delta", "Delta", "Calculated"),
    ("median", "dyMedian", "dyMedian", "Calculated"),
    ("moving_avg", "ma", None, "Calculated"),
]


def _units(parameters: DataFrame) -> DataFrame:
    return (parameters.select(F.col("charid").alias("parameter"), F.col("Unit").alias("unit"),
                              F.col("Method").alias("method")).dropDuplicates(["parameter"]))


def _day_stem(zone: str = DEFAULT_ZONE):
    return make_id("submission_id", "station_id", format_ymd("date"), "logger_id", "parameter", slash_to="_")


def daily_activities(summary: DataFrame, org: str = DEFAULT_ORG) -> DataFrame:
    """One field activity per series-day (``sub_stn_day_log_par_FMC``)."""
    stem = _day_stem()
    depth_unit = F.when(is_number_text("depth"), F.lit("m"))
    return summary.select(
        F.concat(stem, F.lit("_FMC")).alias("activity_id"), F.lit("FMC").alias("activity_type"),
        "submission_id", "station_id", "description", F.col("first_ts").alias("start_ts"),
        F.col("last_ts").alias("end_ts"), F.lit("Water").alias("media"), F.lit(org).alias("org"),
        F.lit("ContinuousPrb").alias("method"), F.lit("Probe/Sensor").alias("equipment"), "depth",
        depth_unit.alias("depth_unit"), F.col("site_comment").alias("org_comment"),
        "logger_id", "parameter", "date")


DAILY_ACTIVITY_COLUMNS = ["activity_id", "activity_type", "submission_id", "station_id", "description", "start_ts",
                          "end_ts", "media", "org", "method", "equipment", "depth", "depth_unit", "org_comment"]


def daily_results(summary: DataFrame, parameters: DataFrame) -> DataFrame:
    """Melt daily statistics to one labeled result per non-null statistic."""
    stem = F.concat(_day_stem(), F.lit("_"))
    entries = []
    for col, name, basis, rtype in DAILY_RESULT_STATS:
        is_ma = name == "ma"
        if is_ma:
            temp = F.col("parameter").isin(*TEMPERATURE_PARAMETERS)
            basis_c = F.when(temp, F.lit("7DMADMax")).otherwise(F.lit("30DMADMin"))
            tb = F.when(temp, F.lit("7 Day")).otherwise(F.lit("30 Day"))
            a0, a1 = F.col("window_start"), F.col("window_end")
        else:
            basis_c, tb, a0, a1 = F.lit(basis), F.lit("1 Day"), F.col("first_ts"), F.col("last_ts")
        entries.append(F.struct(F.lit(name).alias("name"), F.col(col).cast("double").alias("result"),
                                basis_c.alias("basis"), F.lit(rtype).alias("result_type"), tb.alias("time_basis"),
                                a0.alias("analysis_start"), a1.alias("analysis_end")))
    df = summary.select("*", stem.alias("_stem"), F.inline(F.array(*entries))).where(F.col("result").isNotNull())
    df = df.join(_units(parameters), "parameter", "left")
    return df.select(
        F.concat("_stem", "name").alias("result_id"), F.concat("_stem", F.lit("FMC")).alias("activity_id"),
        "parameter", "result", "unit", "method", "result_type", "analysis_start", "analysis_end",
        F.col("grade").alias("dql"), "basis", "time_basis", F.lit("Final").alias("status"), "comment",
        "logger_id", "submission_id", "station_id")


DAILY_RESULT_COLUMNS = ["result_id", "activity_id", "parameter", "result", "unit", "method", "result_type",
                        "analysis_start", "analysis_end", "dql", "basis", "time_basis", "status", "comment"]


def _audit_at(zone: str):
    return format_ymdhm(utc_to_civil("audit_ts", zone))


def audit_activities(audits: DataFrame, sites: DataFrame, org: str = DEFAULT_ORG,
                     zone: str = DEFAULT_ZONE) -> DataFrame:
    """One activity per graded audit: ``sub-stn-dep-log-par-at-FQMDL``."""
    site = sites.groupBy("submission_id", "logger_id").agg(F.min_by("description", "row_no").alias("description"))
    a = audits.join(site, ["submission_id", "logger_id"], "left")
    aid = F.concat_ws("-", "submission_id", "station_id", format_ymd("deploy_date"), "logger_id", "parameter",
                      _audit_at(zone), F.lit("FQMDL"))
    return a.select(aid.alias("activity_id"), F.lit("FQMDL").alias("activity_type"), "submission_id", "station_id",
                    "description", F.col("audit_ts").alias("start_ts"), F.lit("Water").alias("media"),
                    F.lit(org).alias("org"), *[c for c in audits.columns if c not in
                                               ("submission_id", "station_id", "description")])


AUDIT_ACTIVITY_COLUMNS = ["activity_id", "activity_type", "submission_id", "station_id", "description", "start_ts",
                          "media", "org"]


def audit_results(activities: DataFrame, parameters: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Audit values as results (``sub-stn-log-at-par-FQMDL``); audits without a value give none."""
    a = activities.where(F.col("audit_value").isNotNull()).join(_units(parameters), "parameter", "left")
    rid = F.concat_ws("-", "submission_id", "station_id", "logger_id", _audit_at(zone), "parameter", F.lit("FQMDL"))
    return a.select(rid.alias("result_id"), "activity_id", "parameter", F.col("audit_value").alias("result"), "unit",
                    "method", F.lit("Actual").alias("result_type"), F.col("grade").alias("dql"),
                    F.lit("Final").alias("status"), "comment", "start_ts", "submission_id", "station_id", "logger_id")


AUDIT_RESULT_COLUMNS = ["result_id", "activity_id", "parameter", "result", "unit", "method", "result_type", "dql",
                        "status", "comment"]


def group_ids(df: DataFrame, deploy: DataFrame) -> DataFrame:
    """Attach ``group_id = sub_stn_dep_log`` from each series' deployment date."""
    d = df.join(deploy, K, "left")
    return d.withColumn("group_id", F.concat_ws("_", "submission_id", "station_id", format_ymd("deploy_date"),
                                                "logger_id"))


def activity_groups(daily_acts: DataFrame, audit_acts: DataFrame, deploy: DataFrame) -> DataFrame:
    """Junction rows ``(group_id, group_type, activity_id)`` over daily and audit activities."""
    d = group_ids(daily_acts.select("activity_id", *K, "station_id"), deploy)
    a = group_ids(audit_acts.select("activity_id", *K, "station_id").drop("deploy_date"), deploy)
    u = d.select("group_id", "activity_id").unionByName(a.select("group_id", "activity_id"))
    return u.select("group_id", F.lit(GROUP_TYPE).alias("group_type"), "activity_id").distinct()


def new_activity_groups(daily_acts: DataFrame, audit_acts: DataFrame, deploy: DataFrame) -> DataFrame:
    """Audit groups not already among the continuous-data groups."""
    d = group_ids(daily_acts.select("activity_id", *K, "station_id"), deploy).select("group_id").distinct()
    a = group_ids(audit_acts.select("activity_id", *K, "station_id"), deploy).select("group_id").distinct()
    return a.join(d, "group_id", "left_anti").select("group_id", F.lit(GROUP_TYPE).alias("group_type"))


def add_zone_columns(df: DataFrame, cols, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Put a ``<name>_zone`` label (PST/PDT) right after each timestamp column ``<name>_ts``."""
    out = []
    for c in df.columns:
        out.append(F.col(c))
        if c in cols:
            out.append(zone_label(c, zone).alias(c[:-3] + "_zone" if c.endswith("_ts") else c + "_zone"))
    return df.select(*out)


def split_duplicate_readings(graded: DataFrame, sites: DataFrame, project: str = DEFAULT_PROJECT) -> DataFrame:
    """Mark the first row (by submission, seq) of each station/logger/depth/project/parameter/instant as kept.

    The key includes the instant, so each group is a handful of rows however
    skewed the stations are.
    """
    depth = sites.groupBy("submission_id", "logger_id").agg(F.min_by("depth", "row_no").alias("depth"))
    g = graded.where(F.col("grade").isNotNull()).join(depth, ["submission_id", "logger_id"], "left")
    g = g.withColumn("project", F.lit(project))
    w = Window.partitionBy("station_id", "logger_id", "depth", "project", "parameter", "ts").orderBy(
        "submission_id", "seq")
    return g.withColumn("kept", F.row_number().over(w) == 1)


def continuous_upload(split: DataFrame, parameters: DataFrame, suffix: str = DEFAULT_STATION_SUFFIX,
                      zone: str = DEFAULT_ZONE) -> DataFrame:
    """Kept rows as continuous-data upload rows with civil date, time and zone."""
    k = split.where("kept").join(_units(parameters).select("parameter", "unit"), "parameter", "left")
    civil = utc_to_civil("ts", zone)
    return k.select(F.concat("station_id", F.lit(suffix)).alias("station"), "logger_id", "depth", "project",
                    "parameter", "ts", "value", "unit", F.col("grade").alias("grade"),
                    format_mdy(civil).alias("date"), format_hm(civil).alias("time"),
                    zone_label("ts", zone).alias("zone"))


def deployment_upload(upload: DataFrame, sites: DataFrame, project: str = DEFAULT_PROJECT,
                      suffix: str = DEFAULT_STATION_SUFFIX, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Extents per station and logger, full-outer joined with the sites so both orphans show."""
    ext = upload.groupBy("station", "logger_id").agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"))
    s = (sites.withColumn("station", F.concat("station_id", F.lit(suffix)))
         .groupBy("station", "logger_id")
         .agg(F.min_by(F.struct("description", "depth"), F.struct("submission_id", "row_no")).alias("_s")))
    j = ext.join(s, ["station", "logger_id"], "full")
    return j.select("station", "logger_id", "start_ts", "end_ts", zone_label("start_ts", zone).alias("start_zone"),
                    zone_label("end_ts", zone).alias("end_zone"), F.col("_s.description").alias("description"),
                    F.col("_s.depth").alias("depth_m"), F.lit(project).alias("project"))


def audit_upload(results: DataFrame, activities: DataFrame, project: str = DEFAULT_PROJECT,
                 suffix: str = DEFAULT_STATION_SUFFIX, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Audit results joined to their activities with civil date, time and zone of the start."""
    acts = activities.select("activity_id", F.col("start_ts").alias("_start"), F.col("station_id").alias("_stn"))
    j = results.select("activity_id", "result_id", "parameter", "result", "unit", "dql").join(acts, "activity_id")
    civil = utc_to_civil("_start", zone)
    return j.select("activity_id", "result_id", "parameter", "result", "unit", "dql",
                    F.concat("_stn", F.lit(suffix)).alias("station"), F.lit(project).alias("project"),
                    format_mdy(civil).alias("date"), format_hm(civil).alias("time"),
                    zone_label("_start", zone).alias("zone"))


def align_activity_end_times(rows: DataFrame) -> DataFrame:
    """Every row of a (station, start date, start time, activity type, end date) group takes its latest end time."""
    w = Window.partitionBy("station", "act_start_date", "act_start_time", "activity_type", "act_end_date")
    return (rows.withColumn("n_end_times", F.size(F.collect_set("act_end_time").over(w)).cast("long"))
            .withColumn("act_end_time", F.max("act_end_time").over(w)))


def daily_upload(results: DataFrame, activities: DataFrame, project: str = DEFAULT_PROJECT,
                 suffix: str = DEFAULT_STATION_SUFFIX, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Daily results joined to activities (30-day rows removed), times split, end times aligned."""
    acts = activities.select("activity_id", "activity_type", F.col("station_id").alias("_stn"),
                             F.col("logger_id").alias("_log"), F.col("start_ts").alias("_as"),
                             F.col("end_ts").alias("_ae"), "org_comment")
    r = results.where(F.col("basis") != "30DMADMin").drop("station_id", "logger_id", "submission_id")
    j = r.join(acts, "activity_id")

    def parts(c, name, with_zone=True):
        civil = utc_to_civil(c, zone)
        out = [format_mdy(civil).alias(f"{name}_date"), format_hm(civil).alias(f"{name}_time")]
        if with_zone:
            out.append(zone_label(c, zone).alias(f"{name}_zone"))
        return out

    rows = j.select("result_id", "parameter", "result", "unit", "dql", "basis", "time_basis", "activity_type",
                    F.concat("_stn", F.lit(suffix)).alias("station"), F.col("_log").alias("logger_id"),
                    F.lit(project).alias("project"), *parts("_as", "act_start"), *parts("_ae", "act_end"),
                    *parts("analysis_start", "ana_start", False), *parts("analysis_end", "ana_end", False),
                    join_non_null("; ", "org_comment", "comment").alias("act_comment"), "method")
    return align_activity_end_times(rows)


DAILY_UPLOAD_COLUMNS = ["result_id", "parameter", "result", "unit", "dql", "basis", "time_basis", "station",
                        "logger_id", "project", "act_start_date", "act_start_time", "act_start_zone", "act_end_date",
                        "act_end_time", "act_end_zone", "ana_start_date", "ana_start_time", "ana_end_date",
                        "ana_end_time", "act_comment"]

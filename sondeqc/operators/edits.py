"""Reviewer edits as ordered rule tables applied to all series in one job.

A rule names a series (submission, station, logger, parameter) and any of a
civil time range, a point in time, and value cutoffs. Per reading, the
matching rule with the highest ``rule_seq`` sets the grade and the highest
matching rule with a comment sets the comment. Rules ignore the deployment
window and may raise grades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sondeqc.functions import DEFAULT_ZONE, civil_to_utc, normalize_id
from sondeqc.operators.readings import K

RULE_KINDS = ("time_range", "above_cutoff", "below_cutoff_in_range", "points")


def prepare_grade_rules(rules: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Normalize ids and convert civil bounds to UTC (earlier instant when ambiguous)."""
    return rules.select(
        "rule_seq", "submission_id", normalize_id("station_id").alias("station_id"),
        normalize_id("logger_id").alias("logger_id"), F.trim("parameter").alias("parameter"),
        civil_to_utc("start_ts", zone).alias("start_ts"), civil_to_utc("end_ts", zone).alias("end_ts"),
        F.when(~F.isnan("above"), F.col("above")).alias("above"),
        F.when(~F.isnan("below"), F.col("below")).alias("below"),
        F.upper(F.trim("new_grade")).alias("new_grade"), "new_comment")


def select_rules(rules: DataFrame, kind: str | None) -> DataFrame:
    """Rules of one kind; ``None`` keeps all."""
    a, b = F.col("above"), F.col("below")
    s, e = F.col("start_ts"), F.col("end_ts")
    kinds = {
        "time_range": a.isNull() & b.isNull() & (s.isNull() | e.isNull() | (s < e)),
        "above_cutoff": a.isNotNull(),
        "below_cutoff_in_range": b.isNotNull(),
        "points": a.isNull() & b.isNull() & s.isNotNull() & (s == e),
    }
    return rules if kind is None else rules.where(kinds[kind])


def apply_grade_rules(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply rules to readings (``K, station_id, seq, ts, value, grade, comment``).

    Reviewers write few rules for a series, so each reading meets the list of its series' rules. The readings are neither
    sorted nor grouped, and those of series without rules pass through untouched. Adds ``rule_seq`` (the winning grade
    rule, or null).
    """
    fields = ["rule_seq", "station_id", "start_ts", "end_ts", "above", "below", "new_grade", "new_comment"]
    lists = rules.groupBy(*K).agg(F.collect_list(F.struct(*fields)).alias("_rules"))
    ts, v = F.col("ts"), F.col("value")

    def hit(r):
        return ((r["station_id"] == F.col("station_id"))
                & (r["start_ts"].isNull() | (ts >= r["start_ts"])) & (r["end_ts"].isNull() | (ts <= r["end_ts"]))
                & (r["above"].isNull() | (v > r["above"])) & (r["below"].isNull() | (v < r["below"])))

    def last(found, column):
        return F.array_max(F.transform(found, lambda r: F.struct(r["rule_seq"].alias("rule_seq"), r[column].alias(column))))

    out = readings.join(lists, K, "left").withColumn("_hits", F.when(F.col("_rules").isNotNull(), F.filter("_rules", hit)))
    out = out.withColumn("_g", last(F.col("_hits"), "new_grade")).withColumn(
        "_c", last(F.filter("_hits", lambda r: r["new_comment"].isNotNull()), "new_comment"))
    return (out.withColumn("grade", F.when(F.col("_g.rule_seq").isNotNull(), F.col("_g.new_grade")).otherwise(F.col("grade")))
            .withColumn("comment", F.coalesce(F.col("_c.new_comment"), F.col("comment")))
            .select(*readings.columns, F.col("_g.rule_seq").alias("rule_seq")))


def prepare_audit_rules(rules: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    return rules.select(
        "rule_seq", "submission_id", normalize_id("station_id").alias("station_id"),
        normalize_id("logger_id").alias("logger_id"), F.trim("parameter").alias("parameter"),
        F.lower(F.trim("action")).alias("action"), "audit_no", civil_to_utc("ts", zone).alias("ts"), "pos",
        F.when(~F.isnan("cutoff"), F.col("cutoff")).alias("cutoff"),
        F.upper(F.trim("new_grade")).alias("new_grade"), "new_comment")


def _series_rules(rules: DataFrame, action: str) -> DataFrame:
    return rules.where(F.col("action") == action).withColumnRenamed("station_id", "_r_station")


def repoint_audit(audits: DataFrame, rules: DataFrame, readings: DataFrame) -> DataFrame:
    """Move audits to a reviewer-chosen position and grade; re-read the logged time and value there.

    The highest ``rule_seq`` wins per audit. Reading grades are not spread again.
    """
    r = _series_rules(rules, "repoint")
    won = r.groupBy(*K, "_r_station", "audit_no").agg(
        F.max_by(F.struct("pos", "ts", "new_grade"), "rule_seq").alias("_w"))
    a = audits.join(won, K + ["audit_no"], "left")
    hit = F.coalesce(F.col("_w").isNotNull() & (F.col("_r_station") == F.col("station_id")), F.lit(False))
    a = a.withColumn("_hit", hit).withColumn("_newpos", F.when(F.col("_hit"), F.col("_w.pos")))
    at = readings.select(*K, F.col("pos").alias("_newpos"), F.col("ts").alias("_rts"), F.col("value").alias("_rv"))
    a = a.join(at, K + ["_newpos"], "left")
    h = F.col("_hit")
    return (a.withColumn("pos", F.when(h, F.col("_newpos")).otherwise(F.col("pos")))
            .withColumn("audit_ts", F.when(h, F.coalesce(F.col("_w.ts"), F.col("audit_ts"))).otherwise(F.col("audit_ts")))
            .withColumn("matched_ts", F.when(h, F.col("_rts")).otherwise(F.col("matched_ts")))
            .withColumn("matched_value", F.when(h, F.col("_rv")).otherwise(F.col("matched_value")))
            .withColumn("grade", F.when(h, F.col("_w.new_grade")).otherwise(F.col("grade")))
            .withColumn("repointed", h)
            .drop("_w", "_r_station", "_newpos", "_rts", "_rv", "_hit"))


def void_audit_results(audits: DataFrame, rules: DataFrame) -> DataFrame:
    """Null audit results above a cutoff and set the comment of the highest exceeded rule; grade stays."""
    r = _series_rules(rules, "void_above").select(*K, "_r_station", "rule_seq", "cutoff", "new_comment")
    pairs = (audits.select(*K, "row_no", "station_id", "audit_value").join(r, K)
             .where((F.col("_r_station") == F.col("station_id")) & (F.col("audit_value") > F.col("cutoff"))))
    won = pairs.groupBy("submission_id", "row_no").agg(F.max_by("new_comment", "rule_seq").alias("_c"),
                                                        F.lit(True).alias("voided"))
    out = audits.join(won, ["submission_id", "row_no"], "left")
    v = F.coalesce(F.col("voided"), F.lit(False))
    return (out.withColumn("audit_value", F.when(v, F.lit(None).cast("double")).otherwise(F.col("audit_value")))
            .withColumn("comment", F.when(v, F.col("_c")).otherwise(F.col("comment")))
            .withColumn("voided", v).drop("_c"))


def drop_early_audits(audits: DataFrame, rules: DataFrame) -> DataFrame:
    """Remove audits strictly before the latest ``drop_before`` time of their series."""
    r = (_series_rules(rules, "drop_before").where(F.col("ts").isNotNull())
         .groupBy(*K, "_r_station").agg(F.max("ts").alias("_cut")))
    early = (audits.select(*K, "row_no", "station_id", "audit_ts").join(r, K)
             .where((F.col("_r_station") == F.col("station_id")) & (F.col("audit_ts") < F.col("_cut")))
             .select("submission_id", "row_no"))
    return audits.join(early, ["submission_id", "row_no"], "left_anti")


def apply_audit_rules(audits: DataFrame, rules: DataFrame, readings: DataFrame) -> DataFrame:
    """Repoint, then void, then drop."""
    a = repoint_audit(audits, rules, readings)
    a = void_audit_results(a, rules)
    return drop_early_audits(a, rules)


def occurrence(df: DataFrame) -> DataFrame:
    """Occurrence number of each reading's timestamp within its series, by ``seq``."""
    w = Window.partitionBy(*K, "ts").orderBy("seq")
    return df.withColumn("occ", F.row_number().over(w))


def transfer_grades(readings: DataFrame, src: str = "DO", dst: str = "DOs") -> DataFrame:
    """Copy grade and comment (nulls included) from ``src`` to the ``dst`` reading of the same
    submission, logger, instant and occurrence of that instant. Returns every ``dst`` reading.
    """
    s = occurrence(readings.where(F.col("parameter") == src)).select(
        "submission_id", "logger_id", "ts", "occ", F.col("grade").alias("_sg"), F.col("comment").alias("_sc"),
        F.lit(True).alias("copied"))
    d = occurrence(readings.where(F.col("parameter") == dst))
    out = d.join(s, ["submission_id", "logger_id", "ts", "occ"], "left")
    c = F.coalesce(F.col("copied"), F.lit(False))
    return (out.withColumn("grade", F.when(c, F.col("_sg")).otherwise(F.col("grade")))
            .withColumn("comment", F.when(c, F.col("_sc")).otherwise(F.col("comment")))
            .withColumn("copied", c).drop("_sg", "_sc", "occ"))


def replace_series(readings: DataFrame, replacement: DataFrame, parameter: str = "DOs") -> DataFrame:
    """Readings with all rows of ``parameter`` swapped for ``replacement``, which holds every one of them."""
    keep = readings.where(F.coalesce(F.col("parameter") != parameter, F.lit(True)))
    return keep.unionByName(replacement.select(*readings.columns))


def changed_series(before: DataFrame, after: DataFrame) -> DataFrame:
    """Series of which any reading has another grade or comment in ``after``; two nulls are no change."""
    each = [df.select(*K, "seq", "grade", "comment", F.lit(n).alias("_n")) for df, n in ((before, -1), (after, 1))]
    left = each[0].unionByName(each[1]).groupBy(*K, "seq", "grade", "comment").agg(F.sum("_n").alias("_n"))
    return left.where("_n <> 0").select(*K).distinct()


def check_series_alignment(readings: DataFrame, src: str = "DO", dst: str = "DOs") -> DataFrame:
    """Per ``(submission, logger)`` with both series: lengths, first instants and the instant at dst's last position."""
    def side(p, tag):
        r = readings.where(F.col("parameter") == p)
        agg = r.groupBy("submission_id", "logger_id").agg(F.count(F.lit(1)).alias(f"{tag}_rows"),
                                                            F.min("ts").alias(f"{tag}_start"))
        return r, agg
    sr, sa = side(src, "src")
    dr, da = side(dst, "dst")
    both = sa.join(da, ["submission_id", "logger_id"])
    d_end = dr.join(da, ["submission_id", "logger_id"]).where(F.col("pos") == F.col("dst_rows")).select(
        "submission_id", "logger_id", F.col("ts").alias("_dst_end"), F.col("pos").alias("_p"))
    s_at = sr.select("submission_id", "logger_id", F.col("pos").alias("_p"), F.col("ts").alias("_src_at"))
    ends = d_end.join(s_at, ["submission_id", "logger_id", "_p"], "left")
    out = both.join(ends, ["submission_id", "logger_id"], "left")
    same_len = F.col("src_rows") == F.col("dst_rows")
    same_start = F.col("src_start") == F.col("dst_start")
    same_end = F.coalesce(F.col("_src_at") == F.col("_dst_end"), F.lit(False))
    return out.select("submission_id", "logger_id", "src_rows", "dst_rows", same_len.alias("same_length"),
                      same_start.alias("same_start"), same_end.alias("same_end_at_dst"),
                      (same_len & same_start & same_end).alias("aligned"))

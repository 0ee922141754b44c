"""Reviewer rules, audit corrections and the oxygen-grade transfer."""

from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from sondeqc.operators import edits as ed

READING = ("submission_id string, station_id string, logger_id string, parameter string, seq long, "
           "ts timestamp_ntz, value double, grade string, comment string")
RULE = ("rule_seq long, submission_id string, station_id string, logger_id string, parameter string, "
        "start_ts timestamp_ntz, end_ts timestamp_ntz, above double, below double, new_grade string, "
        "new_comment string")


def _readings(spark):
    rows = [("S", "ST", "L", "TEMP", i, datetime(2024, 6, 1, i), float(i), "A", None) for i in range(6)]
    return spark.createDataFrame(rows, READING)


def test_later_rules_win_separately_for_grade_and_comment(spark):
    rules = spark.createDataFrame([
        (1, "S", "ST", "L", "TEMP", datetime(2024, 6, 1, 0), datetime(2024, 6, 1, 3), None, None, "C", "first"),
        (2, "S", "ST", "L", "TEMP", datetime(2024, 6, 1, 2), datetime(2024, 6, 1, 4), None, None, "B", None),
        (3, "S", "ST", "L", "TEMP", None, None, 4.5, None, "D", "high"),
        (4, "S", "ST", "L", "TEMP", datetime(2024, 6, 1, 1), datetime(2024, 6, 1, 1), None, None, "A", None),
        (5, "S", "OTHER", "L", "TEMP", None, None, None, None, "C", "other station"),
    ], RULE)
    out = {r.seq: r for r in ed.apply_grade_rules(_readings(spark), rules).collect()}
    assert [out[i].grade for i in range(6)] == ["C", "A", "B", "B", "B", "D"]
    assert [out[i].comment for i in range(6)] == ["first", "first", "first", "first", None, "high"]
    assert [out[i].rule_seq for i in range(6)] == [1, 4, 2, 2, 2, 3]


def test_readings_meet_their_rules_in_one_join(spark, capsys):
    ed.apply_grade_rules(_readings(spark), spark.createDataFrame([], RULE)).explain()
    assert capsys.readouterr().out.count("Join") == 1


def test_rule_kinds(spark):
    rules = spark.createDataFrame([
        (1, "S", "ST", "L", "TEMP", datetime(2024, 6, 1, 0), datetime(2024, 6, 1, 3), None, None, "C", None),
        (2, "S", "ST", "L", "TEMP", datetime(2024, 6, 1, 2), datetime(2024, 6, 1, 2), None, None, "C", None),
        (3, "S", "ST", "L", "TEMP", None, None, 1.0, None, "C", None),
        (4, "S", "ST", "L", "TEMP", datetime(2024, 6, 1, 0), datetime(2024, 6, 1, 5), None, 2.0, "C", None),
    ], RULE)
    kinds = {k: sorted(r.rule_seq for r in ed.select_rules(rules, k).collect()) for k in ed.RULE_KINDS}
    assert kinds == {"time_range": [1], "above_cutoff": [3], "below_cutoff_in_range": [4], "points": [2]}


def test_transfer_by_instant_and_occurrence(spark):
    t0, t1 = datetime(2024, 6, 1, 0), datetime(2024, 6, 1, 1)
    rows = [("S", "ST", "L", "DO", 1, t0, 1.0, "C", "bad"), ("S", "ST", "L", "DO", 2, t1, 1.0, None, None),
            ("S", "ST", "L", "DO", 3, t1, 1.0, "B", "second"),
            ("S", "ST", "L", "DOs", 10, t0, 1.0, "E", None), ("S", "ST", "L", "DOs", 11, t1, 1.0, "E", None),
            ("S", "ST", "L", "DOs", 12, t1, 1.0, "E", None), ("S", "ST", "L", "DOs", 13, t1, 1.0, "E", "own")]
    df = spark.createDataFrame(rows, READING)
    out = {r.seq: r for r in ed.transfer_grades(df).collect()}
    assert [(out[s].grade, out[s].comment, out[s].copied) for s in (10, 11, 12, 13)] == [
        ("C", "bad", True), (None, None, True), ("B", "second", True), ("E", "own", False)]
    again = {r.seq: r.grade for r in ed.transfer_grades(
        ed.replace_series(df, ed.transfer_grades(df).drop("copied"))).collect()}
    assert again == {s: out[s].grade for s in out}


AUDIT = T.StructType([T.StructField(n, t) for n, t in [
    ("submission_id", T.StringType()), ("station_id", T.StringType()), ("logger_id", T.StringType()),
    ("parameter", T.StringType()), ("row_no", T.LongType()), ("audit_no", T.LongType()),
    ("audit_ts", T.TimestampNTZType()), ("audit_value", T.DoubleType()), ("comment", T.StringType()),
    ("pos", T.LongType()), ("matched_ts", T.TimestampNTZType()), ("matched_value", T.DoubleType()),
    ("grade", T.StringType())]])
AUDIT_RULE = ("rule_seq long, submission_id string, station_id string, logger_id string, parameter string, "
              "action string, audit_no long, ts timestamp_ntz, pos long, cutoff double, new_grade string, "
              "new_comment string")


def _audits(spark):
    return spark.createDataFrame([
        ("S", "ST", "L", "TEMP", 1, 1, datetime(2024, 6, 1, 0), 10.0, None, 1, datetime(2024, 6, 1, 0), 0.0, "A"),
        ("S", "ST", "L", "TEMP", 2, 2, datetime(2024, 6, 1, 5), 50.0, None, 6, datetime(2024, 6, 1, 5), 5.0, "C"),
    ], AUDIT)


def test_audit_rules(spark):
    rules = spark.createDataFrame([
        (1, "S", "ST", "L", "TEMP", "repoint", 2, datetime(2024, 6, 1, 4), 5, None, "B", None),
        (2, "S", "ST", "L", "TEMP", "void_above", None, None, None, 40.0, None, "probe fouled"),
        (3, "S", "ST", "L", "TEMP", "drop_before", None, datetime(2024, 6, 1, 1), None, None, None, None),
    ], AUDIT_RULE)
    readings = _readings(spark).withColumn("pos", F.col("seq") + 1)
    rp = {r.row_no: r for r in ed.repoint_audit(_audits(spark), rules, readings).collect()}
    assert (rp[2].pos, rp[2].grade, rp[2].matched_value, rp[2].audit_ts) == (5, "B", 4.0, datetime(2024, 6, 1, 4))
    assert rp[1].grade == "A"
    v = {r.row_no: r for r in ed.void_audit_results(_audits(spark), rules).collect()}
    assert (v[2].audit_value, v[2].comment, v[2].grade, v[2].voided) == (None, "probe fouled", "C", True)
    assert [r.row_no for r in ed.drop_early_audits(_audits(spark), rules).collect()] == [2]
    none_early = rules.where("action != 'drop_before'")
    assert ed.drop_early_audits(_audits(spark), none_early).count() == 2

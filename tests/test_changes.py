"""What changes in the results when reviewers edit readings or criteria are replaced."""

from pyspark.sql import functions as F

from sondeqc.operators.edits import changed_series
from sondeqc.operators.readings import K
from sondeqc.plans import jobs
from sondeqc.plans.stages import Stages
from sondeqc.sources.tables import load_inputs


def test_series_change_by_grade_or_comment_only(spark):
    schema = "submission_id string, logger_id string, parameter string, seq long, grade string, comment string"
    rows = [("1", x, "TEMP", i, "A", None) for x in ("same", "grade", "comment", "null") for i in range(3)]
    before = spark.createDataFrame(rows, schema)
    hit = F.col("seq") == 1
    after = before.withColumns({
        "grade": F.when(hit & (F.col("logger_id") == "grade"), "B").when(hit & (F.col("logger_id") == "null"), None).otherwise(F.col("grade")),
        "comment": F.when(hit & (F.col("logger_id") == "comment"), "cleaned")})
    assert {r.logger_id for r in changed_series(before, after).collect()} == {"grade", "comment", "null"}


def _days(df):
    return sorted(map(str, df.select(*K, "date", "grade", F.round("mean", 6), F.round("moving_avg", 6), "comment", "has_history").collect()))


def test_summarizing_touched_submissions_equals_summarizing_all(spark, data_dir, tmp_path):
    s = Stages(load_inputs(spark, f"{data_dir}/sf0.001"))
    first = s.graded.where("grade in ('A', 'B')").agg(F.min(F.struct(*K))).first()[0]
    one = (F.col("submission_id") == first[0]) & (F.col("logger_id") == first[1]) & (F.col("parameter") == first[2])
    edited = s.unedited.withColumn("grade", F.when(one, "C").otherwise(F.col("grade")))  # the series no longer passes the screen
    out = str(tmp_path / "kept")
    before = _days(jobs.summarize_reviewed(spark, s, s.unedited, out))
    daily, affected = jobs.resummarize_job(spark, s, s.unedited, edited, out)
    after = _days(daily)
    assert after == _days(jobs.summarize_reviewed(spark, s, edited, str(tmp_path / "anew"))) != before
    assert first in affected.collect()
    untouched = daily.join(affected, K, "left_anti")
    assert set(_days(untouched)) <= set(before)
    again, affected = jobs.resummarize_job(spark, s, edited, edited, out)
    assert affected.count() == 0 and _days(again) == after


def test_criteria_are_tried_on_every_graded_reading(spark, data_dir, tmp_path):
    inp = load_inputs(spark, f"{data_dir}/sf0.001")
    graded = Stages(inp).graded.groupBy("submission_id", "parameter").count()
    for factor in (1.0, 0.5):
        found = jobs.criteria_trial_job(inp, str(tmp_path / str(factor)), factor)
        total = found.groupBy("submission_id", "parameter").agg(F.sum("n").alias("count"))
        assert sorted(map(tuple, total.collect())) == sorted(map(tuple, graded.collect()))
        changed = found.where("old_grade <> new_grade").collect()
        assert all(r.old_grade < r.new_grade and r.old_grade in "AB" for r in changed)
        assert bool(changed) == (factor < 1)

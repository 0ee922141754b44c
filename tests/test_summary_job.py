from pyspark.sql import functions as F

from sondeqc.operators.readings import K
from sondeqc.plans import jobs
from sondeqc.sources.store import read_store


def test_published_tables_agree_with_the_stitched_days(spark, data_dir, tmp_path):
    out = str(tmp_path)
    days = jobs.summarize_job(spark, f"{data_dir}/sf0.001", out, lookback=True).cache()
    activities = read_store(spark, f"{out}/daily_activities")
    assert days.count() == activities.count() > 0
    means = read_store(spark, f"{out}/daily_results").where("basis = 'Daily Mean'")
    assert means.agg(F.round(F.sum("result"), 6)).first() == days.agg(F.round(F.sum("mean"), 6)).first()
    hourly = read_store(spark, f"{out}/hourly").select(*K, "date").distinct()
    assert hourly.join(days, [*K, "date"], "left_anti").count() == 0

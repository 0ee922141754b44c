import random

from pyspark.sql import functions as F

from sondeqc.operators.percentiles import exact_percentiles

PERCENTS = (0, 1, 25, 50, 90, 99, 100)


def test_equal_to_percentiles_of_whole_groups(spark):
    draw = random.Random(3)
    rows = [("long", draw.gauss(0, 50)) for _ in range(4000)] + [("long", 7.5)] * 2500  # one value holds a third of the group
    rows += [("few", v) for v in (1.0, 2.0, 4.0, 10.0)] + [("one", -3.0), ("none", None), ("few", None), ("same", 2.0), ("same", 2.0)]
    df = spark.createDataFrame(rows, "name string, v double")
    whole = df.where("v is not null").groupBy("name").agg(F.percentile("v", F.array(*[F.lit(p / 100) for p in PERCENTS])).alias("p"))
    expected = {r.name: r.p for r in whole.collect()}
    for ranges in (4, 200):
        assert {r.name: r.percentiles for r in exact_percentiles(df, ["name"], "v", PERCENTS, ranges).collect()} == expected


def test_no_rows(spark):
    assert exact_percentiles(spark.createDataFrame([], "name string, v double"), ["name"], "v", PERCENTS).count() == 0

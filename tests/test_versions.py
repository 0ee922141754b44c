"""Tables of one submission change together, however a job ends."""

from pyspark.sql import functions as F

from sondeqc.sources.versions import open_store, replace_together, switch, write_version


def _tables(spark, readings, audits):
    return {"readings": spark.createDataFrame(readings, "submission_id string, logger_id string, value long"),
            "audits": spark.createDataFrame(audits, "submission_id string, grade string")}


def _found(tables):
    return {name: sorted(map(tuple, df.collect())) for name, df in tables.items()}


def test_readers_never_see_tables_of_different_runs(spark, tmp_path):
    store = str(tmp_path / "store")
    old = _tables(spark, [("01", "L", 1), ("01", "M", 2), ("2", "L", 3)], [("01", "A"), ("2", "B")])
    schemas = {name: df.schema for name, df in old.items()}
    both = old["audits"].select("submission_id")
    replace_together(old, store, both)
    early = open_store(spark, store, schemas)
    before = _found(early)
    assert before == _found(old)

    # the job stops after one of two tables
    new = _tables(spark, [("01", "L", 10)], [])
    write_version(new["readings"], store, "readings", "stopped")
    assert _found(open_store(spark, store, schemas)) == before

    # it runs again: one submission changes, and loses all of its audits
    replace_together(new, store, both.where("submission_id = '01'"))
    late = open_store(spark, store, schemas)
    after = _found(late)
    assert after == {"readings": [("01", "L", 10), ("2", "L", 3)], "audits": [("2", "B")]}
    assert _found(early) == before
    both = early["readings"].withColumn("seen", F.lit("early")).union(late["readings"].withColumn("seen", F.lit("late")))
    assert sorted(r.value for r in both.groupBy("seen", "value").count().collect()) == [1, 2, 3, 3, 10]


def test_a_switch_leaves_other_tables_alone(spark, tmp_path):
    store = str(tmp_path / "store")
    old = _tables(spark, [("1", "L", 1)], [("1", "A")])
    schemas = {name: df.schema for name, df in old.items()}
    replace_together(old, store, old["audits"])
    write_version(_tables(spark, [("1", "L", 5)], [("1", "E")])["readings"], store, "readings", "next")
    switch(store, ["readings"], "next", old["audits"])
    assert _found(open_store(spark, store, schemas)) == {"readings": [("1", "L", 5)], "audits": [("1", "A")]}

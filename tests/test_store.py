from pyspark.sql import functions as F

from sondeqc.plans import jobs
from sondeqc.plans.grading import with_units
from sondeqc.plans.stages import Stages
from sondeqc.sources.store import export_csv, read_csv_export, read_store, write_store
from sondeqc.sources.tables import load_inputs


def test_a_processed_submission_without_rows_loses_its_old_ones(spark, tmp_path):
    path = str(tmp_path / "rejects")
    rows = spark.createDataFrame([("01", "L1", "no_readings"), ("02", "L2", "one_audit"), ("03", "L3", "one_audit")], "submission_id string, logger_id string, reason string")
    write_store(rows, path)
    processed = rows.select("submission_id").where("submission_id <> '03'")
    write_store(rows.where("submission_id = '02'").withColumn("reason", F.lit("repeated_logger")), path, processed=processed)
    found = {(r.submission_id, r.logger_id, r.reason) for r in read_store(spark, path, rows.schema).collect()}
    assert found == {("02", "L2", "repeated_logger"), ("03", "L3", "one_audit")}


def test_units_name_what_values_were_converted_to(spark):
    graded = spark.createDataFrame([("1", "TEMP"), ("2", "TEMP"), ("1", "PH")], "submission_id string, parameter string")
    units = spark.createDataFrame([("TEMP", "deg F"), ("PH", "None")], "charid string, Unit string")
    found = with_units(graded, units, graded.where("submission_id = '1'"))
    assert {tuple(r) for r in found.collect()} == {("1", "TEMP", "deg C"), ("2", "TEMP", "deg F"), ("1", "PH", "None")}


def test_csv_deliveries_belong_to_one_submission_and_leave_sheet_rows_alone(spark, data_dir, tmp_path):
    folder, store = f"{data_dir}/sf0.1", str(tmp_path / "store")
    sheets = spark.createDataFrame([("0000030", "10000018", 1.5)], "submission_id string, logger_id string, value double")
    write_store(sheets, f"{store}/{jobs.GRADED}")
    graded = jobs.grade_csv_job(spark, folder, store)
    counts = graded.agg(F.count("*").alias("n"), F.count_distinct("submission_id", "logger_id", "parameter", "seq").alias("keys")).first()
    assert counts.n == counts["keys"] > 0
    assert read_store(spark, f"{store}/{jobs.GRADED}").count() == 1


def test_text_comes_back_from_csv_as_it_was(spark, tmp_path):
    texts = ["NA", "\\\\NA", "\\", " x ", "two\nlines", 'she said "no", twice', "", None, "plain"]
    rows = spark.createDataFrame([("01", i, t) for i, t in enumerate(texts)], "submission_id string, row_no long, comment string")
    export_csv(rows, path := str(tmp_path / "csv"))
    found = read_csv_export(spark, path, rows.schema)
    assert sorted(found.select(*rows.columns).collect()) == sorted(rows.collect())


def test_a_column_that_is_always_filled_spares_reading_the_others(spark, tmp_path):
    rows = spark.createDataFrame([("1", "TEMP", 1.0), ("1", "TEMP", None)], "submission_id string, parameter string, value double")
    write_store(rows, path := str(tmp_path), processed=spark.createDataFrame([("1",), ("2",)], "submission_id string"))
    held = read_store(spark, path, filled="parameter")
    assert held.count() == 2
    assert "value" not in held.select("submission_id")._jdf.queryExecution().optimizedPlan().toString().splitlines()[1]


def test_a_submission_is_not_scattered_over_many_files(spark, tmp_path):
    rows = spark.range(4000).selectExpr("cast(id % 20 as string) submission_id", "cast(id % 77 as string) logger_id", "'TEMP' parameter", "id seq")
    write_store(rows, str(tmp_path / "store"))
    assert len(list(tmp_path.glob("store/submission_id=*/part-*.parquet"))) == 20
    assert read_store(spark, str(tmp_path / "store")).count() == 4000


def test_audits_are_edited_once_for_all_tables_built_from_them(spark, data_dir):
    s = Stages(load_inputs(spark, f"{data_dir}/sf0.001"))
    assert "Join" not in s.edited_audits._jdf.queryExecution().optimizedPlan().toString()
    assert s.edited_audits.count() > 0

from datetime import date, datetime

import pytest
from sondeqc.plans import jobs
from sondeqc.plans.grading import Cleaned, with_csv_files


@pytest.fixture
def delivery(spark):
    """One submission: a cell that isn't a number, a value that isn't graded, one without a grade and a repeat."""
    at = datetime(2024, 6, 1)
    nan = float("nan")
    sheets = spark.createDataFrame([("1", 1, 5.0, nan), ("1", 2, 5.0, None), ("1", 3, 6.0, 7.0), ("2", 1, None, None)], "submission_id string, row_no long, TEMP_r double, DO_r double")
    key = "submission_id string, logger_id string, parameter string, seq long"
    kept = spark.createDataFrame([("1", "L", "TEMP", 1), ("1", "L", "TEMP", 2), ("1", "L", "TEMP", 3), ("1", "L", "DO", 3)], key)
    stored = spark.createDataFrame(
        [("1", "L", "TEMP", 1, "S", at, "A"), ("1", "L", "TEMP", 2, "S", at, "B"), ("1", "L", "TEMP", 3, "S", at, None)],
        f"{key}, station_id string, ts timestamp_ntz, grade string")
    sites = spark.createDataFrame([("1", "L", None, 1)], "submission_id string, logger_id string, depth string, row_no long")
    return sheets, kept, stored, stored, sites


def test_every_delivered_value_is_accounted_for(delivery):
    found = {tuple(r) for r in jobs.account_for_readings(*delivery).collect()}
    assert found == {("1", 5, 1, 1, 1, 1, 1), ("2", 0, 0, 0, 0, 0, 0)}


def test_doubled_or_lost_readings_fail_the_account(delivery):
    sheets, kept, graded, stored, sites = delivery
    for wrong in (stored.union(stored), stored.where("seq <> 1")):
        with pytest.raises(Exception, match="lost or doubled in submission 1"):
            jobs.account_for_readings(sheets, kept, graded, wrong, sites).collect()


def test_reviewing_a_store_again_leaves_it_as_it_was(spark, data_dir, tmp_path):
    folder, store = f"{data_dir}/sf0.001", str(tmp_path / "store")
    graded = jobs.grade_job(spark, folder, store).count()
    seen = []
    for _ in range(2):
        jobs.edit_job(spark, folder, store)
        jobs.transfer_job(spark, store)
        seen.append(sorted(map(str, jobs.read_store(spark, f"{store}/{jobs.GRADED}").collect())))
    assert seen[0] == seen[1] and len(seen[0]) == graded > 0


def test_files_go_to_the_one_submission_that_they_fit(spark):
    """Made-up names: one fits, one fits two submissions, one has no audit on its day, one lies at another station."""
    day = datetime(2024, 6, 2, 3)  # still the first of June where the loggers are
    none = spark.createDataFrame([], "submission_id string, source string, item string, logger_id string, parameter string, reason string")
    reading = "submission_id string, logger_id string, parameter string, seq long, wall_ts timestamp_ntz, value double, submitted_grade string"
    names = ["07_S1_20240601.csv", "8_S2_20240601.csv", "07_S1_20240603.csv", "07_S9_20240601.csv"]
    cleaned = Cleaned(
        readings=spark.createDataFrame([("1", "07", "TEMP", 5, day, 1.0, None)], reading),
        audits=spark.createDataFrame([("1", "07", "TEMP", day), ("2", "07", "DO", day), ("1", "8", "TEMP", day), ("2", "8", "TEMP", day)],
                                     "submission_id string, logger_id string, parameter string, audit_ts timestamp_ntz"),
        sites=spark.createDataFrame([("1", "07", "S1"), ("2", "07", "S1"), ("1", "8", "S2"), ("2", "8", "S2")],
                                    "submission_id string, logger_id string, station_id string"),
        checks=none, criteria=none, unknown=none,
        csv_readings=spark.createDataFrame([(n, 3 + i, n.split("_")[0], day, v) for n in names for i, v in enumerate([2.0, None])],
                                           "file_name string, seq long, logger_id string, wall_ts timestamp_ntz, value double"))
    found = with_csv_files(cleaned, spark.createDataFrame([(n,) for n in names], "file_name string"))
    assert sorted((r.submission_id, r.seq, r.value, r.delivery) for r in found.readings.collect()) == [("1", 3, 2.0, names[0]), ("1", 5, 1.0, "")]
    assert {(r["item"], r.reason) for r in found.unknown.collect()} == {
        (names[1], "several_submissions"), (names[2], "no_submission"), (names[3], "no_submission")}

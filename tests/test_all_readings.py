"""Grading steps give a row for every reading, also of series that can't be graded."""

from datetime import date
from types import SimpleNamespace

from sondeqc.plans.grading import clean_inputs, grade
from sondeqc.sources.tables import SCHEMAS


def _inputs(spark, **rows):
    def frame(name, schema):
        full = [tuple(row.get(c) for c in schema.names) for row in rows.get(name, [])]
        return spark.createDataFrame(full, schema)

    return SimpleNamespace(**{name: frame(name, schema) for name, schema in SCHEMAS.items()})


def test_series_with_one_audit_keep_their_readings(spark):
    day, loggers = date(2024, 6, 1), ("L1", "L2", "L3")
    audits = [("L1", "8:00:00"), ("L1", "11:00:00"), ("L2", "9:00:00")]
    inp = _inputs(
        spark,
        logger_sheets=[dict(submission_id="1", logger_id=x, row_no=i, reading_date=day, reading_time=f"{8 + i}:00:00", TEMP_r=10.0, TEMP_DQL="B")
                       for x in loggers for i in range(4)],
        site_sheet=[dict(submission_id="1", logger_id=x, station_id=f"S{x}", row_no=i) for i, x in enumerate(loggers)],
        field_audits=[dict(submission_id="1", logger_id=x, parameter="TEMP", audit_date=day, audit_time=t, audit_result=10.0, row_no=i)
                      for i, (x, t) in enumerate(audits)],
        qc_criteria=[dict(charid="TEMP", Qccalc="AbsDiff", prec_A=0.5, prec_B=1.0, acc_A=0.5, acc_B=1.0)],
        parameter_info=[dict(charid="TEMP", Unit="deg C", Method="probe")],
    )
    g = grade(clean_inputs(inp))
    found = {x: [] for x in loggers}
    for r in g.detail.orderBy("logger_id", "pos").collect():
        found[r.logger_id].append((r.audit_grade, r.check_grade, r.combined_grade, r.grade))
    none = ("E", "E", None, None)
    assert found["L1"][0] == ("A", "E", "B", "B") and len(found["L1"]) == 4
    assert found["L2"] == [none, ("E", "E", "E", "E"), none, none]  # deployed at its only audit
    assert found["L3"] == [none] * 4
    assert {r.logger_id for r in g.graded.collect()} == {"L1"}

"""File-name parsing of legacy dumps and CSV line parsing, with awkward rows."""

from datetime import datetime
from sondeqc.sources.logger_csv import read_logger_csv


def test_csv_lines(spark):
    lines = [("L7_100_20230101.csv", 1, "Logger L7 export"), ("L7_100_20230101.csv", 2, "Date,Time,Temp"),
             ("L7_100_20230101.csv", 3, "1/31/23,0:45:00,9.58,3.5,Logged"),
             ("L7_100_20230101.csv", 4, "12/1/99,13:00:00,NA"),
             ("L7_100_20230101.csv", 5, "2/30/23,13:00:00,1.0"),
             ("L7_100_20230101.csv", 6, "")]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    out = {r.seq: r for r in read_logger_csv(df).collect()}
    assert sorted(out) == [3, 4]
    assert (out[3].logger_id, out[3].wall_ts, out[3].value) == ("L7", datetime(2023, 1, 31, 0, 45), 9.58)
    assert (out[4].wall_ts, out[4].value) == (datetime(1999, 12, 1, 13, 0), None)

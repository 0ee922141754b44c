"""CSV logger deliveries: raw text lines to readings.

Each file holds a title line and a header line, then ``M/D/YY,H:MM:SS,value,...``
in logger clock. Files are read as text with their name (``read_text_lines``)
so the whole job stays a distributed scan; parsing is built-in string work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeqc.functions import add_seconds, normalize_id, parse_clock_seconds

HEADER_LINES = 2
_DATE = r"^\s*(\d{1,2})/(\d{1,2})/(\d{2})\s*$"
_TIME = r"^\s*\d{1,2}:\d{2}:\d{2}\s*$"


def read_text_lines(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """``(file_name, line_no, line)`` for every line of the matching files under ``path``.

    Each file is read whole (``wholetext``) so line numbers are exact; a logger
    file is small, while the number of files carries the parallelism.
    """
    raw = (spark.read.option("wholetext", True).option("pathGlobFilter", glob)
           .option("recursiveFileLookup", True).text(path)
           .select(F.url_decode(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)).alias("file_name"),
                   "value"))
    lines = raw.select("file_name", F.posexplode(F.split(F.regexp_replace("value", "\r\n", "\n"), "\n"))
                       .alias("i", "line"))
    return lines.select("file_name", (F.col("i") + 1).cast("long").alias("line_no"), "line")


def parse_two_digit_year(yy) -> F.Column:
    """Two-digit years 69-99 are 19xx, others 20xx."""
    return F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)


def read_logger_csv(csv_lines: DataFrame, header_lines: int = HEADER_LINES) -> DataFrame:
    """Parse lines after the header into ``(file_name, seq, logger_id, wall_ts, value)``.

    A line gives a row when its first field is a ``M/D/YY`` date and its second
    a ``H:MM:SS`` time; the value is the third field as a double, null when
    empty, ``NA`` or unreadable (the row stays). Later fields are ignored.
    """
    fields = F.split(F.col("line"), ",")
    f1, f2 = F.get(fields, 0), F.get(fields, 1)
    f3 = F.trim(F.get(fields, 2))
    month = F.regexp_extract(f1, _DATE, 1).cast("int")
    day = F.regexp_extract(f1, _DATE, 2).cast("int")
    year = parse_two_digit_year(F.regexp_extract(f1, _DATE, 3).cast("int"))
    date = F.when(f1.rlike(_DATE), F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)))
    secs = F.when(f2.rlike(_TIME), parse_clock_seconds(f2))
    value = F.expr("try_cast(_f3 as double)")
    df = (csv_lines.where(F.col("line_no") > header_lines)
          .withColumn("_f3", f3)
          .select("file_name", F.col("line_no").alias("seq"),
                  normalize_id(F.substring_index("file_name", "_", 1)).alias("logger_id"),
                  add_seconds(date, secs).alias("wall_ts"),
                  F.when(F.upper(F.col("_f3")).isin("NA", "NAN", ""), F.lit(None).cast("double"))
                  .otherwise(value).alias("value")))
    return df.where(F.col("wall_ts").isNotNull())


#: Reference SQL (DuckDB) of CSV line parsing.
READ_LOGGER_CSV_SQL = r"""
WITH f AS (
  SELECT file_name, line_no,
         split_part(line, ',', 1) AS f1, split_part(line, ',', 2) AS f2, trim(split_part(line, ',', 3)) AS f3
  FROM csv_lines WHERE line_no > 2
), p AS (
  SELECT *, regexp_extract(f1, '^\s*(\d{1,2})/(\d{1,2})/(\d{2})\s*$', 1) AS mo,
            regexp_extract(f1, '^\s*(\d{1,2})/(\d{1,2})/(\d{2})\s*$', 2) AS dd,
            regexp_extract(f1, '^\s*(\d{1,2})/(\d{1,2})/(\d{2})\s*$', 3) AS yy,
            regexp_extract(f2, '^\s*(\d{1,2}):(\d{2}):(\d{2})\s*$', 1) AS hh,
            regexp_extract(f2, '^\s*(\d{1,2}):(\d{2}):(\d{2})\s*$', 2) AS mi,
            regexp_extract(f2, '^\s*(\d{1,2}):(\d{2}):(\d{2})\s*$', 3) AS ss
  FROM f
), t AS (
  SELECT file_name, line_no, f3,
         try_cast(make_date(CASE WHEN CAST(yy AS INT) >= 69 THEN 1900 ELSE 2000 END + CAST(yy AS INT),
                            CAST(mo AS INT), CAST(dd AS INT)) AS TIMESTAMP) AS d,
         CAST(hh AS INT) * 3600 + CAST(mi AS INT) * 60 + CAST(ss AS INT) AS secs
  FROM p WHERE mo <> '' AND hh <> '' AND CAST(hh AS INT) < 24 AND CAST(mi AS INT) < 60 AND CAST(ss AS INT) < 60
)
SELECT file_name, line_no AS seq, nullif(trim(split_part(split_part(file_name, '_', 1), '.', 1)), '') AS logger_id,
       d + to_seconds(secs) AS wall_ts,
       CASE WHEN upper(f3) IN ('NA', 'NAN', '') THEN NULL ELSE try_cast(f3 AS DOUBLE) END AS value
FROM t WHERE d IS NOT NULL
"""

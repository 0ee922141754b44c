"""Declared schemas of the input tables and a lazy loader for a folder of them.

Every table is read with its declared schema, so nothing depends on type
inference and ids keep their leading zeros. Timestamps are ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


S, D, L, TS, DT = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampNTZType(), T.DateType()

# Parameter columns of a logger sheet, in sheet order: value ``<P>_r`` and submitted grade ``<P>_DQL``.
SHEET_PARAMETERS = ["DO", "TEMP", "COND", "DOs", "adjDO", "TURB", "Q", "PH"]


def _struct(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "logger_sheets": _struct(
        ("submission_id", S), ("logger_id", S), ("row_no", L), ("reading_date", DT), ("reading_time", S),
        *[c for p in SHEET_PARAMETERS for c in ((f"{p}_r", D), (f"{p}_DQL", S))]),
    "csv_lines": _struct(("file_name", S), ("line_no", L), ("line", S)),
    "site_sheet": _struct(("submission_id", S), ("logger_id", S), ("station_id", S), ("station_description", S),
                          ("deploy_depth", S), ("comments", S), ("row_no", L)),
    "field_audits": _struct(("submission_id", S), ("logger_id", S), ("parameter", S), ("audit_date", DT),
                            ("audit_time", S), ("audit_result", D), ("logger_result", D), ("comments", S),
                            ("row_no", L)),
    "calibration_checks": _struct(("submission_id", S), ("logger_id", S), ("parameter", S), ("date_time", TS),
                                  ("expected_result", D), ("logger_result", D), ("dql", S), ("comments", S),
                                  ("row_no", L)),
    "grade_edits": _struct(("rule_seq", L), ("submission_id", S), ("station_id", S), ("logger_id", S),
                           ("parameter", S), ("start_ts", TS), ("end_ts", TS), ("above", D), ("below", D),
                           ("new_grade", S), ("new_comment", S)),
    "audit_edits": _struct(("rule_seq", L), ("submission_id", S), ("station_id", S), ("logger_id", S),
                           ("parameter", S), ("action", S), ("audit_no", L), ("ts", TS), ("pos", L),
                           ("cutoff", D), ("new_grade", S), ("new_comment", S)),
    "file_listing": _struct(("path", S), ("size_bytes", L), ("modified", TS)),
    "qc_criteria": _struct(("charid", S), ("Qccalc", S), ("prec_A", D), ("prec_B", D), ("acc_A", D),
                           ("acc_B", D), ("AnomDiel", D), ("AnomMax", D), ("AnomMin", D), ("AnomMnL", D),
                           ("AnomMnH", D)),
    "parameter_info": _struct(("charid", S), ("Unit", S), ("Method", S)),
    "wq_standards": _struct(("parameter", S), ("standard_name", S), ("limit_value", D), ("direction", S)),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class Inputs:
    """The tables of one input folder, read lazily and at most once per object."""

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.prepare(name, read_table(self.spark, self.folder, name))
        return self._cache[name]

    def prepare(self, name: str, df: DataFrame) -> DataFrame:
        """Hook applied once to each table as it is first read."""
        return df

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def load_inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs(spark, folder)

"""Loading published tables into the results database, idempotently.

Four target tables take, in this order, activities, activity groups, the
group-activity junction and results; continuous data is loaded before
audits. Rows whose id already exists in the target are skipped (an anti-join
on the id), so a second load of the same input appends nothing. Targets are
Parquet tables under a folder, or JDBC tables when a URL is given.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sondeqc.session import materialize

S, D, TS = T.StringType(), T.DoubleType(), T.TimestampNTZType()

#: Column types of the four target tables where they are created by the first load.
TARGET_SCHEMAS = {
    "activities": T.StructType([T.StructField(n, t, True) for n, t in [
        ("activity_id", S), ("activity_type", S), ("submission_id", S), ("station_id", S), ("description", S),
        ("start_ts", TS), ("start_zone", S), ("end_ts", TS), ("end_zone", S), ("media", S), ("org", S),
        ("method", S), ("equipment", S), ("depth", S), ("depth_unit", S), ("org_comment", S)]]),
    "groups": T.StructType([T.StructField(n, S, True) for n in ["group_id", "group_type"]]),
    "junction": T.StructType([T.StructField(n, S, True) for n in ["group_id", "activity_id"]]),
    "results": T.StructType([T.StructField(n, t, True) for n, t in [
        ("result_id", S), ("activity_id", S), ("parameter", S), ("result", D), ("unit", S), ("method", S),
        ("result_type", S), ("analysis_start", TS), ("analysis_start_zone", S), ("analysis_end", TS),
        ("analysis_end_zone", S), ("dql", S), ("basis", S), ("time_basis", S), ("status", S), ("comment", S)]]),
}

#: Id columns that make a target row unique.
TARGET_KEYS = {"activities": ["activity_id"], "groups": ["group_id"], "junction": ["group_id", "activity_id"],
               "results": ["result_id"]}


def conform_to_target(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the target's columns in its order, cast to its types; missing columns become nulls."""
    have = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


class ParquetTargets:
    """Target tables as Parquet folders ``<root>/<table>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def existing(self, table: str) -> DataFrame:
        schema = TARGET_SCHEMAS[table]
        try:
            return self.spark.read.schema(schema).parquet(self.path(table))
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def append(self, table: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(table))


class JdbcTargets:
    """Target tables in a database reached by JDBC. They must exist: their column types are the ones rows are cast to."""

    def __init__(self, spark: SparkSession, url: str, properties: dict | None = None):
        self.spark, self.url, self.props = spark, url, properties or {}

    def existing(self, table: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, table, properties=self.props)

    def append(self, table: str, df: DataFrame) -> None:
        df.write.mode("append").jdbc(self.url, table, properties=self.props)


def load_tables(targets, batches: list[tuple[str, DataFrame]]) -> dict[str, DataFrame]:
    """Append each ``(table, rows)`` batch in order, skipping ids already present.

    Rows are conformed to the target schema and made distinct first. Returns,
    per batch, the rows that were appended (materialized before the append,
    so the count does not change once they are in the target).
    """
    appended: dict[str, list[DataFrame]] = {}
    for table, rows in batches:
        held = targets.existing(table)
        rows = conform_to_target(rows, held.schema).distinct()
        keys = TARGET_KEYS[table]
        new = rows.join(held.select(*keys), keys, "left_anti").select(*held.columns)
        new = materialize(new)
        targets.append(table, new)
        appended.setdefault(table, []).append(new)
    return appended

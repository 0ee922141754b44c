"""Stores whose tables change together.

A job that replaces several tables of a submission writes each under a version that nobody reads yet. Then it adds one
small file to the store's list of versions. That file appears whole or not at all, so readers find all of the new tables
or none. A job stopped before has changed nothing that can be read, and only needs to run again.

Files of earlier versions stay, so whoever opened the store before a switch reads on undisturbed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sondeqc.sources.store import PARTITION, together

#: The list of versions: since switch ``number``, the rows of a submission in a table are those of ``version``.
SWITCHES = "submission_id string, table_name string, version string, number long"
_LIST = "versions"


def write_version(df: DataFrame, store: str, name: str, version: str) -> None:
    """Write rows of the table ``name`` under a version, unseen by readers until :func:`switch`."""
    together(df).write.partitionBy(PARTITION).parquet(f"{store}/{name}/version={version}")


def switch(store: str, names: list[str], version: str, submissions: DataFrame) -> None:
    """Let readers find ``version`` of the named tables, for all ``submissions`` at once.

    A submission without rows in that version is empty from then on. Other tables and submissions stay as they are.
    """
    spark = submissions.sparkSession
    spark.createDataFrame([], SWITCHES).write.mode("ignore").parquet(f"{store}/{_LIST}")
    last = _switches(spark, store).agg(F.max("number")).first()[0] or 0
    rows = submissions.select(PARTITION).distinct().select(
        PARTITION, F.explode(F.array(*map(F.lit, names))).alias("table_name"), F.lit(version).alias("version"), F.lit(last + 1).cast("long").alias("number"))
    rows.coalesce(1).write.mode("append").parquet(f"{store}/{_LIST}")  # one file: a row for each submission and table


def replace_together(tables: dict[str, DataFrame], store: str, submissions: DataFrame) -> None:
    """Replace all that ``store`` holds of the submissions in the given tables."""
    version = uuid.uuid4().hex
    for name, df in tables.items():
        write_version(df, store, name, version)
    switch(store, list(tables), version, submissions)


def open_store(spark: SparkSession, store: str, schemas: dict[str, T.StructType]) -> dict[str, DataFrame]:
    """The tables as they are now, all from one look at the list of versions; later switches don't change them.

    Only folders of versions still in use are read. Their names come to the driver: one for each job whose results stand.
    """
    last = _switches(spark, store).agg(F.max("number")).first()[0]
    # the number tells this reader's plan from those of earlier and later ones, which Spark would take for equal by their path
    now = (_switches(spark, store).where(F.col("number") <= last).groupBy(PARTITION, "table_name")
           .agg(F.max(F.struct("number", "version"))["version"].alias("version")))
    used = now.select("table_name", "version").distinct().collect()
    return {name: _rows(spark, f"{store}/{name}", schema, sorted(r.version for r in used if r.table_name == name))
            .join(now.where(F.col("table_name") == name), [PARTITION, "version"], "left_semi")
            .select(*schema.names) for name, schema in schemas.items()}


def _switches(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(SWITCHES).parquet(f"{store}/{_LIST}")


def _rows(spark: SparkSession, path: str, schema: T.StructType, versions: list[str]) -> DataFrame:
    """Rows of the given versions. Ids are text, so that they keep their leading zeros."""
    held = T.StructType([*(f for f in schema if f.name != PARTITION), *(T.StructField(c, T.StringType()) for c in ("version", PARTITION))])
    if not versions:
        return spark.createDataFrame([], held)
    return spark.read.schema(held).option("basePath", path).parquet(*[f"{path}/version={v}" for v in versions])

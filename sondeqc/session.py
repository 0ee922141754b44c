"""Session-level helpers: the shared work folder and written stage tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables: the session's ``spark.checkpoint.dir``.

    The driver and all executors read and write it, so the library never picks one itself.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the work folder for one run of one job."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared work folder and continue from it.

    Cuts the lineage at a stage boundary: later plans that read the result
    several times (self-joins, unions) do not recompute it, a lost executor
    re-reads the written table instead of re-running the stage, and the
    optimizer plans later stages from the written file statistics.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

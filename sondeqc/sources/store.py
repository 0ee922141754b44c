"""The graded store: Parquet tables partitioned by submission, and CSV exports.

Writing a submission again replaces its partition whole (dynamic partition
overwrite), so re-running a job for a submission never leaves a mix of old
and new rows, and a rerun with the same input leaves the same store.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION = "submission_id"
#: CSV that keeps text as it is: quotes are doubled, outer spaces stay, an empty text is ``""``.
EXACT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def together(df: DataFrame, partition: str = PARTITION) -> DataFrame:
    """Rows of one partition value in one task, or in several if they are many.

    A task writes a file for each value that it holds, and small files cost far more time than their rows. So values aren't
    spread over all tasks; Spark splits those with more rows than a task should have.
    """
    return df.hint("rebalance", F.col(partition))


def write_store(df: DataFrame, path: str, partition: str = PARTITION, processed: DataFrame | None = None) -> None:
    """Write ``df`` partitioned by ``partition``; partitions present in ``df`` are replaced whole.

    ``processed`` lists the partition values that this run dealt with. Each gets a row of nulls that ``read_store``
    leaves out, so one that yields no rows is replaced too and nothing of an earlier run stays behind.
    """
    if processed is not None:
        df = df.unionByName(processed.select(partition).distinct(), allowMissingColumns=True)
    (together(df, partition).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path))


def read_store(spark: SparkSession, path: str, schema=None, partition: str = PARTITION, filled: str | None = None) -> DataFrame:
    """Read a store table; the partition column is always text, so ids keep their leading zeros.

    Without ``schema`` the file schema is taken from the files and only the
    partition column's type is overridden. ``filled`` names a column that every row of the table has; rows of nulls are told
    by it alone, so other columns aren't read for that.
    """
    if schema is None:
        found = spark.read.parquet(path).schema
        schema = T.StructType([T.StructField(f.name, T.StringType(), True) if f.name == partition else f
                               for f in found.fields])
    held = spark.read.schema(schema).option("basePath", path).parquet(path)
    if filled:
        return held.where(F.col(filled).isNotNull())
    return held.where(reduce(or_, [F.col(c).isNotNull() for c in held.columns if c != partition], F.lit(False)))


def export_csv(df: DataFrame, path: str, null_value: str = "NA", partition: str | None = PARTITION) -> None:
    """CSV with a header, nulls written as ``null_value``, optionally one folder per partition value.

    A text that reads like a null gets a backslash before it, and so does one that begins with a backslash. Where nulls
    are written as nothing, an empty text is read back as null.
    """
    def plain(c: F.Column) -> F.Column:
        alike = c.startswith("\\") | (c == null_value if null_value else F.lit(False))
        return F.when(alike, F.concat(F.lit("\\"), c)).otherwise(c)

    w = _texts(df, plain, partition).write.mode("overwrite").options(nullValue=null_value, emptyValue='""', **EXACT)
    if partition:
        w = w.partitionBy(partition)
    w.csv(path)


def read_csv_export(spark: SparkSession, path: str, schema, null_value: str = "NA") -> DataFrame:
    """Read an export back with the stored schema (partition column included in ``schema``)."""
    held = spark.read.options(nullValue=null_value, basePath=path, multiLine=True, **EXACT).schema(schema).csv(path)
    return _texts(held, lambda c: F.when(c.startswith("\\"), F.substr(c, F.lit(2))).otherwise(c))


def _texts(df: DataFrame, change, partition: str | None = None) -> DataFrame:
    """Change every text column but the partition's."""
    return df.select([change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) and f.name != partition else f.name
                      for f in df.schema])

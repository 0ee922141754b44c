"""Calibration checks: nearest-reading match, grades and the worst grade per reading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeqc.functions import ladder
from sondeqc.operators.asof import nearest, neighbors
from sondeqc.operators.readings import K

#: Parameters whose checks are graded on the relative difference.
RELATIVE_CHECK_PARAMETERS = ("TURB", "COND", "Q")


def match_checks(checks: DataFrame, readings: DataFrame) -> DataFrame:
    """Each check takes the reading nearest its time, the earlier on a tie.

    No tolerance: a check before logging began lands on the first reading.
    Checks of series without readings give no rows.
    """
    nb = neighbors(readings, checks.select(*K, "row_no", "check_ts"), "row_no", "check_ts")
    nb = nb.withColumn("row_no", F.col("row_no").cast("long"))
    df = checks.join(nb, K + ["row_no"])
    m = nearest("check_ts", "prev_le", "next_ge")
    return (df.withColumn("_m", m).where(F.col("_m").isNotNull())
            .withColumn("pos", F.col("_m.pos")).withColumn("matched_ts", F.col("_m.ts"))
            .drop("_m", "prev_lt", "prev_le", "next_ge", "next_gt"))


def grade_checks(checks: DataFrame, criteria: DataFrame,
                 relative_parameters=RELATIVE_CHECK_PARAMETERS) -> DataFrame:
    """Grade checks on accuracy limits.

    Relative parameters: ``round(|l-e|/e, 5)`` (half to even), or ``|l-e|``
    against ten times the limits when ``e = 0``. Others: ``|l-e|``. A null
    difference or null limits give E.
    """
    crit = criteria.select("parameter", "acc_A", "acc_B")
    df = checks.join(crit, "parameter", "left")
    e, l = F.col("expected_result"), F.col("logger_result")
    absdiff = F.abs(l - e)
    rel = F.col("parameter").isin(*relative_parameters)
    zero = rel & (e == 0)
    difference = (F.when(zero, absdiff)
                  .when(rel, F.bround(absdiff / F.when(e != 0, e), 5))
                  .otherwise(absdiff))
    lim_a = F.when(zero, F.col("acc_A") * 10).otherwise(F.col("acc_A"))
    lim_b = F.when(zero, F.col("acc_B") * 10).otherwise(F.col("acc_B"))
    grade = F.when(lim_a.isNull() | lim_b.isNull(), F.lit("E")).otherwise(ladder(difference, lim_a, lim_b))
    return df.withColumn("difference", difference).withColumn("grade", grade).drop("acc_A", "acc_B")


def worst_check_per_reading(graded_checks: DataFrame) -> DataFrame:
    """Checks landing on one reading reduce to their worst grade."""
    return graded_checks.groupBy(*K, "pos").agg(F.max("grade").alias("grade"),
                                                F.count(F.lit(1)).alias("n_checks"))

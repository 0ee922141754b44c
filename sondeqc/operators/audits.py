"""Field audits: roles, as-of matching to readings, differences and grades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sondeqc.functions import DEFAULT_ZONE, civil_date, ladder
from sondeqc.operators.asof import nearest, neighbors
from sondeqc.operators.clean import CLEAN_AUDITS_SQL
from sondeqc.operators.readings import K

#: Mean audit/logger value above which turbidity is compared relatively.
TURBIDITY_SWITCH = 20.0


def label_audit_roles(audits: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Rank audits of each series by ``(audit_ts, row_no)``: deploy, middle or retrieve.

    ``deploy_date`` is the civil date of the first audit, on every row.
    """
    w = Window.partitionBy(*K).orderBy("audit_ts", "row_no")
    whole = Window.partitionBy(*K)
    n = F.count(F.lit(1)).over(whole)
    df = audits.withColumn("audit_no", F.row_number().over(w).cast("long")).withColumn("n_audits", n)
    role = (F.when(F.col("audit_no") == 1, F.lit("deploy"))
            .when(F.col("audit_no") == F.col("n_audits"), F.lit("retrieve")).otherwise(F.lit("middle")))
    first_ts = F.min_by("audit_ts", F.struct("audit_ts", "row_no")).over(whole)
    return df.withColumn("role", role).withColumn("deploy_date", civil_date(first_ts, zone))


def match_audits(roles: DataFrame, readings: DataFrame) -> DataFrame:
    """As-of match of each audit to one reading by role and comment.

    Deploy: first reading at or after the audit. Retrieve: last at or before.
    Middle: ``before cleaning`` takes the last strictly before, else ``final
    audit`` the first strictly after, else the nearest (earlier on a tie).
    Unmatched audits keep null match columns.
    """
    nb = neighbors(readings, roles.select(*K, "row_no", "audit_ts"), "row_no", "audit_ts")
    nb = nb.withColumn("row_no", F.col("row_no").cast("long"))
    df = roles.join(nb, K + ["row_no"], "left")
    comment = F.lower(F.coalesce(F.col("comment"), F.lit("")))
    chosen = (F.when(F.col("role") == "deploy", F.col("next_ge"))
              .when(F.col("role") == "retrieve", F.col("prev_le"))
              .when(comment.contains("before cleaning"), F.col("prev_lt"))
              .when(comment.contains("final audit"), F.col("next_gt"))
              .otherwise(nearest("audit_ts", "prev_le", "next_ge")))
    return (df.withColumn("_m", chosen)
            .withColumn("matched_pos", F.col("_m.pos")).withColumn("matched_ts", F.col("_m.ts"))
            .withColumn("matched_value", F.col("_m.value"))
            .drop("_m", "prev_lt", "prev_le", "next_ge", "next_gt"))


def _safe_ratio(num, den):
    """``num / den`` with a nonzero numerator over zero as +infinity and 0/0 as null."""
    return (F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
            .when(den == 0, F.when(num != 0, F.lit(float("inf"))))
            .otherwise(num / den))


def audit_difference(matched: DataFrame, criteria: DataFrame,
                     turbidity_switch: float = TURBIDITY_SWITCH) -> DataFrame:
    """Difference of each audit from the logger under its parameter's method.

    ``l`` is the reported logger value, else the matched reading. AbsDiff is
    ``|a-l|``; PerDiff divides by ``l`` for deploy/retrieve and by ``a`` for
    middle audits. A parameter with both methods (turbidity) uses
    ``|a-l|/m`` with ``m = (a+l)/2`` when ``m`` exceeds the switch, else
    ``|a-l|``. No criteria gives null difference and method. Adds the
    precision limits of the method used (``lim_A``, ``lim_B``).
    """
    crit = criteria.select("parameter", F.col("method").alias("_cm"), "abs_prec_A", "abs_prec_B", "per_prec_A",
                           "per_prec_B")
    df = matched.join(crit, "parameter", "left")
    a = F.col("audit_value")
    l = F.coalesce(F.col("logger_value"), F.col("matched_value"))
    diff = a - l
    end_audit = F.col("role").isin("deploy", "retrieve")
    per = F.abs(_safe_ratio(diff, F.when(end_audit, l).otherwise(a)))
    m = (a + l) / 2
    use_per_switch = m > F.lit(turbidity_switch)
    method = (F.when(F.col("_cm") == "switch", F.when(use_per_switch, F.lit("PerDiff")).otherwise(F.lit("AbsDiff")))
              .otherwise(F.col("_cm")))
    difference = (F.when(F.col("_cm").isNull(), F.lit(None).cast("double"))
                  .when(F.col("_cm") == "switch",
                        F.when(use_per_switch, F.abs(_safe_ratio(diff, m))).otherwise(F.abs(diff)))
                  .when(F.col("_cm") == "PerDiff", per)
                  .otherwise(F.abs(diff)))
    is_per = method == "PerDiff"
    return (df.withColumn("method", method)
            .withColumn("logger_used", l)
            .withColumn("difference", F.when(a.isNotNull() & l.isNotNull(), difference))
            .withColumn("lim_A", F.when(is_per, F.col("per_prec_A")).otherwise(F.col("abs_prec_A")))
            .withColumn("lim_B", F.when(is_per, F.col("per_prec_B")).otherwise(F.col("abs_prec_B")))
            .drop("_cm", "abs_prec_A", "abs_prec_B", "per_prec_A", "per_prec_B"))


def grade_audits(differences: DataFrame) -> DataFrame:
    """E for a null difference, else A/B/C against the strict precision limits (infinity is C)."""
    return differences.withColumn("grade", ladder("difference", "lim_A", "lim_B"))


#: Reference SQL (DuckDB) of audit roles, over the raw ``field_audits`` and ``parameter_info`` tables.
LABEL_AUDIT_ROLES_SQL = """
WITH a AS ({clean}),
r AS (
  SELECT *,
         row_number() OVER (PARTITION BY submission_id, logger_id, parameter ORDER BY audit_ts, row_no) AS audit_no,
         count(*) OVER (PARTITION BY submission_id, logger_id, parameter) AS n,
         first_value(audit_ts) OVER (PARTITION BY submission_id, logger_id, parameter
                                     ORDER BY audit_ts, row_no) AS first_ts
  FROM a
)
SELECT submission_id, row_no, logger_id, parameter, audit_no,
       CASE WHEN audit_no = 1 THEN 'deploy' WHEN audit_no = n THEN 'retrieve' ELSE 'middle' END AS role,
       CAST(timezone('America/Los_Angeles', timezone('UTC', first_ts)) AS DATE) AS deploy_date
FROM r
""".format(clean=CLEAN_AUDITS_SQL)

"""Cleaning of submission sheets and lookups.

Sites, audits and checks arrive as typed-in spreadsheets: ids carry float
residue (``.0``) or spaces, parameter codes come in any case, times are civil
wall time. These operators normalize them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeqc.functions import (DEFAULT_ZONE, blank_to_null, civil_to_utc, combine_date_time, nan_to_null,
                               normalize_id)


def parameter_codes(parameters: DataFrame) -> DataFrame:
    """``(code_key, code)``: the upper-cased trimmed spelling and the official code."""
    return (parameters.select(F.upper(F.trim("charid")).alias("code_key"), F.col("charid").alias("code"))
            .where(F.col("code").isNotNull()).dropDuplicates(["code_key"]))


def with_canonical_parameter(df: DataFrame, parameters: DataFrame, raw_col: str = "parameter",
                             out_col: str = "code") -> DataFrame:
    """Left-join the official code of ``raw_col`` (case and surrounding space ignored)."""
    codes = parameter_codes(parameters)
    return (df.withColumn("code_key", F.upper(F.trim(raw_col)))
            .join(codes, "code_key", "left").drop("code_key")
            .withColumnRenamed("code", out_col))


def canonicalize_parameter(audits: DataFrame, checks: DataFrame, parameters: DataFrame) -> DataFrame:
    """Distinct raw parameter spellings of audits and checks with their official code (or null)."""
    raw = (audits.select(F.lit("field_audits").alias("source"), F.col("parameter").alias("raw_parameter"))
           .unionByName(checks.select(F.lit("calibration_checks").alias("source"),
                                      F.col("parameter").alias("raw_parameter")))
           .distinct())
    return with_canonical_parameter(raw, parameters, "raw_parameter", "code")


def clean_sites(sites: DataFrame) -> DataFrame:
    """Site rows with a logger id; ids normalized, depth text kept whole (``0.5`` stays ``0.5``)."""
    return (sites.select(
        "submission_id", "row_no",
        normalize_id("logger_id").alias("logger_id"),
        normalize_id("station_id").alias("station_id"),
        F.col("station_description").alias("description"),
        blank_to_null("deploy_depth").alias("depth"),
        F.col("comments").alias("site_comment"))
        .where(F.col("logger_id").isNotNull()))


def _audits_usable(audits: DataFrame) -> DataFrame:
    """Audit rows with a logger, a date and a readable time, before parameter checks."""
    civil = combine_date_time(F.col("audit_date"), F.col("audit_time"))
    return (audits.withColumn("logger_id", normalize_id("logger_id"))
            .withColumn("civil_ts", civil)
            .where(F.col("logger_id").isNotNull() & F.col("civil_ts").isNotNull()))


def clean_audits(audits: DataFrame, parameters: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Field audits with normalized ids, official parameter codes and UTC ``audit_ts``.

    Rows with no result stay: they still bound the deployment. Unknown
    parameters are dropped here (see ``rejects``). Repeated rows stay separate.
    """
    df = with_canonical_parameter(_audits_usable(audits), parameters)
    return df.where(F.col("code").isNotNull()).select(
        "submission_id", "row_no", "logger_id", F.col("code").alias("parameter"),
        civil_to_utc("civil_ts", zone).alias("audit_ts"),
        nan_to_null("audit_result").alias("audit_value"),
        nan_to_null("logger_result").alias("logger_value"),
        F.col("comments").alias("comment"))


def _checks_usable(checks: DataFrame) -> DataFrame:
    return (checks.withColumn("logger_id", normalize_id("logger_id"))
            .withColumn("expected_result", nan_to_null("expected_result"))
            .where(F.col("logger_id").isNotNull() & F.col("date_time").isNotNull()
                   & F.col("expected_result").isNotNull()))


def clean_checks(checks: DataFrame, parameters: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Calibration checks with logger, time and expected value; UTC ``check_ts``."""
    df = with_canonical_parameter(_checks_usable(checks), parameters)
    return df.where(F.col("code").isNotNull()).select(
        "submission_id", "row_no", "logger_id", F.col("code").alias("parameter"),
        civil_to_utc("date_time", zone).alias("check_ts"),
        "expected_result", nan_to_null("logger_result").alias("logger_result"), "dql", "comments")


def unknown_parameter_rows(audits: DataFrame, checks: DataFrame, parameters: DataFrame) -> DataFrame:
    """Otherwise usable audits and checks whose parameter matches no code."""
    a = (with_canonical_parameter(_audits_usable(audits), parameters).where(F.col("code").isNull())
         .select("submission_id", F.lit("field_audits").alias("source"), F.col("row_no").cast("string").alias("item"),
                 "logger_id", "parameter"))
    c = (with_canonical_parameter(_checks_usable(checks), parameters).where(F.col("code").isNull())
         .select("submission_id", F.lit("calibration_checks").alias("source"),
                 F.col("row_no").cast("string").alias("item"), "logger_id", "parameter"))
    return a.unionByName(c).withColumn("reason", F.lit("unknown_parameter"))


def collapse_criteria(criteria: DataFrame) -> DataFrame:
    """One row per parameter, so a parameter with two methods cannot fan out a join.

    Audit precision limits are kept per method (``abs_*`` and ``per_*``);
    ``method`` is the single method, or ``switch`` when both exist (the
    turbidity rule picks one per audit). Check accuracy limits come from the
    row with a non-null ``acc_A``; anomaly limits from the relative row when
    there are two, else the only row.
    """
    c = criteria.dropDuplicates(["charid", "Qccalc"])
    doubles = ["prec_A", "prec_B", "acc_A", "acc_B", "AnomDiel", "AnomMax", "AnomMin", "AnomMnL", "AnomMnH"]
    c = c.select("charid", "Qccalc", *[nan_to_null(x).alias(x) for x in doubles])
    is_abs = F.col("Qccalc") == "AbsDiff"
    is_per = F.col("Qccalc") == "PerDiff"
    anom_rank = F.when(is_per, 0).otherwise(1)
    anom = F.struct(*[F.col(x) for x in ["AnomDiel", "AnomMax", "AnomMin", "AnomMnL", "AnomMnH"]])
    acc = F.struct(F.col("acc_A"), F.col("acc_B"))
    out = c.groupBy(F.col("charid").alias("parameter")).agg(
        F.max(F.when(is_abs, F.col("prec_A"))).alias("abs_prec_A"),
        F.max(F.when(is_abs, F.col("prec_B"))).alias("abs_prec_B"),
        F.max(F.when(is_per, F.col("prec_A"))).alias("per_prec_A"),
        F.max(F.when(is_per, F.col("prec_B"))).alias("per_prec_B"),
        F.count_if(is_abs).alias("n_abs"), F.count_if(is_per).alias("n_per"),
        F.min_by(acc, F.when(F.col("acc_A").isNotNull(), 0).otherwise(1)).alias("acc"),
        F.min_by(anom, anom_rank).alias("anom"),
    )
    method = (F.when((F.col("n_abs") > 0) & (F.col("n_per") > 0), F.lit("switch"))
              .when(F.col("n_per") > 0, F.lit("PerDiff")).otherwise(F.lit("AbsDiff")))
    return out.select("parameter", method.alias("method"), "abs_prec_A", "abs_prec_B", "per_prec_A",
                      "per_prec_B", F.col("acc.acc_A").alias("acc_A"), F.col("acc.acc_B").alias("acc_B"),
                      "anom.*")


#: Reference SQL (DuckDB) of the cleaned site rows, over the raw ``site_sheet`` table.
CLEAN_SITES_SQL = """
SELECT submission_id, row_no,
       nullif(trim(split_part(logger_id, '.', 1)), '') AS logger_id,
       nullif(trim(split_part(station_id, '.', 1)), '') AS station_id,
       station_description AS description,
       nullif(trim(deploy_depth), '') AS depth,
       comments AS site_comment
FROM site_sheet
WHERE nullif(trim(split_part(logger_id, '.', 1)), '') IS NOT NULL
"""

#: Reference SQL (DuckDB) of raw parameter spellings and their official codes.
CANONICAL_PARAMETER_SQL = """
WITH raw AS (
  SELECT DISTINCT 'field_audits' AS source, parameter AS raw_parameter FROM field_audits
  UNION
  SELECT DISTINCT 'calibration_checks', parameter FROM calibration_checks
)
SELECT r.source, r.raw_parameter, p.charid AS code
FROM raw r LEFT JOIN parameter_info p ON upper(trim(r.raw_parameter)) = upper(trim(p.charid))
"""

#: DuckDB expression of civil ``{c}`` in America/Los_Angeles as a UTC timestamp: an ambiguous
#: autumn time takes the earlier (daylight) instant, a spring-gap time moves forward one hour.
_CIVIL_TO_UTC_SQL = (
    "CASE WHEN timezone('America/Los_Angeles', timezone('UTC', {c} + INTERVAL 7 HOUR)) = {c} "
    "THEN {c} + INTERVAL 7 HOUR ELSE timezone('UTC', timezone('America/Los_Angeles', {c})) END")

#: Reference SQL (DuckDB) of the cleaned field audits, over the raw ``field_audits`` table.
CLEAN_AUDITS_SQL = """
WITH a AS (
  SELECT *, nullif(trim(split_part(logger_id, '.', 1)), '') AS lid,
         CAST(audit_date AS TIMESTAMP) + CAST(trim(audit_time) AS INTERVAL) AS civil
  FROM field_audits
  WHERE regexp_full_match(trim(audit_time), '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
)
SELECT a.submission_id, a.row_no, a.lid AS logger_id, p.charid AS parameter,
       {utc} AS audit_ts,
       CASE WHEN isnan(audit_result) THEN NULL ELSE audit_result END AS audit_value,
       CASE WHEN isnan(logger_result) THEN NULL ELSE logger_result END AS logger_value,
       a.comments AS comment
FROM a JOIN parameter_info p ON upper(trim(a.parameter)) = upper(trim(p.charid))
WHERE a.lid IS NOT NULL AND a.audit_date IS NOT NULL
""".format(utc=_CIVIL_TO_UTC_SQL.format(c="a.civil"))

#: Reference SQL (DuckDB) of the cleaned calibration checks, over the raw ``calibration_checks`` table.
CLEAN_CHECKS_SQL = """
WITH c AS (
  SELECT *, nullif(trim(split_part(logger_id, '.', 1)), '') AS lid,
         CAST(date_time AS TIMESTAMP) AS civil
  FROM calibration_checks
)
SELECT c.submission_id, c.row_no, c.lid AS logger_id, p.charid AS parameter,
       {utc} AS check_ts,
       c.expected_result,
       CASE WHEN isnan(c.logger_result) THEN NULL ELSE c.logger_result END AS logger_result,
       c.dql, c.comments
FROM c JOIN parameter_info p ON upper(trim(c.parameter)) = upper(trim(p.charid))
WHERE c.lid IS NOT NULL AND c.date_time IS NOT NULL
  AND c.expected_result IS NOT NULL AND NOT isnan(c.expected_result)
""".format(utc=_CIVIL_TO_UTC_SQL.format(c="c.civil"))

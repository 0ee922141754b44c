"""Spreading anchor grades (audits, checks) over the readings between anchors.

For reading position ``p`` let ``L`` be the last anchor at or before ``p`` and
``R`` the first after it. Anchors are first reduced to one row per position
with their neighbors (``lag``/``lead`` over the small anchor table). Grades only
change at an anchor and right after it, so they are worked out for intervals of
positions, cut at the stretches (days, say) that a series' readings come in. Each
reading then finds its interval, with all that is known of its stretch, by one
equi-join: the readings are never sorted, and no task holds more of one series
than its stretches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sondeqc.functions import worst
from sondeqc.operators.readings import K

#: Positions whose readings are joined with their anchors together.
BUCKET = 16384


def audit_anchors(graded_audits: DataFrame) -> DataFrame:
    """Per series and position: ``g_in`` (earliest audit there), ``g_out`` (latest), count, neighbors."""
    order = F.struct("audit_ts", "row_no")
    a = (graded_audits.where(F.col("pos").isNotNull())
         .groupBy(*K, "pos").agg(F.min_by("grade", order).alias("g_in"), F.max_by("grade", order).alias("g_out"),
                                 F.count(F.lit(1)).alias("n_at")))
    return _with_neighbors(a)


def check_anchors(worst_checks: DataFrame) -> DataFrame:
    """Check anchors: ``g_in = g_out`` = worst check grade at the position."""
    a = worst_checks.select(*K, "pos", F.col("grade").alias("g_in"), F.col("grade").alias("g_out"),
                            F.col("n_checks").alias("n_at"))
    return _with_neighbors(a)


def _with_neighbors(a: DataFrame) -> DataFrame:
    w = Window.partitionBy(*K).orderBy("pos")
    return (a.withColumn("prev_pos", F.lag("pos").over(w))
            .withColumn("next_pos", F.lead("pos").over(w))
            .withColumn("next_g_in", F.lead("g_in").over(w))
            .withColumn("n_anchors", F.count(F.lit(1)).over(Window.partitionBy(*K))))


def _steps(anchors: DataFrame, name: str, here, after, *more) -> DataFrame:
    """The grade ``name`` from each position on where it changes: at an anchor and right after it."""
    steps = F.array(F.struct(F.col("pos").alias("_from"), F.lit(1).alias("_order"), here.alias(name)),
                    F.struct((F.col("pos") + 1).alias("_from"), F.lit(0).alias("_order"), after.alias(name)), *more)
    return anchors.select(*K, F.inline(steps)).where(F.col(name).isNotNull())


def _audit_steps(anchors: DataFrame) -> DataFrame:
    between = F.when((F.col("next_pos") - F.col("pos")) > 1, worst(F.col("g_out"), F.col("next_g_in")))
    keep = (F.col("n_at") > 1) | F.coalesce((F.col("pos") - F.col("prev_pos")) > 1, F.lit(False))
    return _steps(anchors, "audit_grade", F.coalesce(between, F.when(keep, F.col("g_out")), F.lit("E")),
                  F.coalesce(between, F.lit("E")))


def _check_steps(anchors: DataFrame) -> DataFrame:
    between = F.when((F.col("next_pos") - F.col("pos")) > 1, worst(F.col("g_out"), F.col("next_g_in")))
    lowered = F.when(F.col("n_anchors") == 1, F.when(F.col("g_out") == "A", F.lit("B")).otherwise(F.col("g_out")))
    before = F.struct(F.lit(0).cast("long").alias("_from"), F.lit(0).alias("_order"), lowered.alias("check_grade"))
    return _steps(anchors, "check_grade", F.coalesce(between, F.col("g_out")), F.coalesce(between, lowered, F.lit("E")), before)


def _intervals(stretches: DataFrame, steps: dict[str, DataFrame]) -> DataFrame:
    """Positions from ``_from`` up to ``_to`` of one stretch (``_stretch``) that share their grades."""
    facts = [c for c in stretches.columns if c not in K]
    events = stretches.select(*K, F.col("first_pos").alias("_from"), F.lit(0).alias("_order"), F.struct(*facts).alias("_stretch"))
    for df in steps.values():
        events = events.unionByName(df, allowMissingColumns=True)
    series = Window.partitionBy(*K).orderBy("_from", "_order")
    upto = series.rowsBetween(Window.unboundedPreceding, 0)
    return events.select(
        *K, "_from", F.coalesce(F.lead("_from").over(series), F.lit(2**63 - 1)).alias("_to"),
        F.last("_stretch", ignorenulls=True).over(upto).alias("_stretch"),
        *[F.coalesce(F.last(g, ignorenulls=True).over(upto), F.lit("E")).alias(g) for g in steps],
    ).where((F.col("_from") < F.col("_to")) & F.col("_stretch").isNotNull())


def spread_grades(readings: DataFrame, audit_anchor: DataFrame | None, check_anchor: DataFrame | None,
                  bucket: int = BUCKET, days: DataFrame | None = None) -> DataFrame:
    """Add ``audit_grade`` and/or ``check_grade`` to readings (``K, pos``).

    Audits, with ``L`` and ``R``: when both exist and ``R - L > 1`` the worse
    of ``g_out(L)`` and ``g_in(R)``; else at ``p = L`` ``g_out(L)`` when several
    audits share ``L`` or the previous anchor is more than one position back;
    else E. Checks: no anchor gives E everywhere; a single anchor keeps its
    grade and gives every other reading that grade with A lowered to B; two
    or more follow the audit rule except that ``p = L`` always keeps ``g(L)``.

    ``days`` has a row for each day of each series, with its ``date`` (readings have it too) and ``first_pos``; its other
    columns are added to the day's readings on the way. Without it, readings are joined in stretches of ``bucket`` positions.
    """
    key, df = "date", readings
    if days is None:
        key, df = "_part", readings.withColumn("_part", F.floor(F.col("pos") / bucket))
        days = df.groupBy(*K, key).agg(F.min("pos").alias("first_pos"))
    steps = {}
    if audit_anchor is not None:
        steps["audit_grade"] = _audit_steps(audit_anchor)
    if check_anchor is not None:
        steps["check_grade"] = _check_steps(check_anchor)
    facts = [c for c in days.columns if c not in (*K, key, "first_pos")]
    intervals = _intervals(days, steps).select(
        *[F.col(c).alias(f"_{c}") for c in K], F.col(f"_stretch.{key}").alias("_key"), "_from", "_to",
        *[F.col(f"_stretch.{c}").alias(c) for c in facts], *steps)
    same = [F.col(c) == F.col(f"_{c}") for c in K] + [F.col(key) == F.col("_key")]
    # a hash table of the few intervals spares sorting the readings
    found = df.join(intervals.hint("shuffle_hash"), [*same, F.col("pos") >= F.col("_from"), F.col("pos") < F.col("_to")])
    return found.select(*readings.columns, *facts, *steps)

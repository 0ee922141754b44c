"""As-of matching of point probes (audits, checks) to the readings of their series.

Spark has no as-of join and an inequality join would cost readings x probes
per series. Instead a series is cut into stretches of time. Where a stretch holds
a probe, probes and readings are sorted together and each probe takes the readings
carried to it from both sides by ``last(ignorenulls)``. Stretches without a probe
are never sorted: all that is kept of them is their first and last reading, and a
probe with no reading on one side in its own stretch takes the nearest of those.

Each probe enters twice: ``tie = 0`` sorts before readings at the same instant
(strictly before / at-or-after neighbors), ``tie = 2`` after them (at-or-before /
strictly after). Only the first reading of a repeated timestamp takes part,
so among readings sharing an instant the lowest position wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sondeqc.functions import diff_micros, time_bucket
from sondeqc.operators.readings import K

#: Length of the stretches of time. Probes are rare, so with days hardly any reading is sorted.
BUCKET_SECONDS = 86400

_READING = "struct<ts:timestamp_ntz,pos:bigint,value:double>"


def neighbors(readings: DataFrame, probes: DataFrame, probe_key: str, probe_ts: str,
              bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Per probe: ``prev_lt``, ``prev_le``, ``next_ge``, ``next_gt`` reading structs.

    ``readings`` needs ``K, pos, ts, value, first_at_ts``; ``probes`` needs
    ``K, probe_key, probe_ts``. Probes of series without readings get nulls.
    """
    key = K + ["_bucket"]
    r = readings.where("first_at_ts").select(
        *K, time_bucket("ts", bucket_seconds).alias("_bucket"),
        F.struct("ts", F.col("pos").cast("long").alias("pos"), F.col("value").cast("double").alias("value")).alias("_rd"))
    p = probes.select(*K, time_bucket(probe_ts, bucket_seconds).alias("_bucket"), F.col(probe_ts).alias("_t"),
                      F.col(probe_key).cast("string").alias("_probe"))
    probed = p.select(*key).distinct()

    # what lies beyond each probed stretch: a row for each stretch, however many readings it has
    # (found by number, as minima of structs would need the readings sorted)
    first = [F.min("_rd.ts").alias("ts"), *[F.min_by(f"_rd.{c}", "_rd.ts").alias(c) for c in ("pos", "value")]]
    last = [F.max("_rd.ts").alias("_ts"), *[F.max_by(f"_rd.{c}", "_rd.ts").alias(f"_{c}") for c in ("pos", "value")]]
    ends = (r.groupBy(*key).agg(*first, *last)
            .select(*key, F.struct("ts", "pos", "value").alias("_first"),
                    F.struct(F.col("_ts").alias("ts"), F.col("_pos").alias("pos"), F.col("_value").alias("value")).alias("_last"))
            .join(probed.withColumn("_probed", F.lit(True)), key, "full"))
    series, outside = Window.partitionBy(*K), (Window.unboundedPreceding, -1)
    ends = (ends.withColumn("_earlier", F.last("_last", ignorenulls=True).over(series.orderBy("_bucket").rowsBetween(*outside)))
            .withColumn("_later", F.last("_first", ignorenulls=True).over(series.orderBy(F.desc("_bucket")).rowsBetween(*outside)))
            .where("_probed").select(*key, "_earlier", "_later"))

    u = (r.join(probed, key, "left_semi").select(*key, F.col("_rd.ts").alias("_t"), F.lit(1).alias("_tie"),
                                                 F.lit(None).cast("string").alias("_probe"), "_rd")
         .unionByName(p.withColumn("_tie", F.explode(F.array(F.lit(0), F.lit(2)))).withColumn("_rd", F.lit(None).cast(_READING))))
    stretch, inside = Window.partitionBy(*key), (Window.unboundedPreceding, Window.currentRow)
    u = (u.withColumn("_before", F.last("_rd", ignorenulls=True).over(stretch.orderBy("_t", "_tie").rowsBetween(*inside)))
         .withColumn("_after", F.last("_rd", ignorenulls=True).over(stretch.orderBy(F.desc("_t"), F.desc("_tie")).rowsBetween(*inside)))
         .where(F.col("_probe").isNotNull()))
    u = (u.join(ends, key, "left").withColumn("_before", F.coalesce("_before", "_earlier"))
         .withColumn("_after", F.coalesce("_after", "_later")))
    strict, incl = F.col("_tie") == 0, F.col("_tie") == 2
    return u.groupBy(*K, F.col("_probe").alias(probe_key)).agg(
        F.first(F.when(strict, F.col("_before")), ignorenulls=True).alias("prev_lt"),
        F.first(F.when(incl, F.col("_before")), ignorenulls=True).alias("prev_le"),
        F.first(F.when(strict, F.col("_after")), ignorenulls=True).alias("next_ge"),
        F.first(F.when(incl, F.col("_after")), ignorenulls=True).alias("next_gt"),
    )


def nearest(t, before, after) -> F.Column:
    """The nearer of two neighbor structs to instant ``t``; the earlier on a tie."""
    t, b, a = F.col(t), F.col(before), F.col(after)
    db = diff_micros(b["ts"], t)
    da = diff_micros(t, a["ts"])
    return F.when(b.isNull(), a).when(a.isNull(), b).when(db <= da, b).otherwise(a)

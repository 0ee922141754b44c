"""Exact percentiles of groups of any size.

A group's values aren't sorted as one. Its different values are counted, cut into ranges, and the counts of the ranges
tell in which of them the wanted ranks lie. Only those ranges are sorted, each by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sondeqc.session import materialize

#: Ranges that a group's values are cut into. Where the cuts fall changes the work of a task, never the result.
RANGES = 200
#: Groups with no more different values than this for each range are sorted whole: finding the range of every value costs more.
SMALL = 100


def exact_percentiles(df: DataFrame, keys: list[str], value: str, percents, ranges: int = RANGES) -> DataFrame:
    """One row for each group with a value: ``keys`` and ``percentiles``, an array in the order of ``percents``.

    Values between two ranks are interpolated linearly. Nulls don't count, and groups with a null key are left out.
    """
    keys = list(keys)
    counts = materialize(df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias("_v"))
                         .agg(F.count(F.lit(1)).alias("_n")), "counts")
    cuts = F.percentile_approx("_v", [i / ranges for i in range(1, ranges)], 50 * ranges)
    cuts = materialize(counts.groupBy(*keys).agg(F.when(F.count(F.lit(1)) > SMALL * ranges, cuts).otherwise(F.array().cast("array<double>")).alias("_cuts")), "cuts")
    placed = counts.join(cuts, keys).withColumn("_range", F.size(F.filter("_cuts", lambda c: c < F.col("_v")))).drop("_cuts")

    group = Window.partitionBy(*keys)
    upto = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    sizes = placed.groupBy(*keys, "_range").agg(F.sum("_n").alias("_size")).select(
        *keys, "_range", "_size", (F.sum("_size").over(upto) - F.col("_size")).alias("_before"), F.sum("_size").over(group).alias("_total"))
    at = [(F.col("_total") - 1) * F.lit(p / 100.0) for p in percents]
    ranks = F.array_distinct(F.array(*[f(x).cast("long") for x in at for f in (F.floor, F.ceil)]))
    here = F.filter(ranks, lambda r: (r >= F.col("_before")) & (r < F.col("_before") + F.col("_size")))
    sizes = sizes.withColumn("_ranks", here).where(F.size("_ranks") > 0)

    inside = Window.partitionBy(*keys, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = placed.join(sizes, [*keys, "_range"]).withColumn("_end", F.col("_before") + F.sum("_n").over(inside))
    mine = F.filter("_ranks", lambda r: (r >= F.col("_end") - F.col("_n")) & (r < F.col("_end")))
    found = ranked.select(*keys, "_total", "_v", F.explode(mine).alias("_rank")).groupBy(*keys, "_total").agg(
        F.map_from_entries(F.collect_list(F.struct("_rank", "_v"))).alias("_at"))
    return found.select(*keys, F.array(*[_between(x) for x in at]).alias("percentiles"))


def _between(position):
    """The value at a position that may lie between two ranks."""
    low, high = F.floor(position).cast("long"), F.ceil(position).cast("long")
    a, b = F.col("_at")[low], F.col("_at")[high]
    return F.when(a == b, a).otherwise((high - position) * a + (position - low) * b)

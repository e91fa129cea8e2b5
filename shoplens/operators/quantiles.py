"""Exact and approximate quantiles that scale with the data.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group in
one hash map inside one task, so a global quantile over billions of rows needs
all distinct values in a single executor. ``exact_quantiles`` avoids that:

1. Rows are counted per distinct value (map-side combined, so a value that
   holds a third of all rows becomes one row).
2. The distinct values are range-partitioned in order of group and value, so
   each partition is a bucket that one task can sort.
3. Bucket totals (one row per group and bucket) give each bucket's rank offset.
4. Only the buckets that contain a wanted rank are ranked, with a window
   partitioned by group and bucket, so the sort is spread over tasks.
5. The values at ranks floor(p(n-1)) and ceil(p(n-1)) are interpolated
   linearly, as NumPy and SQL ``quantile_cont`` do.

Every step is a DataFrame operation; nothing is collected to the driver.
Without grouping columns the rank targets are a few rows and are broadcast;
with groups their size follows the number of groups, so the planner's size
check decides. The partitioned values are checkpointed to the session's
checkpoint folder: each value's bucket is then fixed, the input pipeline runs a
single time, and a lost executor does not force it to run again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import checkpoint_root


def _window(by: list[str]):
    return Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    by: Sequence[str] = (),
    buckets: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per group of ``by``.

    Returns one row per group with a double column per probability (named by
    ``names``, default ``q0, q1, ...``). Nulls are ignored; without grouping
    columns the single row has nulls when there are no values. With ``weight``
    each row stands for that many. Without ``buckets`` their number follows the
    session's shuffle settings.
    """
    by = list(by)
    names = list(names or [f"q{i}" for i in range(len(probs))])
    v = F.col(value)
    counts = (
        df.where(v.isNotNull())
        .select(*by, v.alias("_v"), (F.col(weight) if weight else F.lit(1)).alias("_w"))
        .groupBy(*by, "_v")
        .agg(F.sum("_w").alias("_cnt"))
    )
    checkpoint_root(df.sparkSession)
    order = [*by, "_v"]
    ranges = counts.repartitionByRange(buckets, *order) if buckets else counts.repartitionByRange(*order)
    bucketed = ranges.withColumn("_b", F.spark_partition_id()).checkpoint()

    totals = bucketed.groupBy(*by, "_b").agg(F.sum("_cnt").alias("_bcnt"))
    before = _window(by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by,
        "_b",
        "_bcnt",
        F.coalesce(F.sum("_bcnt").over(before), F.lit(0)).alias("_off"),
        F.sum("_bcnt").over(_window(by)).alias("_n"),
    )
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    targets = (
        offsets.select("*", F.posexplode(probs_col).alias("_i", "_p"))
        .withColumn("_pos", F.col("_p") * (F.col("_n") - 1).cast("double"))
        .select(
            "*",
            F.explode(
                F.array(
                    F.struct(F.lit(0).alias("which"), F.floor("_pos").alias("rank")),
                    F.struct(F.lit(1).alias("which"), F.ceil("_pos").alias("rank")),
                )
            ).alias("_t"),
        )
        .select(*by, "_b", "_off", "_i", "_pos", F.col("_t.which").alias("_which"), F.col("_t.rank").alias("_k"))
        .where((F.col("_off") <= F.col("_k")) & (F.col("_k") < F.col("_off") + F.col("_bcnt")))
    )
    keys = by + ["_b"]
    # Without groups the targets are at most 2 rows per probability; with groups
    # their size follows the number of groups, so the planner decides.
    small = F.broadcast if not by else (lambda df: df)
    needed = bucketed.join(small(targets.select(*keys).distinct()), keys, "left_semi")
    within = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = needed.withColumn("_cum", F.sum("_cnt").over(within))
    hits = ranked.join(small(targets), keys).where(
        (F.col("_off") + F.col("_cum") - F.col("_cnt") <= F.col("_k")) & (F.col("_k") < F.col("_off") + F.col("_cum"))
    )
    per_prob = hits.groupBy(*by, "_i").agg(
        F.max(F.when(F.col("_which") == 0, F.col("_v").cast("double"))).alias("_x0"),
        F.max(F.when(F.col("_which") == 1, F.col("_v").cast("double"))).alias("_x1"),
        F.max("_pos").alias("_pos"),
    )
    per_prob = per_prob.withColumn(
        "_q", F.col("_x0") + (F.col("_x1") - F.col("_x0")) * (F.col("_pos") - F.floor("_pos"))
    )
    # Without grouping columns this is a global aggregate: one row, nulls when there are no values.
    return per_prob.groupBy(*by).agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(n) for i, n in enumerate(names)]
    )


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles with bounded memory per group.

    Each result is a value of the column whose rank is within ``n / accuracy``
    of the exact rank, by Spark's ``percentile_approx`` sketch.
    """
    by = list(by)
    names = list(names or [f"q{i}" for i in range(len(probs))])
    agg = df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.percentile_approx(F.col(value).cast("double"), list(map(float, probs)), accuracy).alias("_qs")
    )
    return agg.select(*by, *[F.col("_qs")[i].alias(n) for i, n in enumerate(names)])

"""Exact nearest-rank percentiles per group, computed without sorting a whole group in one task.

The p-th percentile of n values is the smallest value v with at least p * n
values at most v, that is the value at rank ceil(p * n). Ranks are found on
histograms: first a coarse histogram of value buckets per group locates the
bucket holding each wanted rank, then the exact value histogram of only that
bucket gives the value. Every shuffle carries aggregated counts, and no task
ever holds more than one group's buckets or one bucket's distinct values, so
a group holding a third of all rows is as cheap as a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_of(percent: int, n_col: str = "n"):
    """ceil(percent / 100 * n) in exact integer arithmetic."""
    return ((F.col(n_col) * F.lit(percent) + F.lit(99)) / F.lit(100)).cast("bigint")


def exact_percentiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    percents: dict[str, int],
    bucket_width: float = 1024,
    value_type: str = "bigint",
) -> DataFrame:
    """One row per group: n and, per output name, the nearest-rank percentile of ``value_col``.

    ``percents`` maps an output column name to a whole percent, e.g. {"p50_ms": 50}.
    """
    g = list(group_cols)
    values = df.select(*g, F.col(value_col).alias("_v")).where(F.col("_v").isNotNull())
    # Exact value histogram: one row per (group, value), pre-aggregated map-side.
    hist = values.groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_c"))
    hist = hist.withColumn("_b", F.floor(F.col("_v") / F.lit(bucket_width)).cast("bigint"))
    buckets = hist.groupBy(*g, "_b").agg(F.sum("_c").cast("bigint").alias("_bc"))
    upto = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    buckets = (
        buckets.withColumn("_cum", F.sum("_bc").over(upto))
        .withColumn("n", F.sum("_bc").over(Window.partitionBy(*g)))
        .withColumn("_before", F.col("_cum") - F.col("_bc"))
    )
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), rank_of(p).alias("k")) for name, p in percents.items()])
    targets = (
        buckets.select(*g, "_b", "_cum", "_before", "n", F.explode(wanted).alias("_t"))
        .where((F.col("_t.k") > F.col("_before")) & (F.col("_t.k") <= F.col("_cum")))
        .select(*g, "_b", "n", F.col("_t.name").alias("_name"), (F.col("_t.k") - F.col("_before")).alias("_r"))
    )
    # Within the located bucket, find the value whose running count first reaches the residual rank.
    # Null group keys are groups of their own, so keys match null-safely.
    h, t = hist.alias("h"), targets.alias("t")
    cond = [F.col(f"h.{c}").eqNullSafe(F.col(f"t.{c}")) for c in g] + [F.col("h._b") == F.col("t._b")]
    in_bucket = h.join(t, cond).select(
        *[F.col(f"h.{c}").alias(c) for c in g], "h._b", "h._v", "h._c", "t.n", "t._name", "t._r"
    )
    w = Window.partitionBy(*g, "_b", "_name").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    located = (
        in_bucket.withColumn("_cum", F.sum("_c").over(w))
        .where((F.col("_cum") >= F.col("_r")) & (F.col("_cum") - F.col("_c") < F.col("_r")))
        .select(*g, "n", "_name", "_v")
    )
    pivoted = located.groupBy(*g, "n").pivot("_name", list(percents)).agg(F.first("_v"))
    return pivoted.select(*g, F.col("n").cast("bigint").alias("n"), *[F.col(k).cast(value_type).alias(k) for k in percents])

"""Exact quantiles of unbounded groups without holding a group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which grows with the data. :func:`exact_quantile` instead
narrows in two passes:

1. count rows per group and per coarse bucket of the value (a bounded table:
   at most ``span / width`` buckets per group), and find by a running count the
   bucket holding each wanted order statistic;
2. count rows per distinct value inside only those buckets, and pick the order
   statistic there by a running count.

Both passes are aggregations that combine map-side; the windows run over bucket
or value counts, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passline.session import materialize


def exact_quantile(df: DataFrame, keys: list[str], value: str, q: float, bucket_width: float,
                   out: str = "quantile") -> DataFrame:
    """The ``q`` quantile per group by linear interpolation between order statistics.

    Position ``q * (n - 1)`` counted from 0 in the sorted values; for ``q = 0.5``
    and an even count this is the mean of the middle two. NULL values are ignored.
    """
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    # The values feed both passes and the bucket counts feed two steps: store each once.
    vals = materialize(vals.withColumn("_b", F.floor(F.col("_v") / F.lit(bucket_width))))
    buckets = vals.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_nb"))
    wb = Window.partitionBy(*keys).orderBy("_b")
    buckets = materialize(
        buckets.withColumn("_hi", F.sum("_nb").over(wb.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("_n", F.sum("_nb").over(Window.partitionBy(*keys))))
    pos = F.lit(q) * (F.col("_n") - 1)
    # 1-based ranks of the two order statistics to interpolate between.
    targets = (buckets.select(*keys, "_n").distinct()
               .withColumn("_k1", F.floor(pos) + 1).withColumn("_k2", F.ceil(pos) + 1)
               .withColumn("_frac", pos - F.floor(pos)))
    ranks = targets.select(*keys, "_n", "_frac", F.explode(F.array(
        F.struct(F.lit(1).alias("which"), F.col("_k1").alias("k")),
        F.struct(F.lit(2).alias("which"), F.col("_k2").alias("k")))).alias("_t"))
    ranks = ranks.select(*keys, "_n", "_frac", "_t.which", "_t.k")
    located = ranks.join(buckets.select(*keys, "_b", "_nb", "_hi"), keys).where(
        (F.col("k") > F.col("_hi") - F.col("_nb")) & (F.col("k") <= F.col("_hi")))
    located = located.withColumn("_k_in", F.col("k") - (F.col("_hi") - F.col("_nb")))
    wanted = located.select(*keys, "_b").distinct()
    inside = vals.join(wanted, [*keys, "_b"], "left_semi").groupBy(*keys, "_b", "_v").agg(
        F.count(F.lit(1)).alias("_nv"))
    wv = Window.partitionBy(*keys, "_b").orderBy("_v")
    inside = inside.withColumn("_cv", F.sum("_nv").over(wv.rowsBetween(Window.unboundedPreceding, 0)))
    picked = located.join(inside, [*keys, "_b"]).where(
        (F.col("_k_in") > F.col("_cv") - F.col("_nv")) & (F.col("_k_in") <= F.col("_cv")))
    g = picked.groupBy(*keys).agg(
        F.max(F.when(F.col("which") == 1, F.col("_v"))).alias("_v1"),
        F.max(F.when(F.col("which") == 2, F.col("_v"))).alias("_v2"),
        F.max("_frac").alias("_frac"))
    # Weighting the two values (rather than adding a fraction of their gap) makes the
    # median of an even count exactly the mean of the middle two.
    value = F.col("_v1") * (1 - F.col("_frac")) + F.col("_v2") * F.col("_frac")
    return g.select(*keys, value.alias(out))

"""Helpers the operators share: stored intermediates and running totals over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passline.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as a table below the shared folder and returns the stored rows.

    Later steps read the rows again instead of computing them again, also after an executor was lost.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_total_before(df: DataFrame, order: list[str], value: Column, name: str) -> DataFrame:
    """Adds column ``name``: the sum of ``value`` over all rows that come earlier in ``order``.

    The rows are range-sorted once and stored with the number of their range. Running sums are then
    taken within each range, and only one row per range is summed in a single task. Rows that tie in
    ``order`` follow each other in an order that is fixed once stored only if the tied rows are equal, so
    ``order`` should end in a unique column. A name already in use is overwritten.
    """
    ranges = stored(
        df.withColumn("_value", value).repartitionByRange(*order).withColumn("_range", F.spark_partition_id()),
        name,
    )
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("_range").agg(F.sum("_value").alias("_sum")).select(
        "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranges.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
        .join(starts, "_range")
        .withColumn(name, F.col("_start") + F.col("_within"))
        .drop("_range", "_value", "_start", "_within")
    )


def in_sample(df: DataFrame, rows: int, *key: str) -> Column:
    """True for about nine tenths of ``rows`` rows of ``df``, or for all if there are no more.

    A hash of ``key`` decides, so the same rows are taken every time.
    """
    share = 0.9 * rows / max(df.count(), 1)
    return F.lit(True) if share >= 0.9 else F.pmod(F.xxhash64(*key, F.lit(1)), F.lit(1 << 40)) < int(share * (1 << 40))


def sampled(df: DataFrame, rows: int, *key: str) -> DataFrame:
    """The rows that ``in_sample`` takes, and never more than ``rows``, even if many share a key."""
    return df.where(in_sample(df, rows, *key)).limit(rows)

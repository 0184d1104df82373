"""Fair samples of groups that come out the same however the rows are split or ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pick(df: DataFrame, groups: list[str], ids: list[str], k: int = 1, seed: int = 0) -> DataFrame:
    """``k`` rows of each group (all if it has fewer), every row equally likely over all seeds.

    The rows whose seeded hash of ``ids`` is smallest are taken, so a larger ``k`` keeps what a smaller one takes, other groups have no influence, and a new row
    displaces one at most. Samples can be merged: picking from the samples of parts gives the sample of the whole. ``ids`` must name a row within its group; rows that
    are equal in them are drawn as one or none, in unstated order.

    Spark cuts each group down to ``k`` rows in every task before the shuffle, so no group is sorted or held whole.
    """
    lot = F.xxhash64(F.lit(seed), *ids)
    order = Window.partitionBy(*groups).orderBy(lot, *ids)
    return df.withColumn("_drawn", F.row_number().over(order)).where(F.col("_drawn") <= k).drop("_drawn")

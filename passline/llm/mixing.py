"""Models that many tasks learn together: each learns from its share of the rows, and Spark averages what they found."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Weights are added up as whole numbers of this unit, so that a sum doesn't depend on its order.
UNIT = 2.0 ** -16


def dealt(df: DataFrame, tasks: float) -> DataFrame:
    """The rows dealt evenly to so many tasks (rounded up), in an order that looks random but is the same every time."""
    placed = df.withColumn("_place", F.xxhash64(*df.columns)).repartition(max(ceil(tasks), 1))
    return placed.sortWithinPartitions("_place").drop("_place")


def met(texts: DataFrame, labels: DataFrame, key: str, tasks: float) -> DataFrame:
    """Every text with each label of its key, in so many tasks (rounded up), ordered as ``dealt`` does.

    Gives the rows of ``texts.join(labels, key)``, for keys and labels that aren't null, and moves every text once. A join may
    not use fewer tasks than the session's shuffles do, so its rows would have to be dealt out again.
    """
    rows = texts.withColumn("label", F.lit(None)).unionByName(labels.withColumn("text", F.lit(None))).repartition(max(ceil(tasks), 1), key)
    found = rows.withColumn("_labels", F.collect_list("label").over(Window.partitionBy(key))).where("label is null")
    pairs = found.select(key, "text", F.explode("_labels").alias("label"))
    return pairs.withColumn("_place", F.xxhash64(*pairs.columns)).sortWithinPartitions("_place").drop("_place")


def times(weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Rows of weights, each as often as it counts, in whole units."""
    return np.rint(weights * (counts[:, None] / UNIT)).astype(np.int64)


def averages(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The average of what ``times`` gave for each part, from the sums of both."""
    return sums * UNIT / np.maximum(counts, 1)[:, None]


def summed(lessons: DataFrame, learn: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], rows: int, width: int) -> np.ndarray:
    """The sum of all tables of whole numbers, ``rows`` by ``width``, that ``learn`` makes of the lessons in each task.

    Only rows that aren't zero are shuffled. The driver gets one table, whose size doesn't depend on the number of lessons.
    """
    def parts(batches):
        total = sum(learn(batches), np.zeros((rows, width), np.int64))
        used = np.flatnonzero(total.any(axis=1))
        for at in range(0, len(used), 1 << 15):
            some = used[at:at + (1 << 15)]
            values = pa.FixedSizeListArray.from_arrays(pa.array(total[some].ravel()), width).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), values], ["row", "part"])

    columns = [F.sum(F.col("part")[i]).alias(f"c{i}") for i in range(width)]
    found = lessons.mapInArrow(parts, "row int, part array<long>").groupBy("row").agg(*columns).toArrow()
    out = np.zeros((rows, width), np.int64)
    for i in range(width):
        out[found["row"].to_numpy(), i] = found[f"c{i}"].to_numpy()
    return out

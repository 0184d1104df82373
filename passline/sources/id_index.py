"""A bitmap index of stored ids, so that appending a batch looks few of its rows up in the table.

Each stored id sets one bit in the bitmaps of its partition. A new id whose bit is not set cannot be stored; only the others are compared with the table's ids, which
keeps the result exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passline.session import materialize
from passline.sources import sinks
from passline.sources.partitioned import read_partitions, touched_values

#: Binary logarithm of the bits per partition. With 2^26, a partition of ten million ids has one false alarm in seven.
SLOT_BITS = 26


def _slot(id_col: str) -> F.Column:
    return F.pmod(F.xxhash64(id_col), F.lit(1 << SLOT_BITS))


def id_bitmaps(rows: DataFrame, id_col: str, partition_col: str) -> DataFrame:
    """The bits of all ids, as one bitmap of 4 KB per partition and bucket of ids; Spark combines them before its shuffle."""
    slot = _slot(id_col)
    return rows.groupBy(partition_col, F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bitmap"))


def with_alarm(rows: DataFrame, bitmaps: DataFrame, id_col: str, partition_col: str) -> DataFrame:
    """Adds ``maybe_stored``: false where the id is certainly none of those that the bitmaps were made of."""
    merged = bitmaps.groupBy(F.col(partition_col).alias("_partition"), F.col("bucket").alias("_bucket")).agg(F.bitmap_or_agg("bitmap").alias("_bitmap"))
    rows = rows.withColumn("_slot", _slot(id_col))
    found = rows.join(merged, F.col(partition_col).eqNullSafe(F.col("_partition")) & (F.bitmap_bucket_number("_slot") == F.col("_bucket")), "left")
    found = found.withColumn("_bit", F.bitmap_bit_position("_slot"))
    byte = "CAST(conv(hex(substring(_bitmap, CAST(_bit DIV 8 + 1 AS INT), 1)), 16, 10) AS INT)"
    alarm = F.coalesce(F.expr(f"shiftright({byte}, CAST(_bit % 8 AS INT)) & 1 = 1"), F.lit(False))
    return found.withColumn("maybe_stored", alarm).drop("_slot", "_bit", "_partition", "_bucket", "_bitmap")


def append_indexed(spark: SparkSession, batch: DataFrame, table: str, id_col: str, partition_col: str) -> DataFrame:
    """Appends rows whose id the table lacks, and returns them.

    Repeated deliveries share a partition. The index lies beside the table in ``{table}_ids`` and is made from the table where it is missing. It is written first: if the run
    stops before the rows are stored, the index raises false alarms and misses nothing.
    """
    index = f"{table.rstrip('/')}_ids"
    batch = materialize(batch.dropDuplicates([id_col]))
    values = touched_values(batch, partition_col)
    if not values:
        return batch.limit(0)
    if sinks.path_exists(spark, table) and not sinks.path_exists(spark, index):
        sinks.append(id_bitmaps(spark.read.schema(batch.schema).parquet(table), id_col, partition_col), index, [partition_col])
    bitmaps = read_partitions(spark, index, id_bitmaps(batch, id_col, partition_col).schema, partition_col, values)
    judged = materialize(with_alarm(batch, bitmaps, id_col, partition_col))
    new, alarms = judged.where("not maybe_stored"), judged.where("maybe_stored")
    if not alarms.isEmpty():
        stored = read_partitions(spark, table, batch.schema, partition_col, values).select(id_col)
        new = materialize(new.unionByName(alarms.join(stored, id_col, "left_anti")))
    new = new.drop("maybe_stored")
    sinks.append(id_bitmaps(new, id_col, partition_col), index, [partition_col])
    sinks.append(new, table, [partition_col])
    return new

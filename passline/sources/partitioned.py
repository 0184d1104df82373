"""Idempotent writes scoped to the partitions a batch touches.

Used by batch jobs that append or merge, and by streaming ``foreachBatch``
sinks, which may replay a batch after a failure. Every write here can be
repeated without changing the result: new rows are checked against stored ids,
and keyed tables replace whole partitions computed from old and new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from passline.session import materialize
from passline.sources import sinks


def touched_values(df: DataFrame, col: str) -> list:
    """Distinct partition values a batch touches (a handful of dates or buckets)."""
    return [r[0] for r in df.select(col).distinct().collect()]


def partition_filter(col: str, values: list):
    known = [v for v in values if v is not None]
    cond = F.col(col).isin(known) if known else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(col).isNull()
    return cond


def read_partitions(spark: SparkSession, table: str, schema: StructType, col: str, values: list) -> DataFrame:
    if not sinks.path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).where(partition_filter(col, values))


def append_new_ids(spark: SparkSession, batch: DataFrame, table: str, id_col: str, partition_col: str) -> DataFrame:
    """Appends rows whose id the table lacks; repeated deliveries share a partition,
    so only the partitions the batch touches are read. Returns the rows added.

    The rows are shuffled by id once, which serves both dropping copies and comparing with stored ids."""
    values = touched_values(batch, partition_col)
    if not values:
        return batch.limit(0)
    new = batch.dropDuplicates([id_col])
    if sinks.path_exists(spark, table):
        stored = read_partitions(spark, table, batch.schema, partition_col, values).select(id_col)
        new = new.join(stored, id_col, "left_anti")
    new = materialize(new)
    sinks.append(new, table, partition_by=[partition_col])
    return new


def replace_partitions(spark: SparkSession, rows: DataFrame, table: str, partition_col: str,
                       reads_table: bool = True) -> None:
    """Overwrites exactly the partitions present in ``rows``.

    When ``rows`` were computed from the table itself they are checkpointed
    first, which cuts their lineage from the partitions being rewritten.
    """
    if reads_table:
        rows = materialize(rows)
    sinks.write_history(rows, table, partition_col)


def upsert_partitions(spark: SparkSession, updates: DataFrame, table: str, keys: list[str],
                      partition_col: str) -> None:
    """Keyed upsert restricted to the partitions the updates touch; the new row of a key wins.

    Keys compare NULL-safely, so a NULL label is a key value of its own.
    """
    if not sinks.path_exists(spark, table):
        # A new table has nothing to merge with: write the updates as they are.
        replace_partitions(spark, updates, table, partition_col, reads_table=False)
        return
    updates = materialize(updates)
    values = touched_values(updates, partition_col)
    if not values:
        return
    old = read_partitions(spark, table, updates.schema, partition_col, values)
    cond = [old[k].eqNullSafe(updates[k]) for k in keys]
    kept = old.join(updates.select(*keys), cond, "left_anti")
    replace_partitions(spark, kept.unionByName(updates), table, partition_col)


def merge_partitions(spark: SparkSession, updates: DataFrame, table: str, keys: list[str], partition_col: str,
                     update_cols: list[str]) -> None:
    """Keyed merge restricted to the partitions the updates touch.

    New keys are inserted; for a stored key only ``update_cols`` take the new
    values and every other column keeps the stored one. The partition column
    must be part of ``keys`` (or a function of them), so a key never moves.
    """
    if not sinks.path_exists(spark, table):
        replace_partitions(spark, updates, table, partition_col, reads_table=False)
        return
    updates = materialize(updates)
    values = touched_values(updates, partition_col)
    if not values:
        return
    old = read_partitions(spark, table, updates.schema, partition_col, values)
    o = old.withColumn("_o", F.lit(True)).alias("o")
    n = updates.withColumn("_n", F.lit(True)).alias("n")
    cond = [F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}")) for k in keys]
    cols = []
    for f in updates.schema.fields:
        c = f.name
        if c in keys:
            e = F.coalesce(F.col(f"o.{c}"), F.col(f"n.{c}"))
        elif c in update_cols:
            e = F.when(F.col("n._n").isNotNull(), F.col(f"n.{c}")).otherwise(F.col(f"o.{c}"))
        else:
            e = F.when(F.col("o._o").isNotNull(), F.col(f"o.{c}")).otherwise(F.col(f"n.{c}"))
        cols.append(e.cast(f.dataType).alias(c))
    replace_partitions(spark, o.join(n, cond, "full_outer").select(*cols), table, partition_col)


def insert_new_keys(spark: SparkSession, rows: DataFrame, table: str, keys: list[str], partition_col: str) -> None:
    """Appends rows whose key the table lacks, checking only the touched partitions; the first write wins."""
    rows = materialize(rows.dropDuplicates(keys))
    values = touched_values(rows, partition_col)
    if not values:
        return
    old = read_partitions(spark, table, rows.schema, partition_col, values).select(*keys)
    unseen = materialize(rows.join(old, [rows[k].eqNullSafe(old[k]) for k in keys], "left_anti"))
    sinks.append(unseen, table, partition_by=[partition_col])


def write_batch(df: DataFrame, table: str, batch: int) -> None:
    """Adds a micro-batch's rows to a table that keeps each batch's apart, so that a repeated batch replaces its own and no other is rewritten."""
    sinks.write_day(df, table, "batch", batch)


def read_batches(spark: SparkSession, table: str, schema: StructType, before: int | None = None) -> DataFrame:
    """Rows of all batches with their ``batch`` number, or of those before one that may have been written in part."""
    schema = StructType([*(f for f in schema.fields if f.name != "batch"), StructField("batch", LongType())])
    if not sinks.path_exists(spark, table):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(table)
    return rows if before is None else rows.where(F.col("batch") < before)

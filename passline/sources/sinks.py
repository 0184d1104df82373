"""Writing results: append, replace, history partitions and CSV export.

Targets are Parquet folders. Keyed merges, which rewrite only the partitions
they touch, are in ``sources.partitioned``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from passline.session import materialize


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return fs.exists(p)


def by_partition(df: DataFrame, *columns: str) -> DataFrame:
    """Brings rows of one output partition together in as many tasks as their size asks for."""
    return df.hint("rebalance", *columns)


def append(df: DataFrame, target: str, partition_by: list[str] | None = None) -> None:
    """Adds rows to a table, each partition's in few files."""
    if partition_by:
        by_partition(df, *partition_by).write.mode("append").partitionBy(*partition_by).parquet(target)
    else:
        df.write.mode("append").parquet(target)


def replace(df: DataFrame, target: str, skip_empty: bool = False) -> bool:
    """Replaces a table's schema and rows. Returns whether it wrote.

    An empty result still replaces the table (with an empty one) unless
    ``skip_empty`` is set; leaving old rows in place would let a later step
    process them a second time.
    """
    if skip_empty and df.isEmpty():
        return False
    df.write.mode("overwrite").parquet(target)
    return True


def refresh_snapshot(df: DataFrame, target: str, schema: StructType | None = None) -> None:
    """Replaces a snapshot's rows, fitted to the table's declared ``schema`` if one is given.

    The new rows are stored completely before the old ones go, so a failing
    computation leaves the old snapshot. Nothing is read from the old one, so a rerun
    repairs a snapshot whose writing was interrupted.
    """
    materialize(conform(df, schema) if schema else df).write.mode("overwrite").parquet(target)


def write_history(df: DataFrame, target: str, partition_col: str = "date") -> None:
    """Overwrites only the date partitions present in ``df``; other days stay.

    A rerun for a day therefore replaces that day instead of repeating it.
    """
    (by_partition(df, partition_col).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(target))


def write_day(df: DataFrame, target: str, partition_col: str, value) -> None:
    """Replaces one partition (``{target}/{partition_col}={value}``) with ``df``, also when ``df`` is empty.

    Used by single-day jobs: an empty result then leaves an empty partition
    instead of an earlier run's rows, which dynamic overwrite would keep.
    """
    df.drop(partition_col).write.mode("overwrite").parquet(f"{target.rstrip('/')}/{partition_col}={value}")


def write_period(df: DataFrame, target: str, first=None, last=None, partition_col: str = "date", dates: set | None = None) -> None:
    """Replaces every date partition from ``first`` to ``last`` (None leaves that side open), or of the ``dates`` given: dates with rows get them, the others
    become empty, so a backfill never keeps an earlier run's rows for a date that now has none. Only stored dates with rows are emptied, so quiet days cost nothing."""
    df = materialize(df)
    present = {r[0] for r in df.select(partition_col).distinct().collect()}
    stored = set()
    if path_exists(df.sparkSession, target):
        old = df.sparkSession.read.schema(df.schema).parquet(target).select(partition_col)
        for bound, ok in ((first, F.col(partition_col).__ge__), (last, F.col(partition_col).__le__)):
            old = old if bound is None else old.where(ok(F.lit(dt.date.fromisoformat(str(bound)))))
        stored = {r[0] for r in old.distinct().collect()}
    elif not present:
        stored = {first or last or dt.date(1970, 1, 1)}  # an empty partition, so that the table can be read
    write_history(df, target, partition_col)
    for day in sorted((stored if dates is None else stored & dates) - present, key=str):
        write_day(df.limit(0), target, partition_col, day)


def read_history(spark: SparkSession, target: str, schema: StructType | None = None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(target)


def conform(df: DataFrame, schema: StructType, defaults: dict | None = None) -> DataFrame:
    """Fits rows to a declared table: adds missing columns (from ``defaults`` or NULL),
    casts and orders columns as the schema says, and drops the rest."""
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in defaults:
            value = defaults[f.name]
            c = value if hasattr(value, "alias") else F.lit(value)
            cols.append(c.cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str) -> None:
    """CSV with one header line per file; NULL is written as an empty field."""
    (df.write.mode("overwrite").option("header", "true").option("nullValue", "")
       .option("emptyValue", "").csv(path))


def export_ordered_csv(df: DataFrame, path: str, order: list[str], files: int | None = None, number: str = "row_number") -> DataFrame:
    """Replaces ``path`` with CSV files that give one sorted report when read in order of their names; returns its rows.

    Rows are numbered from 1 without gaps in column ``number``. ``order`` sorts ascending, NULL last, text by code point, and should name a row. Each file holds one
    range of the rows and a header line; without ``files`` Spark sizes them. NULL is an empty field and empty text is ``""``; a quote within
    text is doubled. No task holds more than its own range: only the ranges' sizes are brought together, one row each.
    """
    by = [F.col(c).asc_nulls_last() for c in order]
    ranged = df.repartitionByRange(files, *by) if files else df.repartitionByRange(*by)
    rows = materialize(ranged.sortWithinPartitions(*by).select(F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_row"), "*"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("_range").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows")).select(
        F.col("_range"), (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_start"))
    numbered = rows.join(F.broadcast(ranges), "_range").select((F.col("_row") + F.col("_start")).alias(number), *df.columns)
    (numbered.write.mode("overwrite").option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    return numbered


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of files that :func:`export_ordered_csv` wrote."""
    # With a name of its own for NULL, the reader tells an empty field from "".
    return spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True).option("nullValue", "\0").csv(path)

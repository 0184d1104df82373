"""Reading the raw feeds and name tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from passline.schemas import FEEDS


def read_items(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Items of one feed from files, with a declared schema (JSON lines or Parquet)."""
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.json(path)
    return reader.format(fmt).load(path)


def read_feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One feed stored as ``{tables_dir}/{name}.parquet``."""
    return read_items(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", FEEDS[name])


def counter_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, tables_dir, "counter_readings")


def crossings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, tables_dir, "crossings")


def detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, tables_dir, "detections")


def clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, tables_dir, "client_master")


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, tables_dir, "zone_master")


def read_table(spark: SparkSession, source: str, columns: list[str] | None = None, where: str | None = None,
               fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """A stored table (a path, a catalog table name, or a JDBC source), pruned and filtered.

    For ``fmt="jdbc"`` pass the connection in ``options`` and, for large tables,
    ``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions`` so the read
    runs in parallel.
    """
    if fmt == "table":
        df = spark.table(source)
    elif fmt == "jdbc":
        df = spark.read.format("jdbc").options(**(options or {})).option("dbtable", source).load()
    else:
        df = spark.read.options(**(options or {})).format(fmt).load(source)
    if columns:
        df = df.select(*columns)
    if where:
        df = df.where(where)
    return df


def from_records(spark: SparkSession, rows, schema) -> DataFrame:
    """A small frame from literal records, for fixtures and parameter tables."""
    return spark.createDataFrame(rows, schema)

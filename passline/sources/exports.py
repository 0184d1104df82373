"""Items from the source database's export files.

An export holds one JSON object per line: ``{"Item": {"id": {"S": "a1"}, "age": {"N": "31"}, "emotion": {"NULL": true}}}``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Export files as rows of ``schema``. A missing attribute, or a number that doesn't fit its column, is NULL.

    The schema is declared, so files are read once, split as Spark likes, and attributes that the schema lacks are skipped.
    """
    value = T.StructType([T.StructField("S", T.StringType()), T.StructField("N", T.StringType())])
    item = T.StructType([T.StructField(f.name, value) for f in schema.fields])
    items = spark.read.schema(T.StructType([T.StructField("Item", item)])).json(path)
    return items.where("Item is not null").select(*[
        F.coalesce(F.col(f"Item.{f.name}.S"), F.col(f"Item.{f.name}.N")).try_cast(f.dataType).alias(f.name) for f in schema.fields])

"""Shuffled shards of equal row count, with a place for every row that can be computed from its number."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passline.llm.tables import with_total_before

_ROUNDS = 6


def _mixed(half: np.ndarray, key: int) -> np.ndarray:
    """A well-spread 64-bit value of each number under a round's key (multiply and shift steps)."""
    x = half + np.uint64(key)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def permuted(rows, total: int, seed: int = 0, back: bool = False) -> np.ndarray:
    """The place of each row number in a fixed random order of ``0 .. total - 1``; ``back`` gives the row of a place.

    A Feistel network permutes the smallest range of 4**k numbers that holds ``total``. A number that lands
    at ``total`` or above is permuted again until it lands inside, which keeps the mapping one to one. No
    table is stored: any machine can compute any row's place.
    """
    rows = np.asarray(rows, dtype=np.uint64)
    if total <= 1:
        return rows.astype(np.int64)
    bits = np.uint64(((total - 1).bit_length() + 1) // 2)
    mask = (np.uint64(1) << bits) - np.uint64(1)
    keys = [(seed * 0x9E3779B97F4A7C15 + (r + 1) * 0xD1B54A32D192ED03) % 2**64 for r in range(_ROUNDS)]

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> bits, x & mask
        if back:
            for key in reversed(keys):
                left, right = right ^ (_mixed(left, key) & mask), left
        else:
            for key in keys:
                left, right = right, left ^ (_mixed(right, key) & mask)
        return (left << bits) | right

    with np.errstate(over="ignore"):
        places = once(rows)
        while (outside := places >= total).any():
            places[outside] = once(places[outside])
    return places.astype(np.int64)


def sharded(rows: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps) in a reproducible random order.

    ``order`` names the columns whose ascending order numbers the rows; end it in a unique column, as rows
    that tie share out their numbers arbitrarily. Null sorts first and repeated rows each get a place of
    their own. Shard sizes differ by one row at most, with fewer rows than shards some stay empty, and an
    empty table stays empty. Row ``n`` lies at ``permuted(n, count, seed)``: shard is that place modulo
    ``shards`` and slot the quotient, so a reader finds any row, and any slot's row, without a lookup.
    Columns named ``shard``, ``slot`` or ``row_number`` are overwritten. Only columns that are kept should be passed:
    all are shuffled once.
    """
    numbered = with_total_before(rows, order, F.lit(1), "row_number")
    total = numbered.count()

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), total, seed))

    return (numbered.withColumn("row_number", F.col("row_number").cast("long")).withColumn("_place", place("row_number"))
            .withColumn("shard", (F.col("_place") % shards).cast("int"))
            .withColumn("slot", F.expr(f"_place div {shards}"))
            .drop("_place"))


def run_document_shards(spark: SparkSession, tables_dir: str, shards: int = 24, seed: int = 0) -> DataFrame:
    """Every document's shard and slot, with the size and checksum of its text.

    The law that holds is ``rows``: shard counts differ by one at most. A null text has size 8 and the checksum of no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharded(sizes, ["doc_id", "text_crc32", "size"], shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

"""Data-quality checks: named aggregate checks and constraint-violation counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_table(df: DataFrame, where: Column | None, checks: dict[str, str]) -> DataFrame:
    """Evaluates named boolean aggregate expressions over the rows ``where`` selects.

    Returns one ``(check, passed)`` row per check, to alert on. All checks are
    computed in one aggregate pass.
    """
    rows = df.where(where) if where is not None else df
    agg = rows.agg(*[F.expr(expr).alias(f"_c{i}") for i, expr in enumerate(checks.values())])
    pairs = F.array(*[F.struct(F.lit(name).alias("check"), F.coalesce(F.col(f"_c{i}"), F.lit(False)).alias("passed"))
                      for i, name in enumerate(checks)])
    return agg.select(F.inline(pairs))


def constraint_counts(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Violation counts of a raw table: repeated keys, repeated rows and NULLs per column.

    ``duplicate_id`` counts key values occurring in more than one row;
    ``repeated_rows`` is rows minus distinct rows; ``null:COLUMN`` counts NULLs
    (empty text is not NULL).

    One scan: rows become their key, a 128-bit hash and a note of which columns are
    NULL, so whole rows are never shuffled. Grouping these (combined map-side) keeps
    each distinct row with its multiplicity ``_n``, and every count follows from
    that; both branches read the same shuffle. Different rows of one key count as
    repeated only if all 128 bits agree, which no realistic table makes likely.
    """
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in df.columns])
    # Hashes pass over NULLs; the note of them keeps ('a', NULL) and (NULL, 'a') apart.
    distinct = df.select(F.col(key), nulls.alias("_nulls"), *[F.xxhash64(F.lit(seed), *df.columns).alias(f"_h{seed}") for seed in (1, 2)]
                         ).groupBy(key, "_nulls", "_h1", "_h2").agg(F.count(F.lit(1)).alias("_n"))
    totals = distinct.agg(
        F.sum(F.col("_n") - 1).alias("_repeated"),
        *[F.sum(F.when(F.substring("_nulls", i, 1) == "1", F.col("_n")).otherwise(F.lit(0))).alias(c)
          for i, c in enumerate(df.columns, 1)])
    per_key = distinct.groupBy(key).agg(F.sum("_n").alias("_rows"))
    dup = per_key.agg(F.count_if(F.col("_rows") > 1).cast("bigint").alias("violations")).select(
        F.lit("duplicate_id").alias("check"), "violations")
    checks = [F.struct(F.lit("repeated_rows").alias("check"),
                       F.coalesce(F.col("_repeated"), F.lit(0)).cast("bigint").alias("violations"))]
    checks += [F.struct(F.lit(f"null:{c}").alias("check"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("violations"))
               for c in df.columns]
    rest = totals.select(F.inline(F.array(*checks)))
    return dup.unionByName(rest).select(F.lit(table_name).alias("table_name"), "check", "violations")

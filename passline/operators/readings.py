"""Counter-reading operators: the winning reading per group, gender unpivot, name lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passline.functions.labels import count_or_zero


def reading_at_max(df: DataFrame, keys: list[str], order: list[tuple[str, Column]],
                   payload: list[str] = ()) -> DataFrame:
    """The whole reading with the highest value per group, in one aggregate.

    ``order`` lists ``(name, expression)`` pairs compared left to right, highest
    first; NULL compares lowest. Readings are never summed. This is a single
    ``max(struct(...))`` aggregate, so it combines map-side before the shuffle on
    ``keys`` and a busy sensor costs no more than a quiet one.
    """
    fields = [e.alias(n) for n, e in order] + [F.col(p).alias(p) for p in payload]
    return (df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
              .select(*keys, *[F.col(f"_best.{n}").alias(n) for n, _ in order],
                      *[F.col(f"_best.{p}").alias(p) for p in payload]))


def unpivot_gender(df: DataFrame, female_col: str, male_col: str, keep: list[str]) -> DataFrame:
    """One row per gender: ``female`` with ``female_col``, ``male`` with ``male_col``.

    A NULL or negative value (gender not resolved) gives gender NULL and count 0.
    """
    long = df.unpivot(keep, [female_col, male_col], "_which", "_value")
    gender = F.when(F.col("_which") == F.lit(female_col), F.lit("female")).otherwise(F.lit("male"))
    return long.select(
        *keep,
        F.when(F.col("_value") >= 0, gender).alias("gender"),
        count_or_zero("_value").alias("count"),
    )


def with_names(df: DataFrame, clients: DataFrame, zones: DataFrame) -> DataFrame:
    """Adds ``client_name`` and ``zone_name`` by id; NULL when the id has no row.

    The name tables are fixed-size dimensions, so Spark's size-checked automatic
    broadcast turns both lookups into map-side hash joins without a shuffle of
    the fact rows.
    """
    c = clients.select(F.col("id").alias("_cid"), F.col("name").alias("client_name"))
    z = zones.select(F.col("id").alias("_zid"), F.col("zone_name").alias("zone_name"))
    out = df.join(c, df["client_id"] == c["_cid"], "left").drop("_cid")
    return out.join(z, out["zone_id"] == z["_zid"], "left").drop("_zid")


def rows_at_extreme(df: DataFrame, keys: list[str], value: str, mode: str = "max") -> DataFrame:
    """Every row whose ``value`` equals its group's maximum (or minimum); ties are all kept.

    The extreme is one map-side combined aggregate, joined back on the keys. A
    very large group is then only a skewed join side, which adaptive execution
    splits into several tasks; no window sorts a whole group.
    """
    agg = F.max(value) if mode == "max" else F.min(value)
    ext = df.groupBy(*keys).agg(agg.alias("_extreme"))
    joined = df.join(ext, [df[k].eqNullSafe(ext[k]) for k in keys]).drop(*[ext[k] for k in keys])
    return joined.where(F.col(value) == F.col("_extreme")).drop("_extreme")

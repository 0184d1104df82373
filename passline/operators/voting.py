"""One label per tracked person from noisy per-frame guesses: a three-tier vote.

Per track and label, ``n`` counts the rows with that label (0 for the NULL
label). Labels with ``n > 1`` are *ranked*; ``m`` is how many there are.

* ``mode``: exactly one ranked label has the largest ``n``; it wins.
* ``spread``: two or more share it. Then **every** label of the track competes
  on ``sqrt(m*c*v / (m*c - 1))``, where ``c`` counts its non-NULL confidences and
  ``v`` is their population variance (NULL when ``c = 0``). The lowest score,
  compared rounded to 9 decimals, wins; ties go to the smaller label, NULL last.
  A label seen once scores 0, so in ``a, a, b, b, c`` the label ``c`` wins unless
  another label also scores 0.
* ``single``: no label is ranked, or every score is NULL. The label with the
  highest maximum confidence wins, NULL maxima last, ties to the smaller label,
  NULL label last.

The vote is two aggregations: per track and label (which combines map-side, so a
track with very many rows still shuffles only one small row per label), then
per track over those few label rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TIERS = ("mode", "spread", "single")


def label_stats(df: DataFrame, keys: list[str], label: str, confidence: str = "confidence") -> DataFrame:
    """Per track and label: ``n``, ``c``, population variance ``v`` and maximum ``mx`` of confidence."""
    return df.groupBy(*keys, label).agg(
        F.count(label).alias("n"), F.count(confidence).alias("c"),
        F.var_pop(confidence).alias("v"), F.max(confidence).alias("mx"))


def merged_stats(parts: DataFrame, keys: list[str], label: str) -> DataFrame:
    """What :func:`label_stats` gives for all rows, from those of parts of them with ``mean``, their mean confidence.

    Deviations are taken from the merged mean, so that equal confidences still have no spread at all.
    """
    w = Window.partitionBy(*keys, label)
    parts = parts.withColumn("_mean", F.sum(F.col("c") * F.col("mean")).over(w) / F.nullif(F.sum("c").over(w), F.lit(0)))
    apart = F.col("c") * (F.col("v") + F.pow(F.col("mean") - F.col("_mean"), F.lit(2)))
    return parts.groupBy(*keys, label).agg(
        F.sum("n").alias("n"), F.sum("c").alias("c"), (F.sum(apart) / F.nullif(F.sum("c"), F.lit(0))).alias("v"), F.max("mx").alias("mx"))


def vote(df: DataFrame, keys: list[str], label: str, confidence: str = "confidence", out: str | None = None,
         digits: int = 9) -> DataFrame:
    """One winning label per track, with the deciding ``tier``. Returns ``keys``, ``out``, ``tier``."""
    return decide(label_stats(df, keys, label, confidence), keys, label, out, digits)


def decide(st: DataFrame, keys: list[str], label: str, out: str | None = None, digits: int = 9) -> DataFrame:
    """The vote from the statistics of each label, as :func:`label_stats` and :func:`merged_stats` give them."""
    out = out or label
    w = Window.partitionBy(*keys)
    ranked = F.col("n") > 1
    st = (st.withColumn("_m", F.sum(ranked.cast("int")).over(w))
            .withColumn("_top", F.max(F.when(ranked, F.col("n"))).over(w)))
    st = st.withColumn("_ntop", F.sum((ranked & (F.col("n") == F.col("_top"))).cast("int")).over(w))
    mc = F.col("_m") * F.col("c")
    # Only the spread tier reads the score; there m >= 2, so m*c - 1 > 0 whenever c > 0.
    score = F.when((F.col("_ntop") >= 2) & (F.col("c") > 0), F.sqrt(mc * F.col("v") / (mc - 1)))
    st = st.withColumn("_score", F.round(score, digits))
    lab = F.col(label)
    g = st.groupBy(*keys).agg(
        F.max("_ntop").alias("_ntop"),
        F.count("_score").alias("_scored"),
        F.max(F.when(ranked & (F.col("n") == F.col("_top")), F.struct(lab.alias("l")))).alias("_mode"),
        F.min(F.when(F.col("_score").isNotNull(),
                     F.struct(F.col("_score"), lab.isNull().alias("_null"), lab.alias("l")))).alias("_spread"),
        F.min(F.struct(F.col("mx").isNull().alias("_nomx"), (-F.col("mx")).alias("_negmx"),
                       lab.isNull().alias("_null"), lab.alias("l"))).alias("_single"),
    )
    tier = (F.when(F.col("_ntop") == 1, F.lit("mode"))
             .when((F.col("_ntop") >= 2) & (F.col("_scored") > 0), F.lit("spread"))
             .otherwise(F.lit("single")))
    g = g.withColumn("tier", tier)
    winner = (F.when(F.col("tier") == "mode", F.col("_mode.l"))
               .when(F.col("tier") == "spread", F.col("_spread.l"))
               .otherwise(F.col("_single.l")))
    return g.select(*keys, winner.alias(out), "tier")

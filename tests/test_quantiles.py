"""Exact two-pass quantiles against numpy, including one group far larger than the rest."""

import random

import numpy as np
import pytest

from passline.operators.quantiles import exact_quantile


@pytest.mark.parametrize("q", [0.25, 0.5, 0.9])
def test_exact_quantile_matches_numpy(spark, q):
    rnd = random.Random(3)
    rows = [(0, rnd.randrange(0, 10_000_000) / 1e6) for _ in range(3000)]   # one hot group
    rows += [(g, rnd.randrange(0, 5_000_000) / 1e6) for g in range(1, 60) for _ in range(rnd.randrange(1, 12))]
    rows += [(99, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r.quantile for r in exact_quantile(df, ["g"], "v", q, 1.0).collect()}
    for g in range(60):
        vals = [v for gg, v in rows if gg == g and v is not None]
        if vals:
            assert got[g] == pytest.approx(float(np.quantile(vals, q)), abs=1e-9)
    assert 99 not in got

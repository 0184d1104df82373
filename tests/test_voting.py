"""The three-tier label vote: hand-worked cases and random tracks against a plain model."""

import math
import random
from collections import defaultdict

import pytest

from passline.operators.voting import vote

SCHEMA = "k int, label string, confidence double"


def _vote(spark, rows):
    out = vote(spark.createDataFrame(rows, SCHEMA), ["k"], "label").collect()
    return {r.k: (r.label, r.tier) for r in out}


@pytest.mark.parametrize("rows,expected", [
    ([(1, "a", 0.5), (1, "a", 0.6), (1, "b", 0.9)], ("a", "mode")),
    ([(1, "a", 0.5), (1, "a", 0.6), (1, "b", 0.1), (1, "b", 0.9)], ("a", "spread")),
    ([(1, "a", 0.5), (1, "a", 0.6), (1, "b", 0.1), (1, "b", 0.9), (1, "c", 0.2)], ("c", "spread")),
    ([(1, "a", 0.4), (1, "b", 0.7)], ("b", "single")),
    ([(1, "a", None), (1, "a", None), (1, "b", None), (1, "b", None)], ("a", "single")),
    ([(1, None, 0.9), (1, None, 0.8), (1, "a", 0.5)], (None, "single")),
])
def test_vote_cases(spark, rows, expected):
    assert _vote(spark, rows)[1] == expected


def _model(rows):
    """The vote written out per track in plain Python."""
    by = defaultdict(lambda: defaultdict(list))
    for k, lab, c in rows:
        by[k][lab].append(c)
    out = {}
    for k, labs in by.items():
        n = {lab: (0 if lab is None else len(cs)) for lab, cs in labs.items()}
        ranked = {lab: v for lab, v in n.items() if v > 1}
        m = len(ranked)
        top = max(ranked.values()) if ranked else None
        tops = [lab for lab, v in ranked.items() if v == top]

        def key_label(lab):
            return (lab is None, lab or "")
        if len(tops) == 1:
            out[k] = (tops[0], "mode")
            continue
        scores = {}
        if len(tops) >= 2:
            for lab, cs in labs.items():
                vals = [c for c in cs if c is not None]
                if vals:
                    mean = sum(vals) / len(vals)
                    v = sum((x - mean) ** 2 for x in vals) / len(vals)
                    mc = m * len(vals)
                    scores[lab] = round(math.sqrt(mc * v / (mc - 1)), 9)
        if scores:
            out[k] = (min(scores, key=lambda lab: (scores[lab], key_label(lab))), "spread")
        else:
            def mx(lab):
                vals = [c for c in labs[lab] if c is not None]
                return (not vals, -(max(vals) if vals else 0), key_label(lab))
            out[k] = (min(labs, key=mx), "single")
    return out


def test_random_tracks_match_model(spark):
    rnd = random.Random(7)
    rows = []
    for k in range(400):
        for _ in range(rnd.randrange(1, 9)):
            lab = rnd.choice(["a", "b", "c", None])
            conf = None if rnd.random() < 0.15 else rnd.randrange(30, 100) / 100
            rows.append((k, lab, conf))
    got = _vote(spark, rows)
    want = _model(rows)
    # scores that tie only up to floating noise could flip either way; there are none at 9 decimals here
    assert got == want

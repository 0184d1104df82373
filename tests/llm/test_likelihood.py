"""Text probabilities against a plain recursion over context trees and plain word counts, and on held-out documents."""

import math
import os
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from passline.llm import likelihood

EDGE = bytes([255]) * likelihood.DEPTH


def _plain(learned, text):
    """Log10 probability of a text: the mixture over all depths, from its definition."""
    seen = Counter()
    for t in learned:
        data = EDGE + t + EDGE[:1]
        for i in range(len(EDGE), len(data)):
            for bit in range(8):
                for k in range(len(EDGE) + 1):
                    seen[data[i - k:i], data[i] >> (8 - bit) | 1 << bit, data[i] >> (7 - bit) & 1] += 1
    longer = {}
    for context, node, _ in seen:
        if context:
            longer.setdefault((context[1:], node), set()).add(context)

    @lru_cache(None)
    def weighted(context, node):
        a, b = seen[context, node, 0], seen[context, node, 1]
        own = math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)
        if len(context) == len(EDGE):
            return own, 1.0
        mixed = np.logaddexp(own, sum(weighted(c, node)[0] for c in longer.get((context, node), ()))) - math.log(2)
        return mixed, math.exp(own - math.log(2) - mixed)

    def choice(context, node, bit, k=0):
        here = context[len(context) - k:]
        a, b = seen[here, node, 0], seen[here, node, 1]
        own = ((b if bit else a) + .5) / (a + b + 1)
        deeper = context[len(context) - k - 1:]
        if k == len(EDGE) or not seen[deeper, node, 0] + seen[deeper, node, 1]:
            return own
        share = weighted(here, node)[1]
        return share * own + (1 - share) * choice(context, node, bit, k + 1)

    data = EDGE + text + EDGE[:1]
    return sum(math.log10(choice(data[i - len(EDGE):i], data[i] >> (8 - bit) | 1 << bit, data[i] >> (7 - bit) & 1))
               for i in range(len(EDGE), len(data)) for bit in range(8))


# Made-up texts, some of them odd on purpose.
TEXTS = ["the cat sat on the mat", "The dog sat\non\x0b the  log", None, "", "é😀 the cat sat", "the cat sat on the mat", " ", "zebra " * 40, "mat" * 30, "on the mat the dog"]


@pytest.mark.parametrize("block", [60, 4_000_000])
def test_scores_match_plain_recursion_and_counts(spark, scratch, monkeypatch, block):
    monkeypatch.setattr(likelihood, "BLOCK_BYTES", block)
    monkeypatch.setattr(likelihood, "_PIECE", block)
    docs = spark.createDataFrame([(i, t, i % 3 != 1, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", None, "")],
                                 "doc_id long, text string, learn boolean, score string").repartition(3)
    docs.write.parquet(f"{scratch}/docs")
    found = {r.doc_id: r for r in likelihood.scored_texts(spark.read.parquet(f"{scratch}/docs"), F.col("learn")).collect()}
    learned = [(t or "").encode() for i, t in enumerate(TEXTS) if i % 3 != 1]
    counts = Counter(w for t in learned for w in [*t.lower().split(), None])
    total = counts.total() + 0.1 * (len(counts) + 1)
    assert len(found) == len(TEXTS) + 1
    for i, text in [*enumerate(TEXTS), (None, "no id")]:
        r, data = found[i], (text or "").encode()
        tokens = [*data.lower().split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), counts.total())
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / total) for t in tokens), rel=1e-12)
        assert r.score == pytest.approx(_plain(learned, data), rel=1e-6)
        assert r.bits_per_byte == pytest.approx(-r.score * math.log2(10) / (len(data) + 1))


def test_every_byte_has_a_share_of_one():
    keys, counts = likelihood._seen([b"abracadabra", b"abba"], likelihood.DEPTH)
    trees = likelihood.ContextTrees(keys, counts)
    top = likelihood.top_levels(trees.above)
    for context in (b"racad", b"zzabr", b"\xff\xff\xffab"):
        after = np.concatenate([likelihood.contexts(np.frombuffer(context + bytes([b]), np.uint8), likelihood.DEPTH) for b in range(256)])
        assert (10 ** trees.log10(after, top)).sum() == pytest.approx(1)


def test_nothing_learned_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    r = likelihood.scored_texts(docs, F.lit(False)).first()
    assert tuple(r) == (1, 2, 0, 0, 0.0, pytest.approx(-24 * math.log10(2), rel=1e-6), pytest.approx(8, rel=1e-6))
    assert likelihood.scored_texts(docs.limit(0), F.lit(True)).count() == 0


def test_held_out_documents_are_likelier_than_by_word_counts(spark):
    scores = likelihood.run_text_likelihoods(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).where("held_out")
    n, score, base, bits = scores.agg(F.count("*"), F.sum("score"), F.sum("base_score"), F.avg("bits_per_byte")).first()
    assert n > 50 and score > base and bits < 3.5

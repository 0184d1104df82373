"""Near-duplicate texts and vectors, top-k search and shards, against plain comparisons of all rows."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from passline.llm import graph, neighbours, sharding, simhash, topk


def _groups(linked):
    """Smallest index that each row reaches over a matrix of links."""
    low = np.arange(len(linked))
    while True:
        new = np.array([low[row].min() for row in linked])
        if (new == low).all():
            return low
        low = new


def test_fingerprint_of_words_and_bits():
    def plain(text):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    for text in ["", " \n", "One", "one two three", "A b C d e f", "é É x y z \x0b w v", "same same same same same same"]:
        assert simhash.fingerprint(text) % 2**64 == plain(text)
    assert simhash.fingerprint(None) == 0


@pytest.mark.parametrize("block", [8, 2048])
def test_near_fingerprints_connect_what_close_pairs_connect(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = np.random.default_rng(block)
    seeds = rng.integers(0, 2**63, 40, dtype=np.int64)
    prints = {0, -1, *seeds.tolist()}
    for seed in seeds[:12]:  # chains and clumps of fingerprints a few bits apart
        at = int(seed)
        for _ in range(25):
            for bit in rng.choice(64, rng.integers(1, 6), replace=False).tolist():
                at ^= 1 << bit
            at = (at + 2**63) % 2**64 - 2**63
            prints.add(at)
    prints = np.array(sorted(prints))
    low = _groups(np.bitwise_count((prints[:, None] ^ prints[None]).view(np.uint64)) <= 4)
    links = simhash.near_fingerprints(spark.createDataFrame([(int(p),) for p in prints], "print long"))
    roots = {r.node: r.root for r in graph.components(links).collect()}
    assert [roots.get(p, p) for p in prints.tolist()] == prints[low].tolist()
    with pytest.raises(ValueError):
        simhash.near_fingerprints(links, bits=5)


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(7, text), (3, text), (9, text.replace("word299", "end")), (5, None), (6, ""), (None, "alone with no id"), (8, "alone")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, print int")
    found = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found[0] == (0, None) and found[1:4] == [(3, 3), (5, 5), (6, 5)] and found[4] == (7, 3) and found[5] == (8, 8)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(1000, 1400)] + [(5, 5), (None, 7), (9, 9)]
    roots = {r.node: r.root for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{i: 100 for i in range(100, 161)}, 5: 5, **{i: 5 for i in range(1000, 1400)}}


def _vectors(seed=1, dims=16):
    """Made-up vectors: clumps near a centre, exact copies, and odd ones."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dims))
    near = [c + rng.normal(scale=0.12, size=dims) for c in centres for _ in range(25)]
    plain = [*near, *rng.normal(size=(200, dims)), *[near[0]] * 30]
    rows = [(i, [float(np.float32(x)) for x in v], int(i) % 3) for i, v in enumerate(plain)]
    n = len(rows)
    return rows, [(n, None, 0), (n + 1, [0.0] * dims, 0), (n + 2, [float("nan")] * dims, 0), (n + 3, [None] * dims, 0), (n + 4, rows[0][1], None),
                  (n + 5, [1.0, 2.0], 0), (n + 6, [float("inf")] + [1.0] * (dims - 1), 0), (n + 7, [], 0)]


SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("block", [16, 2048])
def test_vector_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK", block)
    rows, odd = _vectors()
    found = {r.vec_id: r for r in neighbours.linked_vectors(spark.createDataFrame(rows + odd, SCHEMA), margin=30).collect()}
    v = np.array([r[1] for r in rows])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (v @ v.T >= 0.93) & (label[:, None] == label)
    assert [found[i].n_links for i in range(len(rows))] == (linked.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(rows))] == _groups(linked).tolist()
    assert all(found[r[0]][1:] == (0, r[0], True) for r in odd)


def test_vector_links_recall_with_usual_margin_and_many_lists(spark, monkeypatch):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(2500, 32))
    both = np.vstack([base, base + rng.normal(scale=0.3, size=base.shape)])
    rows = [(i, x.tolist(), 0) for i, x in enumerate(both)]
    v = both / np.linalg.norm(both, axis=1, keepdims=True)
    wanted = (v @ v.T >= 0.93).sum() - len(v)
    found = neighbours.linked_vectors(spark.createDataFrame(rows, SCHEMA), sample_rows=2000).agg(F.sum("n_links")).first()[0]
    assert 0.97 * wanted <= found <= wanted


def test_vectors_of_every_length_are_linked(spark):
    rows = [(i, [1.0, 0.01 * i, 0.0], 0) for i in range(5)] + [(10 + i, [0.01 * i, 1.0], 0) for i in range(3)] + [(20, [1.0], 0), (21, [2.0], 0), (22, [-1.0], 0)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in neighbours.linked_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {**{i: (4, 0) for i in range(5)}, **{10 + i: (2, 10) for i in range(3)}, 20: (1, 20), 21: (1, 20), 22: (0, 22)}


def test_vector_links_without_usable_vectors(spark):
    assert neighbours.linked_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [tuple(r) for r in neighbours.linked_vectors(spark.createDataFrame([(4, None, 1)], SCHEMA)).collect()] == [(4, 0, 4, True)]


def test_top_matches_are_exact_with_ties_and_odd_rows(spark):
    rows, odd = _vectors(2)
    found = topk.top_matches(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 7 == 0).collect()
    ids = np.array([r[0] for r in rows] + [len(rows) + 1, len(rows) + 4])
    v = np.floor(256 * np.array([r[1] for r in rows] + [odd[1][1], odd[4][1]])).astype(np.int64)
    wanted = set()
    for q in np.flatnonzero(ids % 7 == 0):
        scores = v @ v[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        wanted |= {(int(ids[q]), n + 1, int(ids[i]), int(scores[i])) for n, i in enumerate(order)}
    assert {tuple(r) for r in found if r.query_id not in (len(rows) + 5, len(rows) + 7)} == {
        w for w in wanted if w[0] not in (len(rows) + 5, len(rows) + 7)}
    assert topk.top_matches(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert topk.top_matches(spark.createDataFrame([(1, [1.0], 0), (2, [2.0], 0)], SCHEMA), F.lit(True)).count() == 2


def test_top_matches_of_many_equal_vectors_compare_few_pairs(spark, monkeypatch):
    pairs = {}

    def counted(df, name, store=topk.stored):
        df = store(df, name)
        pairs[name] = df.count()
        return df

    monkeypatch.setattr(topk, "stored", counted)
    rng = np.random.default_rng(4)
    rows = [(i, [0.5] * 8 if i % 3 == 0 else rng.normal(scale=0.1, size=8).tolist(), 0) for i in range(1500)]
    found = topk.top_matches(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 5 == 0).collect()
    same = {(q, n + 1, i) for q in range(0, 1500, 15) for n, i in enumerate([i for i in range(0, 18, 3) if i != q][:5])}
    assert {(r.query_id, r.rank, r.vec_id) for r in found if r.query_id % 3 == 0} == same and len(found) == 1500
    # Each of 100 equal queries once kept all 499 other copies.
    assert pairs["search-candidates"] < 100 * 499


@pytest.mark.parametrize("total", [1, 2, 3, 17, 1000, 4097])
def test_permutation_is_one_to_one_and_turns_back(total):
    places = sharding.permuted(np.arange(total), total, seed=5)
    assert sorted(places) == list(range(total))
    assert (sharding.permuted(places, total, seed=5, back=True) == np.arange(total)).all()


def test_shards_are_even_gapless_and_reproducible(spark):
    rows = spark.createDataFrame([(i, "x", 1) for i in range(103)] + [(None, "x", 1), (5, "x", 1)], "doc_id long, text string, slot int")
    first = sharding.sharded(rows, ["doc_id"], 10, seed=2).collect()
    slots = {s: sorted(r.slot for r in first if r.shard == s) for s in range(10)}
    assert all(v == list(range(len(v))) for v in slots.values()) and {len(v) for v in slots.values()} == {10, 11}
    again = sharding.sharded(rows.repartition(7), ["doc_id"], 10, seed=2).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert sharding.sharded(rows.limit(0), ["doc_id"], 10).count() == 0

"""The prefix trie of conversations, against a plain walk over all prefixes."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from passline.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def _plain(rows):
    """Nodes by (conv_id, depth), from the definition."""
    own = {}
    for c, turn, role, text, _ in rows:
        if c is not None:
            own.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    built = {c: tuple(own.get(c - c % 5, [])[:zlib.crc32(str(c).encode()) % 9] + own[c][zlib.crc32(str(c).encode()) % 9:]) for c in own}
    nodes = {p[:d] for p in built.values() for d in range(len(p) + 1)}
    members = {n: sorted(c for c, p in built.items() if p[:len(n)] == n) for n in nodes}
    out = {}
    for n in nodes:
        below = [m for m in nodes if m[:len(n)] == n]
        leaf = [m for m in below if not any(o[:-1] == m and o for o in nodes)]
        ends = ",".join(str(c) for c in members[n] if built[c] == n)
        out[members[n][0], len(n)] = (
            members[n[:-1]][0] if n else None, len(members[n]), sum(bool(m) and m[:-1] == n for m in nodes), len(leaf),
            sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m), hashlib.sha256(ends.encode()).hexdigest())
    return out


def _found(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/conversations.parquet")
    return {
        (r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
        for r in prefixes.run_conversation_prefixes(spark, folder).collect()}


# Made-up conversations.
def _rows():
    rows = [(c, t, "user" if t % 2 else "bot", f"turn {t} {'é' * (c % 3)}", "clash") for c in range(60) for t in range(c % 13)]
    rows += [(100, t, "user", "same", None) for t in range(40)] + [(c, t, "user", f"same {t}", None) for c in range(105, 125) for t in range(30)]
    return rows + [(7, None, None, None, None), (7, None, None, None, None), (8, 2, None, "tie", None), (8, 2, "bot", "tie", None), (8, 2, "bot", None, None),
                   (None, 1, "user", "no id", None), (203, 1, "a", "b:c", None), (208, 1, "a:b", "c", None)]


@pytest.mark.parametrize("stretch,piece", [(1, 4), (4096, 1 << 20)])
def test_trie_matches_a_plain_walk(spark, scratch, monkeypatch, stretch, piece):
    monkeypatch.setattr(prefixes, "_STRETCH", stretch)
    monkeypatch.setattr(prefixes, "_PIECE", piece)
    assert _found(spark, scratch, _rows()) == _plain(_rows())


def test_tries_of_few_or_no_turns(spark, scratch):
    assert _found(spark, f"{scratch}/none", []) == {}
    silent = [(c, 1, "a", "b", None) for c in range(1, 5) if zlib.crc32(str(c).encode()) % 9 > 0]
    assert silent and _found(spark, f"{scratch}/silent", silent) == _plain(silent)

"""Entry/exit pairing: hand-worked sample, edge cases, and random sequences against plain walks."""

import datetime as dt
import random
from collections import defaultdict, deque

import pytest

from passline.operators import pairing

BASE = dt.datetime(2024, 5, 2, 1, 10, tzinfo=dt.timezone.utc)
# Made-up events 90 seconds apart. Women: an exit too many at the start and after the fourth, one left inside. Men: one left inside.
WOMEN = ["out", "in", "in", "in", "out", "in", "out", "out", "out", "out", "in"]
MEN = ["in", "out", "in"]


def _sample(spark):
    rows = [(f"{i + 1:02d}", BASE + dt.timedelta(seconds=90 * i), a, "female" if i < len(WOMEN) else "male", 1)
            for i, a in enumerate(WOMEN + MEN)]
    return spark.createDataFrame(rows, "id string, ts timestamp, activity string, gender string, s int")


def _ids(pairs):
    return sorted((int(r.id_in), None if r.id_out is None else int(r.id_out)) for r in pairs.collect())


EXPECTED = {
    ("fifo", None): [(2, 5), (3, 7), (4, 8), (6, 9), (12, 13)],
    ("lifo", None): [(2, 9), (3, 8), (4, 5), (6, 7), (11, None), (12, 13), (14, None)],
    ("lifo", False): [(2, 9), (3, 8), (4, 5), (6, 7), (12, 13)],
    ("last_in", None): [(4, 5), (6, 7), (12, 13)],
    ("first_in", None): [(2, 5), (6, 7), (12, 13)],
}


@pytest.mark.parametrize("ranges", [1, 3, 14])
@pytest.mark.parametrize("policy,keep", list(EXPECTED))
def test_sample_by_gender(spark, policy, keep, ranges):
    ev = pairing.events(_sample(spark), ["s", "gender"], "ts", "activity")
    assert _ids(pairing.pair_events(ev, ["s", "gender"], policy, ranges, keep_open=keep)) == EXPECTED[(policy, keep)]


def test_sample_pooled(spark):
    ev = pairing.events(_sample(spark), ["s"], "ts", "activity", carry=["gender"])
    out = pairing.pair_events(ev, ["s"], "fifo", carry=["gender"])
    assert _ids(out) == [(2, 5), (3, 7), (4, 8), (6, 9), (11, 13)]
    assert {(r.gender_in, r.gender_out) for r in out.collect()} == {("female", "female"), ("female", "male")}


def test_entry_and_exit_at_same_instant_do_not_pair(spark):
    rows = [("a", BASE, "in", 1), ("b", BASE, "out", 1)]
    ev = pairing.events(spark.createDataFrame(rows, "id string, ts timestamp, activity string, s int"), ["s"], "ts", "activity")
    assert pairing.pair_events(ev, ["s"]).count() == 0
    assert [r.id for r in pairing.orphan_exits(ev, ["s"]).collect()] == ["b"]


def test_simultaneous_entries_of_two_keys_both_pair(spark):
    rows = [("a", BASE, "in", 1), ("b", BASE, "in", 2), ("c", BASE + dt.timedelta(minutes=1), "out", 1),
            ("d", BASE + dt.timedelta(minutes=2), "out", 2)]
    ev = pairing.events(spark.createDataFrame(rows, "id string, ts timestamp, activity string, s int"), ["s"], "ts", "activity")
    assert pairing.pair_events(ev, ["s"]).count() == 2


# ------------------------------------------------------------------ random sequences against plain walks


def _walk(events):
    """Plain sequential walks over one key's events, sorted as the operator sorts them."""
    events = sorted(events, key=lambda e: (e[0], e[1], e[2]))
    fifo, lifo, last_in, first_in, orphans = [], [], [], [], []
    queue, stack, prev = deque(), [], None
    run_first = None
    for t, is_entry, i in events:
        if is_entry:
            queue.append(i)
            stack.append(i)
            if run_first is None:
                run_first = i
        else:
            if queue:
                fifo.append((queue.popleft(), i))
                lifo.append((stack.pop(), i))
            else:
                orphans.append(i)
            if prev is not None and prev[1] == 1:
                last_in.append((prev[2], i))
            if run_first is not None:
                first_in.append((run_first, i))
            run_first = None
        prev = (t, is_entry, i)
    lifo_open = lifo + [(i, None) for i in stack]
    return {"fifo": fifo, "lifo": lifo_open, "last_in": last_in, "first_in": first_in, "orphans": orphans,
            "open": list(queue)}


def _random_events(seed, keys=40, hot_share=0.4, n=3000):
    rnd = random.Random(seed)
    rows = []
    for j in range(n):
        key = 0 if rnd.random() < hot_share else rnd.randrange(1, keys)
        # whole seconds over two hours, so instants repeat within a key
        t = BASE + dt.timedelta(seconds=rnd.randrange(0, 7200))
        act = rnd.choice(["in", "in", "out", "out", "pass"])
        rows.append((f"id{j:05d}", t, act, key))
        if rnd.random() < 0.02:
            rows.append((f"id{j:05d}", t, act, key))  # a repeated delivery of the same item
    return rows


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_random_sequences_match_walks(spark, ranges):
    rows = _random_events(seed=ranges)
    df = spark.createDataFrame(rows, "id string, ts timestamp, activity string, s int")
    per_key = defaultdict(dict)
    for i, t, a, k in rows:
        if a in ("in", "out"):
            per_key[k][i] = (t, 1 if a == "in" else 0, i)
    expected = defaultdict(list)
    for k, evs in per_key.items():
        for name, pairs in _walk(list(evs.values())).items():
            expected[name] += [(k, p) for p in pairs]
    ev = pairing.events(df, ["s"], "ts", "activity")

    def got(policy, keep=None):
        out = pairing.pair_events(ev, ["s"], policy, ranges, keep_open=keep).collect()
        return sorted((r.s, (r.id_in, r.id_out)) for r in out)

    for policy in ("fifo", "last_in", "first_in"):
        assert got(policy) == sorted(expected[policy]), policy
    assert got("lifo", True) == sorted(expected["lifo"], key=lambda x: (x[0], x[1][0], x[1][1] or ""))
    assert sorted((r.s, r.id) for r in pairing.orphan_exits(ev, ["s"], ranges).collect()) == sorted(expected["orphans"])
    assert sorted((r.s, r.id) for r in pairing.open_entries(ev, ["s"], ranges).collect()) == sorted(expected["open"])

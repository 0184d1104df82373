"""One-to-one pairing of entry and exit events, for anonymous door sensors.

Events of one key (a sensor and gender, usually with a day) are ordered by time,
**exits before entries at equal instants**, then by id, so an exit pairs only
with a strictly earlier entry. Walking that order, the number of people inside
starts at 0, rises by one per entry and falls by one per exit; an exit that
finds nobody inside is an *orphan* and is discarded by every policy.

Policies:

* ``fifo``: an exit closes the earliest waiting entry (a queue);
* ``lifo``: an exit closes the newest open entry (a stack); open entries remain;
* ``last_in``: an exit pairs with the event just before it when that is an entry;
* ``first_in``: after each exit a new run starts; a run's earliest entry pairs
  with the exit that ends the run.

Distributed formulation
-----------------------
With ``S`` the running sum of +1 per entry and -1 per exit, and
``P = min(0, min(S so far))``, the number inside is ``S - P``, an exit is an
orphan exactly when it lowers ``P``, and ``-P`` orphans have been seen so far.
So every policy reduces to running sums and running minima, i.e. prefix scans.

A single window per key would put all events of a key into one sorted task, and
one busy sensor can hold a large share of all events. Instead all events are
range-partitioned by key, time and id, which cuts a busy key into as many ranges
as its rows need. A window inside each key's part of a range computes local
prefixes; a small summary (one row per key and range) is scanned per key to get
each part's carry-in (offset, running minimum, counts, last event), and the carry
is joined back. Pairs are then matched by a grouping on ``(key, ordinal)``, whose
groups hold at most two rows. More events need more ranges, not larger ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passline.session import materialize

POLICIES = ("fifo", "lifo", "last_in", "first_in")
_ORDER = ["t", "is_entry", "id"]


def events(df: DataFrame, keys: list[str], time_col: str, kind_col: str, id_col: str = "id",
           entry: str = "in", exit: str = "out", carry: list[str] = ()) -> DataFrame:
    """Normalises input rows to pairing events: ``keys``, ``t``, ``is_entry`` (1/0), ``id``, ``carry``.

    Only rows whose kind is exactly ``entry`` or ``exit`` take part; rows with a
    NULL key or time drop out.
    """
    kind = F.col(kind_col)
    out = df.where(kind.isin(entry, exit) & F.col(time_col).isNotNull())
    for k in keys:
        out = out.where(F.col(k).isNotNull())
    return out.select(
        *keys, F.col(time_col).alias("t"), (kind == F.lit(entry)).cast("int").alias("is_entry"),
        F.col(id_col).alias("id"), *carry,
    )


def in_ranges(df: DataFrame, order: list[str], ranges: int | None = None) -> DataFrame:
    """Deals rows into ranges of about equal size in ``order``, numbered upwards in ``_chunk``.

    Rows equal in ``order`` share a range. Without ``ranges`` there are as many as
    the session has shuffle partitions.
    """
    dealt = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    return dealt.withColumn("_chunk", F.spark_partition_id())


def scan(ev: DataFrame, keys: list[str], ranges: int | None = None, dedupe: bool = True) -> DataFrame:
    """Per event: ``inside`` (after it), ``orphan``, ``entry_no``, ``exit_no``, ``exits_before``,
    and the previous event of its key (``prev_is_entry``, ``prev_t``, ``prev_id``).

    ``entry_no`` numbers entries of the key from 1; ``exit_no`` numbers the
    non-orphan exits from 1. ``dedupe`` keeps one event per id: repeated
    deliveries are identical rows, so they share key and range and are removed there.
    """
    part = [*keys, "_chunk"]
    ev = in_ranges(ev, [*keys, *_ORDER], ranges).repartition(*part)
    if dedupe:
        ev = ev.dropDuplicates([*part, "id"])
    w = Window.partitionBy(*part).orderBy(*_ORDER)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    d = F.when(F.col("is_entry") == 1, F.lit(1)).otherwise(F.lit(-1))
    ev = (ev.withColumn("_ls", F.sum(d).over(upto))
            .withColumn("_le", F.sum("is_entry").over(upto))
            .withColumn("_lx", F.sum(1 - F.col("is_entry")).over(upto))
            .withColumn("_lag", F.lag(F.struct(*_ORDER)).over(w)))
    ev = (ev.withColumn("_lmin", F.min("_ls").over(upto))
            .withColumn("_lmin_prev", F.min("_ls").over(before)))
    # The chunk summary and the rows both read the windowed events; store them once.
    ev = materialize(ev)

    summary = ev.groupBy(*part).agg(
        F.sum(d).alias("_tot"), F.min("_ls").alias("_cmin"),
        F.sum("is_entry").alias("_ce"), F.sum(1 - F.col("is_entry")).alias("_cx"),
        F.max(F.struct(*_ORDER)).alias("_last"),
    )
    cw = Window.partitionBy(*keys).orderBy("_chunk")
    cbefore = cw.rowsBetween(Window.unboundedPreceding, -1)
    summary = (summary.withColumn("_off", F.coalesce(F.sum("_tot").over(cbefore), F.lit(0)))
                      .withColumn("_eb", F.coalesce(F.sum("_ce").over(cbefore), F.lit(0)))
                      .withColumn("_xb", F.coalesce(F.sum("_cx").over(cbefore), F.lit(0)))
                      .withColumn("_prev_last", F.lag("_last").over(cw)))
    summary = summary.withColumn("_g", F.col("_off") + F.col("_cmin"))
    summary = summary.withColumn("_pm", F.least(F.lit(0), F.coalesce(F.min("_g").over(cbefore), F.lit(0))))
    carry = summary.select(*part, "_off", "_pm", "_eb", "_xb", "_prev_last")

    ev = ev.join(carry, part)
    s = F.col("_off") + F.col("_ls")
    p_prev = F.least(F.col("_pm"), F.coalesce(F.col("_off") + F.col("_lmin_prev"), F.col("_pm")))
    p = F.least(F.col("_pm"), F.col("_off") + F.col("_lmin"))
    prev = F.coalesce(F.col("_lag"), F.col("_prev_last"))
    return ev.select(
        *keys, "_chunk", *[c for c in ev.columns if c not in set(keys) | {"_chunk"} and not c.startswith("_")],
        (s - p).alias("inside"),
        ((F.col("is_entry") == 0) & (s < p_prev)).alias("orphan"),
        (F.col("_eb") + F.col("_le")).alias("entry_no"),
        (F.col("_xb") + F.col("_lx") + p).alias("exit_no"),
        (F.col("_xb") + F.col("_lx") - (1 - F.col("is_entry"))).alias("exits_before"),
        prev["is_entry"].alias("prev_is_entry"), prev["t"].alias("prev_t"), prev["id"].alias("prev_id"),
    )


def _match(scanned: DataFrame, keys, entries_cond, entry_ord, exits_cond, exit_ord, carry, keep_open):
    """Joins the n-th entry with the n-th exit of a key by one grouping on ``(key, n)``.

    Each group holds at most one entry and one exit, so no group grows with the data.
    """
    fields = ["t", "id", *carry]
    rows = scanned.withColumn("_pair", F.when(entries_cond, entry_ord).when(exits_cond, exit_ord))
    g = rows.where(F.col("_pair").isNotNull()).groupBy(*keys, "_pair").agg(
        F.max(F.when(entries_cond, F.struct(*fields))).alias("_in"),
        F.max(F.when(exits_cond, F.struct(*fields))).alias("_out"))
    g = g.where(F.col("_in").isNotNull() & (F.col("_out").isNotNull() | F.lit(keep_open)))
    return g.select(*keys, *[F.col(f"_in.{c}").alias(f"{c}_in") for c in fields],
                    *[F.col(f"_out.{c}").alias(f"{c}_out") for c in fields])


def _levels(scanned: DataFrame, keys: list[str]) -> DataFrame:
    """Stack pairing: an entry's level is the number inside after it, an exit's the number before it.

    At one level entries and exits alternate, so the n-th entry and n-th exit of
    a level pair up. The position within a level is another chunked prefix count.
    """
    s = scanned.where(~F.col("orphan")).withColumn(
        "_level", F.when(F.col("is_entry") == 1, F.col("inside")).otherwise(F.col("inside") + 1))
    part = [*keys, "_chunk", "_level"]
    w = Window.partitionBy(*part).orderBy(*_ORDER)
    s = s.withColumn("_lr", F.row_number().over(w))
    summary = s.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    cw = Window.partitionBy(*keys, "_level").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_before", F.coalesce(F.sum("_n").over(cw), F.lit(0))).drop("_n")
    s = s.join(summary, part)
    return s.withColumn("_pos", F.col("_before") + F.col("_lr"))


def pair_events(ev: DataFrame, keys: list[str], policy: str = "fifo", ranges: int | None = None,
                carry: list[str] = (), keep_open: bool | None = None, dedupe: bool = True) -> DataFrame:
    """Pairs entries with exits per key. Returns ``keys``, ``t_in``, ``id_in``, ``t_out``, ``id_out``
    and ``{c}_in``/``{c}_out`` for each carried column.

    ``keep_open`` keeps entries that no exit closed, with NULL exit columns
    (the default for ``lifo`` only).
    """
    return pair_scanned(scan(ev, keys, ranges, dedupe), keys, policy, carry, keep_open)


def pair_scanned(sc: DataFrame, keys: list[str], policy: str = "fifo", carry: list[str] = (),
                 keep_open: bool | None = None) -> DataFrame:
    """:func:`pair_events` over the output of :func:`scan`, so several policies can share one scan."""
    if policy not in POLICIES:
        raise ValueError(f"unknown pairing policy {policy!r}; expected one of {POLICIES}")
    carry = list(carry)
    entry = F.col("is_entry") == 1
    exit_ok = (F.col("is_entry") == 0) & ~F.col("orphan")
    if policy == "fifo":
        return _match(sc, keys, entry, F.col("entry_no"), exit_ok, F.col("exit_no"), carry, bool(keep_open))
    if policy == "lifo":
        lv = _levels(sc, keys)
        pair_no = F.floor((F.col("_pos") + 1) / 2)
        keep = True if keep_open is None else keep_open
        out = _match(lv, [*keys, "_level"], entry, pair_no, F.col("is_entry") == 0, pair_no, carry, keep)
        return out.drop("_level")
    if policy == "last_in":
        # The previous event is an entry; carried columns of the entry come from a second lookup.
        pairs = sc.where((F.col("is_entry") == 0) & (F.col("prev_is_entry") == 1)).select(
            *keys, F.col("prev_t").alias("t_in"), F.col("prev_id").alias("id_in"),
            F.col("t").alias("t_out"), F.col("id").alias("id_out"), *[F.col(c).alias(f"{c}_out") for c in carry])
        if carry:
            ins = sc.where(entry).select(*keys, F.col("t").alias("t_in"), F.col("id").alias("id_in"),
                                         *[F.col(c).alias(f"{c}_in") for c in carry])
            pairs = pairs.join(ins, [*keys, "t_in", "id_in"])
        return pairs
    # first_in: runs end at each exit; the run of a row is the number of exits before it.
    g = sc.groupBy(*keys, F.col("exits_before").alias("_run")).agg(
        F.min(F.when(entry, F.struct("t", "id", *carry))).alias("_in"),
        F.max(F.when(F.col("is_entry") == 0, F.struct("t", "id", *carry))).alias("_out"),
    )
    g = g.where(F.col("_in").isNotNull() & F.col("_out").isNotNull())
    return g.select(*keys, F.col("_in.t").alias("t_in"), F.col("_in.id").alias("id_in"),
                    F.col("_out.t").alias("t_out"), F.col("_out.id").alias("id_out"),
                    *[F.col(f"_in.{c}").alias(f"{c}_in") for c in carry],
                    *[F.col(f"_out.{c}").alias(f"{c}_out") for c in carry])


def orphan_exits(ev: DataFrame, keys: list[str], ranges: int | None = None) -> DataFrame:
    """Exits that find nobody inside their key."""
    return scan(ev, keys, ranges).where(F.col("orphan")).select(*keys, "t", "id")


def open_entries(ev: DataFrame, keys: list[str], ranges: int | None = None) -> DataFrame:
    """Entries still waiting at the end of their key under ``fifo``."""
    pairs = pair_events(ev, keys, "fifo", ranges, keep_open=True)
    return pairs.where(F.col("t_out").isNull()).select(*keys, F.col("t_in").alias("t"), F.col("id_in").alias("id"))

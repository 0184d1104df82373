"""Prefix trie of conversations: which ones begin alike, and how much text their shared beginnings repeat.

Turns become positional columns, and one ``ROLLUP`` over these aggregates all prefixes together. Conversations of more
than ``WIDTH`` turns go on in further rows of columns, each keyed by the node at which the row before ended.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passline.llm.tables import stored

#: Turns per row of positional columns.
WIDTH = 8
# Rows of one conversation that a window sums up in one go.
_STRETCH = 4096
# Characters of joined ids that become one row before they are digested.
_PIECE = 1 << 20
_TURNS = [f"t{i}" for i in range(1, WIDTH + 1)]


@dataclass
class Trie:
    """``nodes`` has a row per distinct prefix; ``ends`` has the ``node`` at which each ``conv_id`` ends."""

    nodes: DataFrame
    ends: DataFrame


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Turns with their ``position`` from 1 in order of ``turn`` (null first), ties by role, then by text.

    Null roles and texts are empty ones, and rows without a ``conv_id`` are left out. Of role and text, ``content`` (two numbers of a
    checksum) and the text's ``bytes`` remain. All turns are range-sorted together, so a very long conversation is the work of many tasks.
    """
    order = ["conv_id", "turn", "role", "text"]
    digest = F.sha2(F.concat_ws(":", F.length("role").cast("string"), "role", "text"), 256)
    half = lambda at: F.conv(F.substring(digest, at, 15), 16, 10).cast("long")
    rows = stored(
        conversations.where("conv_id is not null")
        .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .select("conv_id", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("row"),
                F.struct(half(1).alias("a"), half(16).alias("b")).alias("content"), F.octet_length("text").cast("long").alias("bytes")),
        "ordered-turns")
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "range").agg(F.min("row").alias("first"), F.count("*").alias("count")).withColumn(
        "before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    return rows.join(parts, ["conv_id", "range"]).select(
        "conv_id", "range", (F.col("row") - F.col("first") + F.col("before") + 1).alias("position"), "content", "bytes")


def _running(rows: DataFrame, sums: dict[str, Column], backwards: bool = False) -> DataFrame:
    """Adds sums over the earlier (or later) rows of columns of each conversation.

    Rows are summed within stretches and stretches among themselves, so no window holds the whole of a long conversation.
    """
    order = F.col("block") * (-1 if backwards else 1)
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_stretch", F.floor(order / _STRETCH)).withColumns({f"_{n}": c for n, c in sums.items()})
    stretches = rows.groupBy("conv_id", "_stretch").agg(*[F.sum(f"_{n}").alias(f"_{n}_all") for n in sums])
    stretches = stretches.select("conv_id", "_stretch", *[
        F.coalesce(F.sum(f"_{n}_all").over(before("conv_id").orderBy("_stretch")), F.lit(0)).alias(f"_{n}_start") for n in sums])
    within = before("conv_id", "_stretch").orderBy(order)
    rows = rows.withColumns({n: F.coalesce(F.sum(f"_{n}").over(within), F.lit(0)) for n in sums}).join(stretches, ["conv_id", "_stretch"])
    rows = rows.withColumns({n: F.col(n) + F.col(f"_{n}_start") for n in sums})
    return rows.drop("_stretch", *[f"_{n}{end}" for n in sums for end in ("", "_start")])


def _per_prefix(columns: DataFrame, **results: str) -> DataFrame:
    """One row per distinct prefix with aggregates in SQL, its ``node``, ``parent``, ``depth`` and the ``bytes`` of its last turn.

    In ``results``, ``level`` stands for the prefix's number of turns in its row of columns.
    """
    turns, level = ", ".join(_TURNS), f"{WIDTH} - bit_count(grouping_id())"
    found = columns.sparkSession.sql(f"""
        SELECT before, block, array_compact(array({turns})) AS turns, {level} AS level,
               {', '.join(f'{sql.replace("level", f"({level})")} AS {name}' for name, sql in results.items())}
        FROM {{columns}} GROUP BY before, block, ROLLUP({turns})""", columns=columns)
    # Conversations that ended earlier have nulls where others have turns. The empty prefix counts once, as the root.
    found = found.where("size(turns) = level and (level > 0 or block = 0)")
    last = F.try_element_at("turns", F.lit(-1))
    node = F.col("before") + F.aggregate("turns", F.lit(0).cast("decimal(38,0)"), lambda total, t: (total + t["name"]).cast("decimal(38,0)"))
    return found.select(node.cast("decimal(38,0)").alias("node"), F.when(F.col("level") > 0, (node - last["name"]).cast("decimal(38,0)")).alias("parent"),
                        (F.col("block") * WIDTH + F.col("level")).alias("depth"), F.coalesce(last["bytes"], F.lit(0)).alias("bytes"), *results)


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> Trie:
    """The trie of all prefixes of ``turns`` (``conv_id``, ``position``, ``content``, ``bytes``) of ``conversations`` (``conv_id``).

    Per node: ``node``, ``conv_id`` (the smallest conversation that begins with it), ``depth`` (turns; 0 is the root), ``parent_conv_id`` (null
    for the root), ``n_convs`` (conversations that begin with it), ``n_children``, ``n_leaves`` (childless nodes in its subtree) and
    ``saved_bytes`` (what its subtree's last turns take beyond one copy each). Subtrees include their top. A conversation without turns ends at
    the root. Equal conversations share all nodes. Without conversations there are no nodes.

    A node's name adds up checksums of its turns at their positions, so a row of columns knows the node before it without walking there.
    Each node is charged to its smallest conversation, and a subtree's sums are then sums over its conversations.
    """
    name = (F.shiftright(F.xxhash64("content.a", "position"), 24).cast("decimal(13,0)") * F.lit(1 << 56).cast("decimal(17,0)")
            + F.shiftright(F.xxhash64("content.b", "position"), 8)).cast("decimal(38,0)")
    placed = turns.select("conv_id", F.floor((F.col("position") - 1) / WIDTH).alias("block"), F.pmod(F.col("position") - 1, F.lit(WIDTH)).alias("at"),
                          F.struct(name.alias("name"), "bytes").alias("turn"))
    columns = placed.groupBy("conv_id", "block").agg(*[F.max(F.when(F.col("at") == i, F.col("turn"))).alias(t) for i, t in enumerate(_TURNS)])
    silent = conversations.select("conv_id").distinct().join(columns.select("conv_id"), "conv_id", "left_anti").withColumn("block", F.lit(0).cast("long"))
    own = sum((F.coalesce(F.col(f"{t}.name"), F.lit(0)) for t in _TURNS), F.lit(0)).cast("decimal(38,0)")
    columns = stored(_running(columns.unionByName(silent, allowMissingColumns=True), {"before": own}).withColumn(
        "before", F.col("before").cast("decimal(38,0)")), "turn-columns")
    ends = columns.groupBy("conv_id").agg(F.max(F.struct("block", (F.col("before") + own).cast("decimal(38,0)").alias("node")))["node"].alias("node"))

    nodes = stored(_per_prefix(columns, conv_id="min(conv_id)", n_convs="count(*)"), "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie-children")

    spot = F.pmod(F.col("depth") - 1, F.lit(WIDTH))
    charged = nodes.where("depth > 0").groupBy("conv_id", F.floor((F.col("depth") - 1) / WIDTH).alias("block")).agg(
        F.count_if(F.col("n_children") == 0).alias("leaves"),
        *[F.sum(F.when(spot == i, (F.col("n_convs") - 1) * F.col("bytes")).otherwise(0)).alias(f"s{i + 1}") for i in range(WIDTH)])
    charged = columns.join(charged, ["conv_id", "block"], "left").na.fill(0)
    charged = _running(charged, {"later": sum((F.col(f"s{i + 1}") for i in range(WIDTH)), F.lit(0)), "later_leaves": F.col("leaves")}, backwards=True)
    from_here = {f"s{i + 1}": (sum((F.col(f"s{j + 1}") for j in range(i, WIDTH)), F.col("later"))).cast("long") for i in range(WIDTH)}
    charged = charged.withColumns(from_here | {"leaves": (F.col("leaves") + F.col("later_leaves")).cast("long")})
    sums = _per_prefix(charged, n_leaves="sum(leaves)", saved_bytes=f"array({', '.join(f'sum(s{i + 1})' for i in range(WIDTH))})[greatest(level, 1) - 1]")

    nodes = nodes.join(sums.select("node", "n_leaves", "saved_bytes"), "node").withColumn("n_leaves", F.greatest("n_leaves", F.lit(1)))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # Stored right after the join, so that Spark may split a parent with very many children over several tasks.
    return Trie(stored(nodes.join(parents, "parent", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"), "trie"), ends)


def listed_digests(rows: DataFrame, key: str, value: str) -> DataFrame:
    """SHA-256 (``sha256``, lower-case hex) of each key's values in ascending order, as decimal text joined by commas.

    Sorted values are first joined into long pieces in many tasks. Only the digest itself, which can't be split, runs through a key's pieces in one.
    """
    kind = rows.schema[key].dataType.simpleString()

    def pieces(batches):
        current, first, texts, size = None, None, [], 0
        for batch in batches:
            for k, v in zip(*(c.to_pylist() for c in batch.columns)):
                if texts and (k != current or size > _PIECE):
                    yield _row(current, first, ",".join(texts))
                    texts, size = [], 0
                if not texts:
                    current, first = k, v
                texts.append(str(v))
                size += len(texts[-1]) + 1
        if texts:
            yield _row(current, first, ",".join(texts))

    def _row(k, first, text):
        return pa.RecordBatch.from_arrays([pa.array([k], key_type), pa.array([first], pa.int64()), pa.array([text])], ["key", "first", "text"])

    def digests(batches):
        current, digest, done = None, None, []
        for batch in batches:
            for k, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                if digest is None or k != current:
                    done += [(current, digest.hexdigest())] if digest else []
                    current, digest = k, hashlib.sha256(text.encode())
                else:
                    digest.update(b"," + text.encode())
            if len(done) > 10_000:
                yield _digested(done)
                done = []
        yield _digested(done + ([(current, digest.hexdigest())] if digest else []))

    def _digested(done):
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], key_type), pa.array([d for _, d in done], pa.string())], ["key", "sha256"])

    key_type = pa.decimal128(38, 0) if kind.startswith("decimal") else pa.int64()
    joined = (rows.select(F.col(key).alias("key"), F.col(value).alias("value")).repartitionByRange("key", "value").sortWithinPartitions("key", "value")
              .mapInArrow(pieces, f"key {kind}, first long, text string"))
    return joined.repartition("key").sortWithinPartitions("key", "first").mapInArrow(digests, f"key {kind}, sha256 string").withColumnRenamed("key", key)


def branched(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conversations that branch off from one another: numbered turns, and all ``conv_id``.

    Each begins with the first turns of the nearest conversation at or below it whose id is a multiple of five, and goes on with its own. How
    many it takes over, 0 to 8, depends on a checksum of its id. If that conversation has fewer, all are taken.
    """
    turns = stored(numbered_turns(conversations), "numbered-turns")
    shared = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 9
    sizes = turns.groupBy("conv_id").agg(F.count("*").alias("size"))
    bases = sizes.select(F.col("conv_id").alias("base"), F.col("size").alias("base_size"))
    convs = stored(sizes.select("conv_id", shared.alias("shared"), (F.col("conv_id") - F.col("conv_id") % 5).alias("base"))
                   .join(bases, "base", "left").withColumn("taken", F.least("shared", F.coalesce("base_size", F.lit(0)))), "branches")
    heads = turns.where((F.col("conv_id") % 5 == 0) & (F.col("position") <= 8)).select(F.col("conv_id").alias("base"), "position", "content", "bytes")
    heads = convs.select("conv_id", "base", "taken").join(heads, "base").where("position <= taken").select("conv_id", "position", "content", "bytes")
    # One row per conversation and range of turns meets its turns, so a long conversation is still many tasks' work.
    moved = turns.select("conv_id", "range").distinct().join(convs.select("conv_id", "taken"), "conv_id")
    tails = turns.where(F.col("position") > shared).join(moved, ["conv_id", "range"]).select(
        "conv_id", (F.col("position") - shared + F.col("taken")).alias("position"), "content", "bytes")
    return heads.unionByName(tails), convs.select("conv_id")


def run_conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefix trie of conversations that branch off from one another, with a digest of the conversations that end at each node."""
    trie = prefix_trie(*branched(spark.read.parquet(f"{tables_dir}/conversations.parquet")))
    ended = listed_digests(trie.ends, "node", "conv_id")
    return trie.nodes.join(ended, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))

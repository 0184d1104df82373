"""Near-duplicate texts by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passline.llm.graph import components
from passline.llm.tables import stored

#: Fingerprints of a posting list that are compared in one go; longer lists are cut into blocks.
BLOCK = 2048


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number; 0 without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A bit is set if it is set in
    over half the XXH64 hashes (seed 42) of all shingles, repeats included. A text with fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[shingle - 1:] or [len(joined)]
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b], 42) for a, b in zip(starts, ends)], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def _posting_bytes() -> list[tuple[int, int, int]]:
    """Twenty triples of byte positions, one of which lies in any four of the eight positions.

    The positions form three groups; a triple lies in one group, or has two in a group and one in the next.
    """
    groups = [(0, 1, 2), (3, 4, 5), (6, 7)]
    triples = [t for g in groups for t in combinations(g, 3)]
    for g, after in zip(groups, groups[1:] + groups[:1]):
        triples += [(*pair, one) for pair in combinations(g, 2) for one in after]
    return triples


def _linked(prints: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of a block that chains of close pairs connect.

    Pairs are tallied by the bytes they share at equal positions. Those with at least 8 - ``bits`` shared
    bytes, which any close pair has, are verified bit by bit. A fingerprint already reached needs no
    second link, so a block of many near copies gives one link each, not one for every pair.
    """
    left, links = np.unique(prints), []
    reached: list[np.int64] = []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        at = reached.pop()
        apart = left ^ at
        shared = (apart.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        near = shared >= 8 - bits
        near[near] = np.bitwise_count(apart[near].view(np.uint64)) <= bits
        if near.any():
            found = left[near]
            links += [(int(at), int(x)) for x in found]
            reached += list(found)
            left = left[~near]
    return links


def near_fingerprints(prints: DataFrame, bits: int = 4) -> DataFrame:
    """Links between distinct fingerprints (column ``print``) that chains of pairs up to ``bits`` apart connect.

    ``bits`` is 4 at most. Two such fingerprints share at least four of their eight bytes, so they meet in
    one of twenty posting lists, each keyed by three bytes and their positions. A list longer than ``BLOCK`` is cut
    into blocks and every pair of blocks is compared in a task of its own: no list has to fit one task.
    """
    if not 0 <= bits <= 4:
        raise ValueError("posting lists of three bytes guarantee links of up to 4 bits only")
    keys = []
    for n, triple in enumerate(_posting_bytes()):
        mask = sum(0xFF << (8 * p) for p in triple)
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(n).alias("bytes"), F.col("print").bitwiseAND(F.lit(mask)).alias("value")))
    postings = prints.select("print", F.explode(F.array(*keys)).alias("key"))
    blocks = (postings.groupBy("key").count().where("count > 1")
              .select("key", F.expr(f"int((count + {BLOCK - 1}) div {BLOCK})").alias("blocks")))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(
        F.least(b, F.col("own")).alias("low"), F.greatest(b, F.col("own")).alias("high")))
    met = (postings.join(blocks, "key").withColumn("own", own)
           .select("key", "print", F.explode(pairs).alias("pair"))
           .groupBy("key", "pair").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1).select("prints"))

    def link(batches):
        for batch in batches:
            lists = batch.column(0)
            values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
            links = [x for a, b in zip(offsets, offsets[1:]) for x in _linked(values[a:b], bits)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([a for a, _ in links], pa.int64()), pa.array([b for _, b in links], pa.int64())], ["a", "b"])

    return met.mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, bits: int = 4) -> DataFrame:
    """Groups texts whose fingerprints are linked by steps of at most ``bits`` bits.

    Returns one row per input row: the id column, ``fingerprint`` (signed 64-bit) and ``component_id``, the
    smallest id of its group. Null and empty texts have fingerprint 0 and are linked like any other. Equal
    texts are one node, so copies cost nothing beyond their own row. A null id is never a component's id
    unless the whole group has none. An empty table gives an empty result.
    """
    @F.pandas_udf("long")
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    printed_docs = stored(docs.select(F.col(id_col).alias("_id"), printed(F.col(text_col)).alias("print")), "fingerprints")
    first = printed_docs.groupBy("print").agg(F.min("_id").alias("first_id"))
    roots = components(near_fingerprints(first.select("print"), bits))
    rooted = first.join(roots, first["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root"))
    # Stored, so that the join is a stage of its own, in which Spark can split a huge group.
    lowest = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "groups")
    return (printed_docs.join(rooted.join(lowest, "root").select("print", "component_id"), "print")
            .select(F.col("_id").alias(id_col), F.col("print").alias("fingerprint"), "component_id"))


def run_simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")

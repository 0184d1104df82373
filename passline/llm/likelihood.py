"""Probabilities of whole texts under a context-tree weighting model of bytes, with smoothed word frequencies to compare.

A byte is eight binary choices. Each choice has a tree of contexts, from none up to the ``DEPTH`` bytes before. Every context estimates the choice
from its own counts (Krichevsky-Trofimov), and the model mixes the estimates of all depths, each weighted by how well it would have coded what was learned.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passline.llm.exchange import from_planes, from_steps, pack, planes, steps, unpack
from passline.llm.tables import stored

#: Bytes of context at most.
DEPTH = 5
#: Bytes of texts that share one table of contexts and words.
BLOCK_BYTES = 8_000_000
# Bytes whose contexts are made at a time; they take eight times the memory.
_PIECE = 1 << 20
#: No UTF-8 text holds this byte. It fills up contexts at a text's start and marks its end.
_EDGE = 0xFF
#: Nodes of all contexts of one byte.
_TOP = 256 * 256


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for positive numbers, by Stirling's series."""
    low = np.ones_like(x)
    for i in range(8):
        low *= x + i
    x = x + 8
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x ** 3) + 1 / (1260 * x ** 5) - np.log(low)


def _own_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that a context's own estimate gives to all that it saw."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _mixed(zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of what contexts saw, half by their own estimate and half by the deeper ones, and the share their own ends up with."""
    own = _own_estimate(zeros, ones)
    mixed = np.logaddexp(own, deeper) - np.log(2)
    return mixed, np.exp(own - np.log(2) - mixed)


def _merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their counts added up."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(counts, starts)


def contexts(stream: np.ndarray, depth: int) -> np.ndarray:
    """Each byte with the ``depth`` bytes before it as one number: the nearest first, the byte itself last."""
    wide = stream.astype(np.uint64)
    keys = wide[depth:].copy()
    for back in range(1, depth + 1):
        keys |= wide[depth - back:len(wide) - back] << np.uint64(8 * (depth + 1 - back))
    return keys


@dataclass
class Level:
    """The binary choices of all contexts of one length. A node is the context's bytes, the nearest first, and the bits chosen so far."""

    nodes: np.ndarray
    one: np.ndarray  # estimated probability of a one
    share: np.ndarray  # of the context's own estimate in the mixture


class ContextTrees:
    """Trees below contexts of two bytes, from counts of bytes with their contexts. Those of each such context must be complete."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, depth: int = DEPTH):
        self.depth, self.levels = depth, {}
        below = np.zeros(0, np.uint64), np.zeros(0)
        for length in range(depth, 1, -1):
            seen = _merged((keys >> np.uint64(8 * (depth - length) + 8) << np.uint64(8)) | (keys & np.uint64(255)), counts)
            nodes, zeros, ones = _choices(*seen)
            deeper = np.zeros(len(nodes))
            if length < depth:
                deeper = np.bincount(np.searchsorted(nodes, _shorter(below[0])), below[1], len(nodes))
                mixed, share = _mixed(zeros, ones, deeper)
            else:
                mixed, share = _own_estimate(zeros, ones), np.ones(len(nodes))
            self.levels[length] = Level(nodes, (ones + 0.5) / (zeros + ones + 1), share)
            below = nodes, mixed
        # What contexts of one byte need to know of these trees.
        at = _shorter(below[0]).astype(np.int64)
        self.above = np.stack([np.bincount(at, w, _TOP) for w in (zeros, ones, below[1])])

    def log10(self, keys: np.ndarray, top: list[Level]) -> np.ndarray:
        """Log10 probability of each byte after its context. A context that was never seen leaves the choice to the longest one that was."""
        out = np.empty(len(keys))
        for at in range(0, len(keys), 1 << 18):
            out[at:at + (1 << 18)] = self._log10(keys[at:at + (1 << 18)], top)
        return out

    def _log10(self, keys: np.ndarray, top: list[Level]) -> np.ndarray:
        byte, total = keys & np.uint64(255), np.zeros(len(keys))
        levels = [*top, *(self.levels[length] for length in range(2, self.depth + 1))]
        for bit in range(8):
            chosen = (np.uint64(1 << bit)) | (byte >> np.uint64(8 - bit))
            one = (byte >> np.uint64(7 - bit)) & np.uint64(1) == 1
            mixture, left = np.zeros(len(keys)), np.ones(len(keys))
            last, share = np.full(len(keys), 0.5), np.zeros(len(keys))
            for length, level in enumerate(levels):
                nodes = (keys >> np.uint64(8 * (self.depth - length) + 8) << np.uint64(8)) | chosen if length else chosen
                place = np.minimum(np.searchsorted(level.nodes, nodes), max(len(level.nodes) - 1, 0))
                seen = level.nodes[place] == nodes if len(level.nodes) else np.zeros(len(keys), bool)
                used = np.where(seen, share, 1.0) * left
                mixture += used * last
                left -= used
                if not seen.any():
                    break
                estimate = np.where(one, level.one[place], 1 - level.one[place])
                last, share = np.where(seen, estimate, last), np.where(seen, level.share[place], share)
            total += np.log10(mixture + left * last)
        return total


def _shorter(nodes: np.ndarray) -> np.ndarray:
    """The same choices after the same bytes but the farthest."""
    return nodes >> np.uint64(16) << np.uint64(8) | nodes & np.uint64(255)


def _choices(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes in order, and how often a zero and a one were chosen there, from counts of contexts with their next byte."""
    byte, nodes, one = keys & np.uint64(255), [], []
    for bit in range(8):
        nodes.append(keys >> np.uint64(8) << np.uint64(8) | np.uint64(1 << bit) | byte >> np.uint64(8 - bit))
        one.append(byte >> np.uint64(7 - bit) & np.uint64(1))
    nodes, counts = np.concatenate(nodes), np.tile(counts, 8)
    order = np.argsort(nodes, kind="stable")
    nodes, ones, counts = nodes[order], (np.concatenate(one) * counts.astype(np.uint64)).astype(float)[order], counts[order].astype(float)
    starts = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1]])) if len(nodes) else np.zeros(0, int)
    ones, all_ = (np.add.reduceat(x, starts) if len(nodes) else x for x in (ones, counts))
    return nodes[starts], all_ - ones, ones


def top_levels(sums: np.ndarray) -> list[Level]:
    """Contexts of no byte and of one, from what all trees report in ``ContextTrees.above``."""
    zeros, ones, deeper = (x.reshape(256, 256) for x in sums)
    mixed, share = _mixed(zeros, ones, deeper)
    used = zeros + ones > 0
    nodes = (np.arange(256)[:, None] * 256 + np.arange(256)[None]).astype(np.uint64)
    one_byte = Level(nodes[used], ((ones + 0.5) / (zeros + ones + 1))[used], share[used])
    zeros, ones = zeros.sum(axis=0), ones.sum(axis=0)
    _, share = _mixed(zeros, ones, np.where(used, mixed, 0).sum(axis=0))
    used = zeros + ones > 0
    return [Level(nodes[0][used], ((ones + 0.5) / (zeros + ones + 1))[used], share[used]), one_byte]


def _streams(texts: list[bytes], depth: int):
    """Texts laid end to end with edges between them, and where each text's bytes and its end lie among the stream's contexts."""
    edge = bytes([_EDGE]) * depth
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + depth)[:-1]]).astype(np.int64)
    return np.frombuffer(edge + edge.join(texts) + edge, np.uint8), starts, starts + sizes + 1


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The words of all texts, and which text each is in."""
    found = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = found.flatten()
    some = pc.greater(pc.binary_length(words), 0)  # white space at an end leaves an empty one
    return pc.list_parent_indices(found).filter(some).to_numpy(), words.filter(some)


def _counts(words: pa.Array, times) -> tuple[pa.Array, np.ndarray]:
    """Distinct words, with their counts added up."""
    added = pa.table({"word": words, "times": times}).group_by("word", use_threads=False).aggregate([("times", "sum")]).combine_chunks()
    return _array(added["word"]), added["times_sum"].to_numpy()


def _array(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def _seen(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct contexts with their next byte (or end) in texts, and how often each occurs."""
    stream, _, ends = _streams(texts, depth)
    keep = np.ones(len(stream) - depth, bool)
    keep[(ends[:, None] + np.arange(depth - 1)).ravel()] = False
    found = [np.unique(contexts(stream[at:at + _PIECE + depth], depth)[keep[at:at + _PIECE]], return_counts=True) for at in range(0, len(keep), _PIECE)]
    return _merged(*map(np.concatenate, zip(*found)))


def scored_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", depth: int = DEPTH) -> DataFrame:
    """Log10 probabilities of every whole text, by models learned from all rows for which ``learn`` is true.

    Returns the id column and ``n_tokens`` (words and one end), ``n_known`` (of those, learned ones), ``train_tokens``, ``base_score`` (words by
    their smoothed frequency: a tenth is added to each count), ``score`` (the context trees, bytes and end) and ``bits_per_byte`` (code length,
    the end included; each byte's part has seven digits). Words are split at ASCII white space and compared in lower case (A-Z only); the trees see texts as they are. A null text
    is an empty one, a null ``learn`` is false. Repeated rows count each time. If nothing is learned, every choice is even.

    Texts are taken in blocks. A block's distinct contexts and words, with their counts, go to the tasks that own them. These add up the counts of
    all blocks, build the trees and send the block its probabilities. Counts cover all learned texts; no task holds more than its share of them.
    """
    spark = docs.sparkSession
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    owner_of = (np.arange(1 << 16, dtype=np.uint64) * np.uint64(2654435761) >> np.uint64(8)) % np.uint64(owners)
    row = "block long, owner long, data binary"

    def gathered(batches):
        number = TaskContext.get().partitionId() << 32
        for ids, flags, some in _blocks(batches):
            for at in range(0, len(some), 1000):
                yield _row(number, -1, {"id": ids[at:at + 1000], "text": some[at:at + 1000]})
            keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
            for learned in (False, True):
                own = some.filter(pa.array(flags == learned)).cast(pa.large_binary()).to_pylist()
                if own:
                    found, times = _seen(own, depth)
                    keys, counts = _merged(np.concatenate([keys, found]), np.concatenate([counts, times * learned]))
            place, words = _words(some)
            coded = words.dictionary_encode()
            words, times = coded.dictionary, np.bincount(coded.indices.to_numpy(), flags[place], len(coded.dictionary)).astype(np.int64)
            ends = int(flags.sum())
            owner = owner_of[(keys >> np.uint64(8 * depth - 8)).astype(np.int64)].astype(np.int64)
            word_owner = np.fromiter((crc32(w) % owners for w in words.cast(pa.large_binary()).to_pylist()), np.int64, len(words))
            order, word_order = np.argsort(owner, kind="stable"), np.argsort(word_owner, kind="stable")
            cuts, word_cuts = (np.searchsorted(o, np.arange(owners + 1)) for o in (owner[order], word_owner[word_order]))
            for n in range(owners):
                mine, own = order[cuts[n]:cuts[n + 1]], word_order[word_cuts[n]:word_cuts[n + 1]]
                if len(mine) or len(own) or (n == 0 and ends):
                    yield _row(number, n, _packed(keys[mine], counts[mine], words.take(pa.array(own)), times[own], ends if n == 0 else 0))
            number += 1

    def added_up(batches):
        for owner, tables in _by_key(batches, "owner"):
            keys, counts, words, times = np.zeros(0, np.uint64), np.zeros(0, np.int64), pa.array([], pa.large_string()), np.zeros(0, np.int64)
            held, size, ends = [], 0, 0
            for t in chain(tables, [None]):
                if t is not None:
                    held.append((*_counted(t), *_listed(t)))
                    size += len(held[-1][0]) + len(held[-1][2])
                    ends += t["ends"][0].as_py()
                if held and (t is None or size > len(keys) + len(words) + 1_000_000):
                    k, c, w, n = zip((keys, counts, words, times), *held)
                    keys, counts = _merged(np.concatenate(k), np.concatenate(c))
                    words, times = _counts(pa.concat_arrays(w), np.concatenate(n))
                    held, size = [], 0
            yield _row(-1, owner, _packed(keys, counts, words, times, ends))

    def reported(batches):
        for _, tables in _by_key(batches, "owner"):
            for t in tables:
                (keys, counts), (_, times) = _counted(t), _listed(t)
                above = ContextTrees(keys[counts > 0], counts[counts > 0], depth).above
                some = np.flatnonzero(above.any(axis=0))
                ends = t["ends"][0].as_py()
                more = np.array([[times.sum() + ends, (times > 0).sum() + (ends > 0), ends]], float).T
                values = np.concatenate([above[:, some], more], axis=1)
                yield pa.RecordBatch.from_arrays([pa.array([*some.tolist(), _TOP]), *map(pa.array, values)], ["node", "a", "b", "c"])

    asked = stored(texts.mapInArrow(gathered, row), "text-contexts")
    learned = stored(asked.where("owner >= 0").repartition("owner").sortWithinPartitions("owner").mapInArrow(added_up, row), "context-counts")
    sums = np.zeros((3, _TOP + 1))
    for r in learned.mapInArrow(reported, "node long, a double, b double, c double").groupBy("node").agg(*[F.sum(c).alias(c) for c in "abc"]).collect():
        sums[:, r.node] = r.a, r.b, r.c
    tokens, distinct, ends = sums[:, _TOP].tolist()
    shared = spark.sparkContext.broadcast(top_levels(sums[:, :_TOP]))
    word_score = lambda times: np.log10((times + 0.1) / (tokens + 0.1 * (distinct + 1)))

    def answered(batches):
        for owner, tables in _by_key(batches, "owner"):
            model = next(tables)
            keys, counts = _counted(model)
            values = ContextTrees(keys[counts > 0], counts[counts > 0], depth).log10(keys, shared.value).astype(np.float32)
            words, times = _listed(model)
            for t in tables:
                own, some = t["key"][0].as_py(), _listed(t)[0]
                yield _row(t["block"][0].as_py(), 0, {"key": [own], "value": [values[np.searchsorted(keys, from_steps(own))]], 
                                                     "word": _one(some), "times": [times[pc.index_in(some, value_set=words).to_numpy()]]})

    def scored(batches):
        for _, tables in _by_key(batches, "block"):
            keys, values, words, times, known = [], [], [], [], None
            for t in tables:
                if "value" in t.column_names:
                    keys.append(from_steps(t["key"][0].as_py()))
                    values.append(_array(t["value"]).flatten().to_numpy(zero_copy_only=False).astype(np.float32))
                    words.append(_listed(t)[0])
                    times.append(_listed(t)[1])
                    continue
                if known is None:
                    # Its place is -1 for what lies between two texts, which is not counted.
                    known = pd.Index(np.concatenate(keys)), np.concatenate(values)
                    words, times = pa.concat_arrays(words), np.concatenate(times)
                yield _scores(t, known, words, times)

    def _scores(t: pa.Table, known, words, times) -> pa.RecordBatch:
        texts = _array(t["text"])
        some = texts.cast(pa.large_binary()).to_pylist()
        stream, starts, stops = _streams(some, depth)
        each = np.empty(len(stream) - depth)
        for at in range(0, len(each), _PIECE):
            part = contexts(stream[at:at + _PIECE + depth], depth)
            each[at:at + _PIECE] = known[1][known[0].get_indexer(part)]
        score = np.add.reduceat(np.append(each, 0), np.stack([starts, stops], axis=1).ravel())[::2]
        place, own = _words(texts)
        own = times[pc.index_in(own, value_set=words).to_numpy()]
        n_tokens, n_known = (np.bincount(place, w, len(some)).astype(np.int64) + one for w, one in ((np.ones(len(own)), 1), (own > 0, ends > 0)))
        base = np.bincount(place, word_score(own), len(some)) + word_score(ends)
        sizes = np.array([len(x) + 1 for x in some])
        return pa.RecordBatch.from_arrays([
            _array(t["id"]), pa.array(n_tokens), pa.array(n_known), pa.array(np.full(len(some), int(tokens))), pa.array(base), pa.array(score), pa.array(-score * np.log2(10) / sizes)],
            ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"])

    answers = learned.unionByName(asked.where("owner >= 0")).repartition("owner").sortWithinPartitions("owner", "block").mapInArrow(answered, row)
    return answers.unionByName(asked.where("owner < 0")).repartition("block").sortWithinPartitions("block", F.desc("owner")).mapInArrow(
        scored, f"id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double").withColumnRenamed("id", id_col)


def _row(block: int, owner: int, columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"block": block, "owner": owner, "data": pack(columns)}])


def _counted(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return from_steps(table["key"][0].as_py()), from_planes(table["count"][0].as_py()).astype(np.int64)


def _one(values: pa.Array) -> pa.Array:
    """A column of one row that holds all values."""
    return pa.LargeListArray.from_arrays(pa.array([0, len(values)], pa.int64()), values)


def _packed(keys: np.ndarray, counts: np.ndarray, words: pa.Array, times: np.ndarray, ends: int) -> dict:
    return {"key": [steps(keys)], "count": [planes(counts)], "word": _one(words), "times": _one(pa.array(times, pa.int64())), "ends": [ends]}


def _listed(table: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Words and their counts."""
    words, times = (_array(table[c]).flatten() for c in ("word", "times"))
    return words, times.to_numpy(zero_copy_only=False).astype(np.int64)


def _by_key(batches, key: str):
    """Rows that share a key, as an iterator of their unpacked tables with the row's block."""
    rows = (row for batch in batches for row in batch.to_pylist())
    row = next(rows, None)

    def of(value):
        nonlocal row
        while row is not None and row[key] == value:
            table = unpack(row["data"])
            yield table.append_column("block", pa.array([row["block"]] * len(table)))
            row = next(rows, None)

    while row is not None:
        value = row[key]
        own = of(value)
        yield value, own
        for _ in own:
            pass


def _blocks(batches):
    """A task's texts in blocks of about ``BLOCK_BYTES``: ids, whether to learn, and texts."""
    ids, flags, texts, size = [], [], [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 100):
            part = batch.slice(at, 100)
            ids.append(part.column("id"))
            flags.append(part.column("learn").to_numpy(zero_copy_only=False).astype(bool))
            texts.append(part.column("text").cast(pa.large_string()).fill_null(""))
            size += pc.sum(pc.binary_length(texts[-1])).as_py()
            if size >= BLOCK_BYTES:
                yield pa.concat_arrays(ids), np.concatenate(flags), pa.concat_arrays(texts)
                ids, flags, texts, size = [], [], [], 0
    if ids:
        yield pa.concat_arrays(ids), np.concatenate(flags), pa.concat_arrays(texts)


def run_text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probabilities of every document, learned from nine tenths of them; the ids' checksums decide which."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    scores = scored_texts(docs.withColumn("doc_id", F.struct("doc_id", held_out.alias("held_out"))), ~F.col("doc_id.held_out"))
    return scores.select("doc_id.doc_id", "doc_id.held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")

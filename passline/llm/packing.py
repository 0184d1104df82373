"""Packing token ids into training sequences in which neighbours are about similar things."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passline.llm.tables import stored, with_total_before
from passline.llm.words import encoder, vocabulary_file

#: Hashed vector entries, dimensions they are projected to, and bits of each dimension on the curve.
BUCKETS, DIMENSIONS, BITS = 1024, 3, 20
_BUCKET_OF = np.random.default_rng(11).integers(0, BUCKETS, 1 << 16)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Each point's distance along the Hilbert curve through a grid of ``2**bits`` cells a side.

    ``points`` has a row of unsigned cell numbers each. From the coarsest bit down, every level's half-cells
    are turned and mirrored as the curve's pattern asks; the turned bits, as a Gray code, are the distance.
    """
    x = points.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            upper = (x[i] >> level & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turned
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            keys = keys << 1 | (row >> level & 1)
    return keys


def _directions() -> np.ndarray:
    return np.random.default_rng(7).choice([-1.0, 1.0], (BUCKETS, DIMENSIONS))


def curve_keys(documents: list[np.ndarray], directions: np.ndarray) -> np.ndarray:
    """Where documents lie on the curve: their hashed token counts, scaled to length 1 and projected to few dimensions."""
    counts = np.sqrt([np.bincount(_BUCKET_OF[ids & 0xFFFF], minlength=BUCKETS) for ids in documents])
    places = counts @ directions / (np.linalg.norm(counts, axis=1, keepdims=True) * 8 + 1e-9)
    return hilbert_keys((np.clip((places + 1) / 2, 0, 1) * (2**BITS - 1)).astype(np.int64))


def packed(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Cuts all texts' token ids into sequences of ``length``, with documents that resemble each other side by side.

    Documents follow a space-filling curve through their token counts, and their ids, each document closed by
    ``end_id``, form one long line that is cut every ``length`` ids. Every id lies in exactly one piece and only the
    very last sequence is shorter. Returns a row per piece: the id column, ``start`` (the document's ids before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset``
    within the sequence. A null text is an empty one and gives its end id alone; repeated rows and null ids
    are documents of their own; an empty table gives no pieces.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())
    end, per_sequence = struct.pack("<I", end_id), length

    def encoded(batches):
        encode, directions = encoder(spec.value).encode, _directions()
        for batch in batches:
            texts = batch.column(1)
            for at in range(0, batch.num_rows, 500):
                ids = [encode(t or "") + end for t in texts[at:at + 500].to_pylist()]
                numbers = [np.frombuffer(i, "<u4") for i in ids]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[at:at + 500],
                    pa.array(curve_keys(numbers, directions), pa.int64()),
                    pa.array([len(n) for n in numbers], pa.int64()),
                    pa.array([n.astype("<u2").tobytes() if n.max() < 1 << 16 else i for n, i in zip(numbers, ids)], pa.binary()),
                ], ["id", "key", "n", "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    tokens = stored(texts.mapInArrow(encoded, f"id {id_type}, key long, n long, ids binary")
                    .withColumn("row", F.monotonically_increasing_id()), "packed-tokens")
    places = with_total_before(tokens.select("row", "key", "n", "id"), ["key", "id", "row"], F.col("n"), "at")

    def pieces(batches):
        for batch in batches:
            columns, rows = batch.to_pydict(), []
            for doc_id, n, ids, at in zip(*(columns[c] for c in ("id", "n", "ids", "at"))):
                if len(ids) == 2 * n:
                    ids = np.frombuffer(ids, "<u2").astype("<u4").tobytes()
                start = 0
                while start < n:
                    sequence, offset = divmod(at + start, per_sequence)
                    size = min(per_sequence - offset, n - start)
                    rows.append((doc_id, start, size, ids[4 * start:4 * (start + size)], n, sequence, offset))
                    start += size
            schema = pa.schema([("id", batch.schema.field("id").type), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                                ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
            for i in range(0, len(rows), 2000):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows[i:i + 2000]), schema)], schema=schema)

    placed = tokens.select("row", "id", "n", "ids").join(places.select("row", F.col("at").cast("long").alias("at")), "row")
    return placed.select("id", "n", "ids", "at").mapInArrow(
        pieces, f"id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    ).withColumnRenamed("id", id_col)


def sequences(pieces: DataFrame) -> DataFrame:
    """The training sequences of ``packed``: ``sequence_id`` and its ``ids`` in order, as one binary value."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda all_, part: F.concat(all_, part["ids"])).alias("ids"))


def run_packed_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """The pieces of all documents in sequences of 2048 token ids, each with a checksum of its ids."""
    pieces = packed(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_file or vocabulary_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

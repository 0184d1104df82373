"""Token ids as files of length-delimited binary records, with an index for reading records in any order.

A file is a row of frames and one closing newline. A frame is the payload's length (8 bytes), a checksum of
these bytes (4), the payload, and a checksum of the payload (4). A checksum is a CRC-32 turned by 15 bits with a
constant added, so that a checksum over data that holds checksums stays useful. A payload is one byte that tells
whether there is a document id, the id (8 bytes), and the token ids (4 bytes each, or 2 if the vocabulary
fits). All numbers are little-endian. Files are written and read by Spark, so they may lie in any
store that Spark reaches.
"""

from __future__ import annotations

import json
import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passline.llm.words import encoder, vocabulary_file
from passline.session import run_folder

_HEAD = struct.Struct("<?Bq")


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked(length)), payload, struct.pack("<I", masked(payload))))


def frames(data: bytes, start: int = 0):
    """Offset and payload of each frame from ``start`` on; damaged or cut frames raise ``ValueError``."""
    end = len(data) - 1
    while start < end:
        length = data[start:start + 8]
        if len(length) < 8 or struct.unpack_from("<I", data, start + 8)[0] != masked(length):
            raise ValueError(f"damaged length at byte {start}")
        stop = start + 12 + int.from_bytes(length, "little")
        payload = data[start + 12:stop]
        if stop + 4 > end or struct.unpack_from("<I", data, stop)[0] != masked(payload):
            raise ValueError(f"damaged record at byte {start}")
        yield start, payload
        start = stop + 4


def payload_of(doc_id: int | None, ids: bytes, width: int) -> bytes:
    """``ids`` are little-endian unsigned 32-bit integers; ``width`` is the bytes that the file spends on each."""
    kept = ids if width == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes()
    return _HEAD.pack(doc_id is not None, width, doc_id or 0) + kept


def ids_of(payload: bytes) -> tuple[int | None, bytes]:
    known, width, doc_id = _HEAD.unpack_from(payload)
    ids = payload[_HEAD.size:]
    return doc_id if known else None, ids if width == 4 else np.frombuffer(ids, "<u2").astype("<u4").tobytes()


def write_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1, id_col: str = "doc_id",
                  text_col: str = "text", file_bytes: int = 16 << 20) -> None:
    """Writes each text's token ids and ``end_id`` as one record, in ascending order of the integer id.

    Records go to ``folder/records``, in files of about ``file_bytes``; a record never spans files. The index goes to
    ``folder/index``. A null text is an empty one, null ids come first, and repeated rows give a record each.
    An empty table gives one file without records. The folder must not hold records yet.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()
    top = max([end_id, *json.loads(content)["model"]["vocab"].values()])
    spec, width, end = spark.sparkContext.broadcast(content), 2 if top < 1 << 16 else 4, struct.pack("<I", end_id)

    def files(batches):
        encode, held, size = encoder(spec.value).encode, [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                frame = framed(payload_of(doc_id, encode(text.as_py() or "") + end, width))
                if held and size + len(frame) > file_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)], pa.binary())], ["data"])
                    held, size = [], 0
                held.append(frame)
                size += len(frame)
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)], pa.binary())], ["data"])

    # The text writer writes a string's bytes as they are, here one row and so one file at a time.
    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(files, "data binary").select(F.col("data").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("compression", "none").text(f"{folder}/records"))
    _read(spark, folder, with_ids=False).write.parquet(f"{folder}/index")


def _read(spark: SparkSession, folder: str, with_ids: bool, wanted: DataFrame | None = None) -> DataFrame:
    """Rows of the files; ``start_in_file`` counts the token ids of a file's earlier records."""
    stored_files = spark.read.format("binaryFile").load(f"{folder}/records").select(
        F.regexp_extract("path", "[^/]+$", 0).alias("file"), "content")
    if wanted is not None:
        stored_files = stored_files.join(wanted.groupBy("file").agg(F.sort_array(F.collect_set("offset")).alias("offsets")), "file")

    def records(batches):
        for batch in batches:
            columns = batch.to_pydict() if batch.num_columns == 3 else {**batch.to_pydict(), "offsets": [None] * batch.num_rows}
            for file, data, offsets in zip(columns["file"], columns["content"], columns["offsets"]):
                found = frames(data) if offsets is None else (next(frames(data, at)) for at in offsets)
                rows, before = [], 0
                for offset, payload in found:
                    doc_id, ids = ids_of(payload)
                    rows.append((file, offset, doc_id, len(ids) // 4, before, ids if with_ids else None))
                    before += len(ids) // 4
                for at in range(0, len(rows), 1000):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows[at:at + 1000]), (
                            pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                        ["file", "offset", "doc_id", "n_tokens", "start_in_file", "ids"])

    out = stored_files.mapInArrow(records, "file string, offset long, doc_id long, n_tokens long, start_in_file long, ids binary")
    return out if with_ids else out.drop("ids")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: its file, byte offset, document id, token count and the token ids before it in the file."""
    return spark.read.schema("file string, offset long, doc_id long, n_tokens long, start_in_file long").parquet(f"{folder}/index")


def read_records(spark: SparkSession, folder: str, wanted: DataFrame | None = None) -> DataFrame:
    """Records with their token ids; with ``wanted`` (rows of the index) only those, each found by its offset.

    Checksums are verified for every record read. For a shuffled pass, give slices of the index in random order.
    """
    out = _read(spark, folder, True, wanted)
    return out if wanted is None else out.drop("start_in_file")


def run_token_records(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None, folder: str | None = None) -> DataFrame:
    """Writes all documents as token records and returns what the files hold: place, length and checksum of each.

    ``start`` counts the token ids of all earlier documents; the files follow each other in the order of
    their task and number, which their names carry.
    """
    folder = folder or run_folder(spark, "token-records")
    write_records(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder, tokenizer_file or vocabulary_file("word_bpe_49k.json"))
    number = lambda pattern: F.regexp_extract("file", pattern, 1).cast("long")
    earlier = Window.orderBy(number(r"^part-(\d+)"), number(r"-c(\d+)\.")).rowsBetween(Window.unboundedPreceding, -1)
    starts = read_index(spark, folder).groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("file_start"))
    return read_records(spark, folder).select("*", F.crc32("ids").alias("ids_crc32")).join(starts, "file").select(
        "doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32", "file", "offset")

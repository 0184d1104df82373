"""Encoding and decoding whole tables of texts through a table of distinct words."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from passline.llm.exchange import pack, unpack
from passline.llm.words import Known, SpacedText, encoder, vocabulary_file

#: Text characters in a block of documents that shares one word table.
BLOCK_CHARS = 16_000_000


def _blocks(batches):
    """A task's documents in blocks of about ``BLOCK_CHARS``: a name, ids and texts."""
    ids, texts, chars, number = [], [], 0, 0
    for batch in batches:
        for at in range(0, batch.num_rows, 100):
            part = batch.slice(at, 100)
            name = f"{part.column('task')[0]}:{number}"
            ids.append(part.column("id"))
            texts += [t or "" for t in part.column("text").to_pylist()]
            chars += sum(map(len, texts[-part.num_rows:]))
            if chars >= BLOCK_CHARS:
                yield name, pa.concat_arrays(ids), texts
                ids, texts, chars, number = [], [], 0, number + 1
    if ids:
        yield name, pa.concat_arrays(ids), texts


def _numbered(name: str, texts: list[str]) -> tuple[int, pa.Array, np.ndarray, np.ndarray]:
    """A block's distinct words, the most frequent first, the numbers of all its texts' words, and how many each text has.

    Before these comes a digest of the block's name and distinct words. A word with marks after it counts as two, so that the marks don't multiply the words.
    """
    firsts, sizes, spaced = [], [], []
    for at in range(0, len(texts), 100):
        cut = [SpacedText.words(t) for t in texts[at:at + 100]]
        firsts += [c[0] for c in cut]
        sizes += [len(c) - 1 for c in cut]
        spaced.append(pa.array([w for c in cut for w in c[1:]], pa.string()))
    spaced = pa.concat_arrays(spaced).dictionary_encode()
    pieces = [SpacedText.pieces(chunk) for chunk in spaced.dictionary.to_pylist()]
    # First all words with a space before them, then marks that follow some, then the texts' first words.
    marked = np.array([len(p) > 1 for p in pieces], bool)
    words = pa.array([p[0] for p in pieces] + [p[1] for p in pieces if len(p) > 1] + firsts, pa.string()).dictionary_encode()
    codes, words = words.indices.to_numpy(), words.dictionary
    marks = np.full(len(pieces), -1, np.int32)
    marks[marked] = codes[len(pieces):len(codes) - len(firsts)]
    line, sizes = spaced.indices.to_numpy(), np.array(sizes, np.int64)
    place = np.cumsum(sizes) - sizes
    both = np.stack([codes[:len(pieces)][line], marks[line]], axis=1)
    counts = 1 + np.add.reduceat(np.append(1 + marked[line], 0), place) * (sizes > 0)
    numbers = np.insert(both.ravel(), 2 * place, codes[len(codes) - len(firsts):])
    numbers = numbers[numbers >= 0]
    order = np.argsort(-np.bincount(numbers, minlength=len(words)), kind="stable")
    rank = np.empty(len(words), np.int32)
    rank[order] = np.arange(len(words))
    words = words.take(pa.array(order))
    return xxh64_intdigest(name + "\0".join(words.to_pylist())) - (1 << 63), words, rank[numbers], counts


def _pieces(piece_of_id: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of all ids end to end, and each one's size; an unused id has none."""
    pieces = [piece_of_id.get(i, b"") for i in range(max(piece_of_id) + 1)]
    return np.frombuffer(b"".join(pieces), np.uint8), np.array([len(p) for p in pieces], np.int64)


def _joined(parts: np.ndarray, sizes: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts with the given numbers one after another, and where each one ends, from 0 on."""
    starts, ends = np.cumsum(sizes) - sizes, np.concatenate([[0], np.cumsum(sizes[numbers])])
    return parts[np.repeat(starts[numbers] - ends[:-1], sizes[numbers]) + np.arange(ends[-1])], ends


def encoded(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False) -> DataFrame:
    """Token ids of every whole text: the id column and ``ids``, an array. With ``decode``, also ``decoded``, the text that these ids stand for.

    Documents are taken in blocks. A block's texts become the numbers of their words, and its distinct words go to the
    tasks that own them, so that a word is encoded once for the whole table, however many texts hold it. The ids come
    back to the block and take the places of the numbers. To decode, ids are joined with the table of pieces in the same way, by position. ``docs`` is read twice and must give the same rows in the
    same tasks both times, as a scan of files does; if it doesn't, the job fails rather than mix up words.
    Needs a byte-level vocabulary; special tokens written in a text count as such. A null text is an empty one and gives no
    ids. Repeated rows and null ids are kept.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()
    if not isinstance(encoder(content), SpacedText):
        raise ValueError(f"{tokenizer_file} is not a byte-level vocabulary that keeps white space")
    table = spark.sparkContext.broadcast(_pieces(encoder(content).piece_of_id))  # as large as the vocabulary
    spec, owners = spark.sparkContext.broadcast(content), int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.spark_partition_id().alias("task"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType

    def distinct_words(batches):
        for name, _, block_texts in _blocks(batches):
            block, words, _, _ = _numbered(name, block_texts)
            owner = np.fromiter((crc32(w.encode()) % owners for w in words.to_pylist()), np.int64, len(words))
            for n in np.unique(owner).tolist():
                numbers = np.flatnonzero(owner == n).astype(np.int32)
                yield pa.RecordBatch.from_pylist([{"block": block, "owner": n, "data": pack({"number": numbers, "word": words.take(pa.array(numbers))})}])

    def encode_words(batches):
        known = Known(encoder(spec.value).piece_ids, 400_000)
        for batch in batches:
            for row in batch.to_pylist():
                columns = unpack(row["data"])
                ids = list(map(known.__getitem__, columns["word"].to_pylist()))
                yield pa.RecordBatch.from_pylist([{"block": row["block"], "kind": 0, "data": pack(
                    {"number": columns["number"], "ids": pa.array(ids, pa.binary())})}])
        # The next stages need the worker's memory and not its vocabulary.
        encoder.cache_clear()

    def numbered_texts(batches):
        for name, ids, block_texts in _blocks(batches):
            block, _, numbers, counts = _numbered(name, block_texts)
            ends = np.concatenate([[0], np.cumsum(counts)])
            for at in range(0, len(counts), 500):
                size = counts[at:at + 500]
                some = numbers[ends[at]:ends[at + len(size)]]
                # Bytes of equal weight side by side, as they compress far better than whole numbers.
                planes = b"".join((some >> shift & 255).astype(np.uint8).tobytes() for shift in (0, 8, 16, 24))
                data = {"id": ids[at:at + 500], "size": size, "planes": [planes] + [b""] * (len(size) - 1)}
                yield pa.RecordBatch.from_pylist([{"block": block, "kind": 1, "data": pack(data)}])

    def in_order(parts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in order of their numbers, end to end, and how many each word has."""
        numbers = np.concatenate([p["number"].to_numpy() for p in parts])
        values = pa.concat_arrays([c for p in parts for c in p["ids"].chunks]).take(pa.array(np.argsort(numbers)))
        return np.frombuffer(b"".join(values.to_pylist()), "<i4"), pc.binary_length(values).to_numpy().astype(np.int64) // 4

    def put_back(batches):
        block, parts, words = None, [], None
        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] != block:
                    block, parts, words = row["block"], [], None
                columns = unpack(row["data"])
                if row["kind"] == 0:
                    parts.append(columns)
                    continue
                if words is None:
                    if not parts:
                        raise ValueError("the documents changed between two reads; store them first")
                    words, parts = in_order(parts), []
                planes = np.frombuffer(columns["planes"][0].as_py(), np.uint8).reshape(4, -1).astype(np.int32)
                numbers = planes[0] | planes[1] << 8 | planes[2] << 16 | planes[3] << 24
                text_ends = np.concatenate([[0], np.cumsum(columns["size"].to_numpy())])
                ids, ends = _joined(*words, numbers)
                out = [pa.concat_arrays(columns["id"].chunks), pa.ListArray.from_arrays(ends[text_ends].astype(np.int32), ids)]
                if decode:
                    text, piece_ends = _joined(*table.value, ids)
                    cuts = piece_ends[ends[text_ends]].tolist()
                    out.append(pa.array([text[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])], pa.string()))
                yield pa.RecordBatch.from_arrays(out, ["id", "ids", "decoded"][:len(out)])

    row = "block long, kind long, data binary"
    words = texts.mapInArrow(distinct_words, "block long, owner long, data binary").repartition(owners, "owner").mapInArrow(encode_words, row)
    return (words.unionByName(texts.mapInArrow(numbered_texts, row))
            .repartition("block").sortWithinPartitions("block", "kind")
            .mapInArrow(put_back, f"id {id_type.simpleString()}, ids array<int>{', decoded string' * decode}").withColumnRenamed("id", id_col))


def decoded(ids: Column, spark: SparkSession, tokenizer_file: str) -> Column:
    """The text of an array of token ids, special tokens included; bytes that are no UTF-8 become U+FFFD.

    Each id is looked up in a table of pieces. They are as many as the vocabulary has, so every task holds them all.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("string")
    def joined(arrays: pd.Series) -> pd.Series:
        piece = encoder(spec.value).piece_of_id
        return pd.Series([b"".join(map(piece.__getitem__, a.tolist())).decode("utf-8", "replace") for a in arrays], dtype=object)

    return joined(ids)


def run_encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids (as decimal numbers joined by commas) and of the text decoded from them."""
    tokenizer_file = tokenizer_file or vocabulary_file("byte_bpe_50k.json")
    tokens = encoded(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_file, decode=True)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

"""Token ids by word table, block encoding, binary records and packing, against the tokenizer itself."""

import os
import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from passline.llm import bpe, packing, records
from passline.llm.words import encoder, vocabulary_file

# Made-up texts, some of them odd on purpose: marks, white space of many kinds, special tokens, capitals with their own rules.
TEXTS = ["Über den Wolken, sagte sie.\nDann nichts!", "", None, "a  b \n\n c", " lead and trail ", "don't I'll", "<|endoftext|> x<|endoftext|>",
         "naïve façade\tœuvre …,", "İstanbul, ΣΑΣ", "\x1c,x \x85y", "1234 5.6 $$$***", "Über den Wolken, sagte sie.\nDann nichts!", "long " * 3000, "x" * 5000]
FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def _docs(spark):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string").repartition(3)


def _expected(file, text):
    return Tokenizer.from_file(vocabulary_file(file)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("file", FILES)
def test_word_table_gives_the_tokenizers_ids(file):
    with open(vocabulary_file(file), encoding="utf-8") as f:
        words = encoder(f.read())
    rnd = random.Random(4)
    texts = [t or "" for t in TEXTS] + ["".join(rnd.choices(" \n\t.,'s!$ab1é<|>ÀßœΣİ\x1c …", k=rnd.randint(0, 25))) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_blocks_encode_and_decode_whole_texts(spark, scratch, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_CHARS", 40)
    _docs(spark).write.parquet(scratch + "/docs")
    docs = spark.read.parquet(scratch + "/docs")
    tokens = bpe.encoded(docs, vocabulary_file(FILES[0]), decode=True)
    rows = tokens.select("doc_id", "ids", "decoded", bpe.decoded(F.col("ids"), spark, vocabulary_file(FILES[0])).alias("text")).collect()
    tokenizer = Tokenizer.from_file(vocabulary_file(FILES[0]))
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    for r in rows:
        assert r.ids == _expected(FILES[0], TEXTS[r.doc_id])
        assert r.text == r.decoded == tokenizer.decode(r.ids, skip_special_tokens=False)
    assert bpe.encoded(docs.limit(0), vocabulary_file(FILES[0])).count() == 0
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encoded(docs, vocabulary_file(FILES[1]))


def test_records_round_trip_in_order_and_by_index(spark, scratch):
    docs = _docs(spark).unionByName(spark.createDataFrame([(None, "no id", ""), (3, "same id", "")], "doc_id long, text string, ids string"))
    records.write_records(docs, scratch, vocabulary_file(FILES[1]), file_bytes=2000)
    rows = records.read_records(spark, scratch).collect()
    expected = sorted([(i, tuple(_expected(FILES[1], t)) + (1,)) for i, t in enumerate(TEXTS)]
                      + [(3, tuple(_expected(FILES[1], "same id")) + (1,)), (-1, tuple(_expected(FILES[1], "no id")) + (1,))])
    found = [(-1 if r.doc_id is None else r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows]
    assert sorted(found) == expected
    assert len({r.file for r in rows}) > 1
    index = records.read_index(spark, scratch)
    some = records.read_records(spark, scratch, index.where("doc_id in (4, 12)")).collect()
    assert sorted((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in some) == [e for e in expected if e[0] in (4, 12)]


def test_damaged_records_are_found():
    data = records.framed(b"first") + records.framed(b"second") + b"\n"
    assert [p for _, p in records.frames(data)] == [b"first", b"second"]
    for at in range(len(data) - 1):
        damaged = data[:at] + bytes([data[at] ^ 4]) + data[at + 1:]
        with pytest.raises(ValueError):
            list(records.frames(damaged))
    with pytest.raises(ValueError):
        list(records.frames(data[:-4]))


def test_empty_table_gives_no_records(spark, scratch):
    records.write_records(_docs(spark).limit(0), scratch, vocabulary_file(FILES[1]))
    assert records.read_records(spark, scratch).count() == 0


def test_hilbert_curve_visits_every_cell_in_single_steps():
    cells = np.array([[x, y, z] for x in range(8) for y in range(8) for z in range(8)])
    keys = packing.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packed_sequences_hold_every_id_once(spark):
    pieces = packing.packed(_docs(spark), vocabulary_file(FILES[0]), length=64)
    rows = pieces.collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r.start, r.length, r.ids) for r in rows if r.doc_id == i)
        ids = [*_expected(FILES[0], text), 1]
        assert b"".join(p for _, _, p in own) == struct.pack(f"<{len(ids)}I", *ids)
        assert {r.doc_tokens for r in rows if r.doc_id == i} == {len(ids)}
    packed = sorted(packing.sequences(pieces).collect())
    assert [s.sequence_id for s in packed] == list(range(len(packed)))
    assert all(len(s.ids) == 4 * 64 for s in packed[:-1]) and 0 < len(packed[-1].ids) <= 4 * 64
    assert packing.packed(_docs(spark).limit(0), vocabulary_file(FILES[0])).count() == 0


def test_similar_documents_lie_side_by_side(spark):
    # Two made-up kinds of text in turns
    rows = [(i, ("rain wind cloud storm " if i % 2 else "tax bank loan credit ") * (20 + i % 7)) for i in range(60)]
    pieces = packing.packed(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary_file(FILES[0]), length=64).collect()
    order = [r.doc_id % 2 for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)) if r.start == 0]
    assert sum(a != b for a, b in zip(order, order[1:])) < 6


def test_runs_over_a_table(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}
    at = 0
    for r in sorted(records.run_token_records(spark, tables).collect(), key=lambda r: r.start):
        ids = [*_expected(FILES[1], texts[r.doc_id]), 1] if r.doc_id % 25 == 0 else None
        assert r.start == at
        at += r.n_tokens
        assert ids is None or (r.n_tokens, r.ids_crc32) == (len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))


def test_equal_blocks_are_encoded_apart(spark, scratch, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_CHARS", 1000)
    names = set()
    # A made-up table of one repeated text, whose blocks are all equal.
    texts = pa.record_batch({"task": [3] * 600, "id": range(600), "text": ["the same text"] * 600})
    for name, _, block in bpe._blocks([texts]):
        names.add(bpe._numbered(name, block)[0])
    assert len(names) == 6
    spark.createDataFrame([(i, "the same text") for i in range(600)], "doc_id long, text string").write.parquet(scratch + "/same")
    found = bpe.encoded(spark.read.parquet(scratch + "/same"), vocabulary_file(FILES[0])).groupBy("ids").count().collect()
    assert [(r.ids, r["count"]) for r in found] == [(_expected(FILES[0], "the same text"), 600)]

"""The bitmap index of stored ids: exact appends, and no stored row read for ids that are new."""

import random

import pytest

from passline.sources import id_index


def _batch(spark, ids):
    return spark.createDataFrame([(f"id{i}", None if i % 5 == 0 else f"day{i % 3}", i) for i in ids], "id string, day string, v int").repartition(3)


@pytest.mark.parametrize("bits", [4, 26])
def test_each_id_is_appended_once(spark, scratch, monkeypatch, bits):
    monkeypatch.setattr(id_index, "SLOT_BITS", bits)
    rnd, seen = random.Random(bits), set()
    for _ in range(4):
        ids = rnd.choices(range(300), k=120)
        added = id_index.append_indexed(spark, _batch(spark, ids), f"{scratch}/t", "id", "day").collect()
        assert sorted(r.v for r in added) == sorted(set(ids) - seen)
        seen |= set(ids)
    assert sorted(r.v for r in spark.read.parquet(f"{scratch}/t").collect()) == sorted(seen)


def test_only_alarms_are_looked_up(spark, scratch, monkeypatch):
    read = []

    def counted(spark, table, *more, real=id_index.read_partitions):
        read.append(table)
        return real(spark, table, *more)

    monkeypatch.setattr(id_index, "read_partitions", counted)
    for ids in (range(100), range(100, 200)):
        id_index.append_indexed(spark, _batch(spark, ids), f"{scratch}/t", "id", "day")
    assert f"{scratch}/t" not in read
    assert id_index.append_indexed(spark, _batch(spark, range(150, 210)), f"{scratch}/t", "id", "day").count() == 10
    assert f"{scratch}/t" in read
    assert id_index.append_indexed(spark, _batch(spark, []), f"{scratch}/t", "id", "day").count() == 0


def test_index_of_an_older_table_is_made_from_it(spark, scratch):
    _batch(spark, range(50)).write.partitionBy("day").parquet(f"{scratch}/t")
    assert id_index.append_indexed(spark, _batch(spark, range(40, 60)), f"{scratch}/t", "id", "day").count() == 10

"""Sharding: every row once, equal counts, the same result from any order of input."""

from __future__ import annotations

import os
from collections import Counter

from railyard.llm.sharding import shuffled_shards, write_shards

DOCS = "doc_id long, text string, shard string, place long, bucket int, rows int, start long"


def rows(n: int) -> list[tuple]:
    odd = [(None, None, None, None, 1, 2, 3), (None, "", "x", 7, 1, 2, 3), (5, "word", "x", 7, 1, 2, 3)]
    return [(i, "ä word " * (i % 40), "x", i, 1, 2, 3) for i in range(n)] + odd * 2 + [(n, "long " * 50_000, "", 0, 1, 2, 3)]


def test_every_row_has_its_slot(spark):
    data = rows(300)
    got = shuffled_shards(spark.createDataFrame(data, DOCS).repartition(5), 7, bucket_bytes=4000).collect()
    assert Counter((r.doc_id, r.text, r.place, r.bucket, r.rows, r.start) for r in got) == Counter(
        (d[0], d[1], *d[3:]) for d in data)
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(7)}
    assert all(slots[s] == list(range(len(slots[s]))) for s in slots)
    assert sum(map(len, slots.values())) == len(data)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_order_depends_on_the_seed_alone(spark):
    data = [(i, f"text {i}", "", 0, 0, 0, 0) for i in range(500)]

    def order(frame, seed):
        return [r.doc_id for r in sorted(shuffled_shards(frame, 3, seed, 2000).collect(), key=lambda r: (r.shard, r.slot))]

    one = order(spark.createDataFrame(data, DOCS).repartition(2), 1)
    assert one == order(spark.createDataFrame(data[::-1], DOCS).repartition(6), 1)
    assert one != order(spark.createDataFrame(data, DOCS), 2)
    # A random order has each two neighbours rise about as often as fall.
    assert 200 < sum(a < b for a, b in zip(one, one[1:])) < 300


def test_fewer_rows_than_shards_and_none(spark):
    few = shuffled_shards(spark.createDataFrame([(1, "a", "", 0, 0, 0, 0), (2, "b", "", 0, 0, 0, 0)], DOCS), 16)
    assert len({r.shard for r in few.collect()}) == 2
    assert shuffled_shards(spark.createDataFrame([], DOCS), 16).collect() == []


def test_written_shards_hold_the_rows(spark, scratch):
    docs = spark.createDataFrame(rows(50), DOCS)
    path = os.path.join(scratch, "shards")
    write_shards(shuffled_shards(docs, 4), path)
    assert spark.read.parquet(path).groupBy("shard").count().count() == 4
    assert spark.read.parquet(path).count() == docs.count()

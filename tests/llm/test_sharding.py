import zlib
from collections import defaultdict

import numpy as np
import pytest
from testdata_paths import tables

from starling.llm import jobs
from starling.llm.sharding import Permutation, assign_shards, row_at, slot_of, write_shards


@pytest.mark.parametrize("size", [1, 2, 3, 24, 1000, 1 << 12, (1 << 12) + 1])
def test_permutation_and_its_inverse(size):
    numbers = np.arange(size)
    permutation = Permutation(size, seed=3)
    assert sorted(permutation.places(numbers)) == numbers.tolist()
    assert (permutation.numbers(permutation.places(numbers)) == numbers).all()
    shard, slot = slot_of(permutation, numbers, 5)
    assert (row_at(permutation, shard, slot, 5) == numbers).all()


def test_order_looks_random():
    numbers = np.arange(10_000)
    one, two = (Permutation(10_000, seed).places(numbers) for seed in (0, 1))
    assert abs(np.corrcoef(numbers, one)[0, 1]) < 0.05 and abs(np.corrcoef(one, two)[0, 1]) < 0.05
    assert (np.diff(one) == 1).mean() < 0.01


def test_shards_do_not_depend_on_storage(spark, scratch):
    rows = [(k, f"text {k}", 5) for k in range(200)] + [(7, "text 7", 5), (None, None, 5), (None, "", 5)]
    seen = []
    for parts in (1, 7):
        placed = assign_shards(spark.createDataFrame(rows[::-parts % 2 or 1], "id long, text string, shard int").repartition(parts), ["id", "text"], 6)
        assert placed.columns == ["id", "text", "row_number", "shard", "slot"]
        placed = placed.collect()
        slots = defaultdict(list)
        for row in placed:
            slots[row.shard].append(row.slot)
        assert all(sorted(own) == list(range(len(own))) for own in slots.values())
        assert {len(own) for own in slots.values()} <= {33, 34} and len(slots) == 6
        seen.append(sorted(map(str, placed)))
    assert seen[0] == seen[1]
    docs = spark.createDataFrame(rows, "id long, text string, other int")
    written = spark.read.parquet(write_shards(docs, f"{scratch}/shards", ["id", "text"], 6))
    assert sorted((r.id or -1, r.text or "") for r in written.collect()) == sorted((r[0] or -1, r[1] or "") for r in rows)
    assert assign_shards(docs.limit(0), ["id"]).count() == 0


def test_table(spark):
    docs = {row.doc_id: row.text for row in spark.read.parquet(f"{tables('odd')}/documents.parquet").collect()}
    got = jobs.shard_places(spark, tables("odd")).collect()
    slots = defaultdict(list)
    for row in got:
        data = (docs[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (len(data) + 8, zlib.crc32(data), "rows", None)
        slots[row.shard].append(row.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert set(slots) <= set(range(24)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1

"""Shuffling rows into shards by a permutation that can be computed in both directions.

Rows get global numbers in a fixed order. A Feistel network permutes the numbers: it
mixes one half of a number's bits into the other, several times. Where the result lies
beyond the last row, it is permuted again until it does not (cycle walking), which keeps
the whole a permutation of exactly the rows there are. A row's new place says its shard
and its slot, so both can be computed for any row number, and the row number for any
slot, without a table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.shingles import mix
from starling.operators.sampling import row_index
from starling.sources.tables import new_run_dir, write_parquet

ROUNDS = 8
LEAST_RANGE, MOST_RANGES = 10_000, 20_000


class Permutation:
    """A reproducible shuffle of the numbers from 0 to ``size`` - 1."""

    def __init__(self, size: int, seed: int = 0):
        self.size, self.seed = size, seed
        bits = max(2, (size - 1).bit_length())
        self.low_bits = np.uint64(bits // 2)
        self.low_mask = np.uint64((1 << bits // 2) - 1)
        self.high_mask = np.uint64((1 << (bits - bits // 2)) - 1)

    def _network(self, values: np.ndarray, rounds: Sequence[int]) -> np.ndarray:
        high, low = values >> self.low_bits, values & self.low_mask
        for k in rounds:
            if k % 2:
                high = high ^ (mix(low, self.seed * ROUNDS + k) & self.high_mask)
            else:
                low = low ^ (mix(high, self.seed * ROUNDS + k) & self.low_mask)
        return high << self.low_bits | low

    def _walk(self, values: np.ndarray, rounds: Sequence[int]) -> np.ndarray:
        out = self._network(np.asarray(values).astype(np.uint64), rounds)
        while len(beyond := np.flatnonzero(out >= np.uint64(self.size))):
            out[beyond] = self._network(out[beyond], rounds)
        return out.astype(np.int64)

    def places(self, numbers: np.ndarray) -> np.ndarray:
        """Where rows go."""
        return self._walk(numbers, range(ROUNDS))

    def numbers(self, places: np.ndarray) -> np.ndarray:
        """Which rows came to these places."""
        return self._walk(places, range(ROUNDS)[::-1])


def slot_of(permutation: Permutation, numbers: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Shard and slot of row numbers."""
    places = permutation.places(numbers)
    return places % shards, places // shards


def row_at(permutation: Permutation, shard: np.ndarray, slot: np.ndarray, shards: int) -> np.ndarray:
    """Row numbers in slots of shards."""
    return permutation.numbers(np.asarray(slot) * shards + np.asarray(shard))


def assign_shards(rows: DataFrame, order_by: Sequence[str], shards: int = 24, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` to every row.

    Rows are numbered by the columns ``order_by``, nulls first, so the result does not
    depend on how the table is stored. Rows that are equal in them are told apart in
    storage order, which shows only where they differ in other columns. Shards hold
    equally many rows, or one more; their slots have no gaps. Columns that have one of the
    new names are replaced. An empty table stays empty.
    """
    spark = rows.sparkSession
    added = ("row_number", "shard", "slot")
    rows = rows.drop(*[c for c in added if c not in order_by]).withColumn("_stored", F.monotonically_increasing_id())
    rows = spark.read.parquet(write_parquet(rows, f"{new_run_dir(spark, 'shards')}/rows"))
    count = rows.count()
    numbered = row_index(rows, (*order_by, "_stored"), rows_per_range=max(LEAST_RANGE, count // MOST_RANGES)).drop("_stored")
    permutation = Permutation(count, seed)

    @F.pandas_udf("shard int, slot long")
    def placed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for numbers in batches:
            shard, slot = slot_of(permutation, numbers.to_numpy(), shards)
            yield pd.DataFrame({"shard": shard.astype(np.int32), "slot": slot})

    numbered = numbered.withColumnRenamed("row_index", "row_number").withColumn("_place", placed("row_number"))
    return numbered.select("*", "_place.shard", "_place.slot").drop("_place")


def write_shards(rows: DataFrame, path: str, order_by: Sequence[str], shards: int = 24, seed: int = 0) -> str:
    """Write every shard to a folder of its own under ``path``, in files sorted by slot."""
    placed = assign_shards(rows, order_by, shards, seed)
    placed = placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    return write_parquet(placed, path, ["shard"])

"""Approximate nearest neighbours by cross-polytope hashing.

Vectors are turned by pseudo-random rotations, three rounds of random signs and a
fast Hadamard transform, and hashed to the nearest signed axis. Several tables with
rotations of their own hold every vector once each. A query probes the axes nearest
to it in every table, and the vectors found are ranked by their exact inner product.

Large buckets are divided among several tasks, each of which returns only its best
vectors for a query, so a vector that repeats very often does no harm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

TABLES, PROBES, BUCKET_ROWS = 10, 24, 4096


class CrossPolytope:
    """Axis hashes for vectors of up to ``size`` components."""

    def __init__(self, size: int, longest: float, tables: int = TABLES, seed: int = 29):
        self.size = 1 << max(1, int(size).bit_length())  # room for one more component
        self.longest, self.tables = longest, tables
        signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, self.size))
        # Rotating the unit vectors once makes every later rotation one product.
        self.rotations = [self._rotate(np.eye(self.size), flips) for flips in signs]

    def _rotate(self, rows: np.ndarray, signs: np.ndarray) -> np.ndarray:
        """Three rounds of sign flips and fast Hadamard transforms."""
        for flips in signs:
            rows, step = rows * flips, 1
            while step < self.size:
                pair = rows.reshape(len(rows), -1, 2, step)
                rows = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], 2).reshape(len(rows), -1)
                step *= 2
        return rows

    def turned(self, vectors: np.ndarray, table: int, query: bool) -> np.ndarray:
        """Components along all signed axes of a table; the largest is the nearest axis.

        Stored vectors get one component that makes them equally long, so that the
        smallest angle to a query means the largest inner product.
        """
        rotation = self.rotations[table]
        rows = vectors @ rotation[: vectors.shape[1]]
        if not query:
            rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(1), 0))
            rows += rest[:, None] * rotation[vectors.shape[1]]
        return np.hstack([rows, -rows])

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of every stored vector in each table."""
        return np.stack([t * 2 * self.size + self.turned(vectors, t, False).argmax(1) for t in range(self.tables)], 1)

    def probes(self, vectors: np.ndarray, probes: int, loads: np.ndarray, least: int) -> list[np.ndarray]:
        """Buckets to search for each query: the ``probes`` nearest of each table, and
        in the first table as many as it takes to find ``least`` vectors."""
        found = []
        for table in range(self.tables):
            order = np.argsort(-self.turned(vectors, table, True), 1, kind="stable")
            base = table * 2 * self.size
            filled = np.cumsum(loads[base + order], 1) if table == 0 else np.full((len(order), 1), least)
            enough = np.maximum(probes, (filled < least).sum(1) + 1)
            found.append([base + row[:n] for row, n in zip(order, enough, strict=True)])
        return [np.concatenate(x) for x in zip(*found, strict=True)]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that is not zero and has only finite components.

    Returns ``vec_id``, ``vector`` and ``length``, its norm. Of rows repeating an id one is kept.
    """
    vector = F.col("embedding")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    return (
        vectors.where(F.col("vec_id").isNotNull() & sound)
        .select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"), norm.alias("length"))
        .where("length > 0")
        .dropDuplicates(["vec_id"])
    )


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows, short ones filled with zeros."""
    offsets, flat = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = np.diff(offsets)
    if (lengths == size).all():
        return flat[offsets[0] : offsets[-1]].reshape(-1, size)
    rows = np.zeros((len(lengths), size))
    for k, n in enumerate(lengths):
        rows[k, :n] = flat[offsets[k] : offsets[k] + n]
    return rows


def _best(stored: tuple[np.ndarray, np.ndarray], asking: np.ndarray, queries: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """The exact ``count`` best of some stored rows for each query, ties to the smaller id."""
    ids, rows = stored
    rough = queries @ rows.T
    rough[ids[None] == asking[:, None]] = -np.inf
    edge = np.partition(rough, -count, 1)[:, -count] if len(ids) > count else np.full(len(asking), -np.inf)
    slack = np.where(np.isfinite(edge), 1e-9 * (1 + np.abs(edge)), 0)
    who, at = np.nonzero((rough >= (edge - slack)[:, None]) & np.isfinite(rough))
    exact = (rows[at] * queries[who]).sum(1)
    order = np.lexsort((ids[at], -exact, who))
    who, at, exact = who[order], at[order], exact[order]
    kept = np.arange(len(who)) - np.searchsorted(who, who) < count
    return asking[who[kept]], ids[at[kept]], exact[kept]


def _search_buckets(size: int, count: int):
    """Reads rows sorted by bucket, stored vectors before queries; returns each query's best."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, rows, stored = None, [], [], None
        for batch in batches:
            keys, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            vec_ids, vectors = batch.column(2).to_numpy(), _matrix(batch.column(3), size)
            cuts = np.flatnonzero((np.diff(keys) != 0) | (asks[1:] != asks[:-1])) + 1
            out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            for a, b in zip([0, *cuts], [*cuts, len(keys)], strict=True):
                if a == b:
                    continue
                if keys[a] != key:
                    key, ids, rows, stored = keys[a], [], [], None
                if not asks[a]:
                    ids.append(vec_ids[a:b].copy())
                    rows.append(vectors[a:b].copy())
                elif rows:
                    stored = stored or (np.concatenate(ids), np.concatenate(rows))
                    out += [_best(stored, vec_ids[k : min(k + 128, b)], vectors[k : min(k + 128, b)], count) for k in range(a, b, 128)]
            columns = [pa.array(np.concatenate(x)) for x in zip(*out, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return run


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, count: int = 20, tables: int = TABLES, probes: int = PROBES
) -> DataFrame:
    """The ``count`` stored vectors with the largest inner product to each query.

    Both tables have ``vec_id`` and ``embedding`` (an array of numbers). Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in
    double precision; ties go to the smaller id. A query does not find the row of
    its own id. Rows with a null id or a null, zero or not wholly finite vector take
    no part; rows repeating an id count once, vectors of other lengths are filled up
    with zeros.

    Every vector is indexed. The search is approximate, but a query goes on probing
    until it has met more than ``count`` vectors or all there are.
    """
    stored, asked = usable_vectors(vectors), usable_vectors(queries)
    extent = stored.agg(F.max("length"), F.max(F.size("vector"))).first()
    widest = max(extent[1] or 1, asked.agg(F.max(F.size("vector"))).first()[0] or 1)
    hashing = CrossPolytope(widest, extent[0] or 1.0, tables)

    def hashed(df: DataFrame, buckets) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in (batch.slice(at, 1024) for at in range(0, len(batch), 1024)):
                    found = list(buckets(_matrix(part.column(1), widest)))
                    ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).astype(np.int32)))
                    yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), lists], ["vec_id", "vector", "buckets"])

        df = df.select("vec_id", "vector")
        schema = StructType([*df.schema.fields, StructField("buckets", ArrayType(IntegerType()))])
        return df.mapInArrow(run, schema).select("vec_id", "vector", F.explode("buckets").alias("bucket"))

    index = hashed(stored, hashing.buckets)
    loads = np.zeros(tables * 2 * hashing.size, np.int64)
    for row in index.groupBy("bucket").count().collect():  # one row for each axis and table at most
        loads[row["bucket"]] = row["count"]
    probed = hashed(asked, lambda rows: hashing.probes(rows, probes, loads, count + 1))
    directory = vectors.sparkSession.createDataFrame(
        [(k, int(-(-n // BUCKET_ROWS))) for k, n in enumerate(loads) if n], "bucket int, parts int"
    )
    index = index.join(F.broadcast(directory), "bucket").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
    probed = probed.join(F.broadcast(directory), "bucket").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    place = (F.col("bucket").cast("long") * (1 << 32) + F.col("part")).alias("place")
    rows = index.select(place, F.lit(False).alias("asks"), "vec_id", "vector").union(
        probed.select(place, F.lit(True).alias("asks"), "vec_id", "vector")
    )
    found = (
        rows.repartition("place").sortWithinPartitions("place", "asks")
        .mapInArrow(_search_buckets(widest, count), "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")

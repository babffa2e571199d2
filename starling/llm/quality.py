"""Scoring the quality of documents with a network trained on labelled rows."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from starling.llm.byte_network import ByteNetwork

SAMPLE_ROWS = 900
SAMPLE_BYTES = 4 << 20  # of either class


def train_quality_network(
    docs: DataFrame, labels: DataFrame, usable: Column | None = None, sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ByteNetwork:
    """Train on at most ``sample_rows`` labelled documents of either class, and about ``sample_bytes`` of text.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality``
    (1 good, 0 poor; other values are ignored). The sample is the rows with the
    smallest hash of their id among those that ``usable``, a condition on
    ``doc_id``, allows, up to the one with which a class reaches ``sample_bytes``. Texts
    are trained on whole, however long. Without labels every text gets 0.5.
    """
    rows = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    rows = rows.where(usable) if usable is not None else rows
    rows = rows.select("doc_id", F.col("quality").cast("int").alias("quality"))
    rows = rows.withColumn("draw", F.xxhash64("doc_id"))
    by_class = [rows.where(F.col("quality") == q).orderBy("draw", "doc_id").limit(sample_rows) for q in (0, 1)]
    # At most twice ``sample_rows`` ids are broadcast, so the documents are not moved.
    sample = F.broadcast(by_class[0].union(by_class[1]))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")
    sizes = docs.select("doc_id", size).join(sample, "doc_id").select("draw", "doc_id", "quality", "size").collect()
    room, chosen = {0: sample_bytes, 1: sample_bytes}, set()
    for row in sorted(sizes):
        if room[row.quality] > 0:
            chosen.add((row.doc_id, row.quality))
            room[row.quality] -= row.size
    ids = docs.sparkSession.createDataFrame(sorted(chosen), StructType([rows.schema["doc_id"], rows.schema["quality"]]))
    taken = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("doc_id", "text", "quality").collect()
    taken.sort(key=lambda row: (row.doc_id, row.text or "", row.quality))
    network = ByteNetwork()
    network.fit([row.text or "" for row in taken], [row.quality for row in taken])
    return network


def score_quality(docs: DataFrame, network: ByteNetwork, score_column: str = "score") -> DataFrame:
    """Add the probability that a document is good, read from its whole text only.

    Null and empty texts are scored as the empty text. All columns of ``docs``
    are kept; one named like ``score_column`` is replaced.
    """
    docs = docs.drop(score_column)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(list(network.score(batch.column(place).to_pylist())), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, score_column])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(score_column, DoubleType())]))

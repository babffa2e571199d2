"""Best documents for many queries by sorted reads alone (no random access).

Tasks turn documents into postings of the queries' terms. Each task then answers all
queries over blocks of its documents, and the best of all blocks are the best overall.

Within a block, a term's postings are sorted by impact, which is what the term adds to a
document's score. They are read from the top, for all terms of a query in turn. A
document's score is at least the sum of what was read of it, and at most that sum plus,
for each term in which it has not been met, the impact that comes next. Reading goes on
until no document outside the best can still enter, equal scores are in order, and the
scores of the best are known in full.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.byte_texts import parts
from starling.sources.tables import new_run_dir, write_parquet

# In UTF-8, runs of digits, lower-case letters and all that is not ASCII.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
EDGE = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
QUERIES_TOGETHER = 2000
BLOCK_POSTINGS = 1 << 21
FIRST_READ = 256  # postings of each term; every next read is four times as long


def _terms(text: bytes | None) -> Iterator[list[bytes]]:
    for part in parts(text, EDGE):
        yield TERM.findall(part.lower())


def _postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Of every document with terms: its id, its number of terms and its counts of the numbered ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, offsets = [], [], [0]
            terms: list[int] = []
            times: list[int] = []
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                size, found = 0, Counter()
                for part in _terms(text.as_py()):
                    size += len(part)
                    found.update(map(numbers.get, part))
                found.pop(None, None)
                if size:
                    ids.append(doc_id.as_py())
                    sizes.append(size)
                    terms += found.keys()
                    times += found.values()
                    offsets.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(x, kind)) for x, kind in ((terms, pa.int32()), (times, pa.int64()))]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *lists], ["doc_id", "size", "terms", "times"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return docs.mapInArrow(run, "doc_id long, size long, terms array<int>, times array<long>")


def best_by_sorted_reads(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` documents with the highest sums of impacts above 0, and the sums.

    Every list has the numbers of documents and their impacts, highest first. Of equal
    sums, the smaller number is first.
    """
    low = np.zeros(documents, np.int64)
    met = np.zeros((len(lists), documents), bool)
    read, length = 0, FIRST_READ
    while True:
        ahead = np.zeros(len(lists), np.int64)
        for k, (docs, impacts) in enumerate(lists):
            part = docs[read : read + length]
            low[part] += impacts[read : read + length]
            met[k, part] = True
            if len(docs) > read + length:
                ahead[k] = impacts[read + length]
        read, length = read + length, length * 4
        unmet = int(ahead.sum())  # the most that a document not met at all can reach
        least = np.partition(low, -count)[-count] if documents > count else 0
        if unmet and least < unmet:
            continue
        near = np.flatnonzero(low + unmet >= max(least, 1))
        high = low[near] + ahead @ ~met[:, near]
        best = np.lexsort((near, -low[near]))[:count]
        last = len(best) == count and (low[near[best[-1]]], -near[best[-1]])
        known = (high[best] == low[near[best]]).all()
        others = np.delete(np.arange(len(near)), best)
        if last:
            enters = (high[others] > last[0]) | ((high[others] == last[0]) & (near[others] < -last[1]))
        else:
            enters = high[others] > 0
        if known and not enters.any():
            best = near[best]
            best = best[low[best] > 0]
            return best, low[best]


def _search(postings: DataFrame, queries: list[tuple[int, list[int]]], weights: np.ndarray, documents: int, words: int, count: int) -> DataFrame:
    """The best documents of every block of postings for every query."""

    def answer(block: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(block).combine_chunks()
        table = table.take(pa.compute.sort_indices(table, [("doc_id", "ascending")]))  # nulls last
        size = table["size"].to_numpy()
        terms, times = (table[name].combine_chunks() for name in ("terms", "times"))
        doc = np.repeat(np.arange(len(size)), terms.value_lengths().to_numpy())
        terms, times = terms.flatten().to_numpy(), times.flatten().to_numpy()
        length = 50 + 50 * size * documents // words
        impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * length[doc]))
        order = np.lexsort((-impacts, terms))
        doc, impacts = doc[order], impacts[order]
        begin = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        for item, own in queries:
            lists = [(doc[begin[t] : begin[t + 1]], impacts[begin[t] : begin[t + 1]]) for t in own if begin[t] < begin[t + 1]]
            if lists:
                found, scores = best_by_sorted_reads(lists, len(size), count)
                items = pa.array([item] * len(found), pa.int64())
                yield pa.RecordBatch.from_arrays([items, table["doc_id"].take(pa.array(found)).combine_chunks(), pa.array(scores)], ["item_id", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[pa.RecordBatch] = []
        held = 0
        for batch in batches:
            block.append(batch)
            held += len(batch.column(2).flatten()) + len(batch)
            if held > BLOCK_POSTINGS:
                yield from answer(block)
                block, held = [], 0
        if held:
            yield from answer(block)

    return postings.mapInArrow(run, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, count: int = 50) -> DataFrame:
    """The ``count`` best documents for every query.

    ``docs`` has ``doc_id`` and ``text``, ``items`` the queries as ``item_id`` and ``text``;
    other columns are ignored. Terms are runs of ASCII letters, digits and all characters
    beyond ASCII, lower-cased in A-Z only. Rare terms weigh more, repeated ones count with
    falling returns, and long documents count less. A null text has no terms. Items that
    share an id are one query; documents that share an id are ranked apart.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, of scores above 0;
    equal scores are in order of ``doc_id``. Queries are answered ``QUERIES_TOGETHER`` at a
    time, with one pass over the documents for each such part.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "ranked-search")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text"))
    rows = items.where("text is not null").orderBy("item_id").toLocalIterator()
    results: list[DataFrame] = []
    queries: dict[int, dict[int, None]] = {}
    numbers: dict[bytes, int] = {}

    def answer() -> None:
        path = f"{folder}/postings-{len(results)}"
        postings = spark.read.parquet(write_parquet(_postings(docs, numbers), path))
        documents, words = postings.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
        holding = np.zeros(len(numbers), np.int64)
        for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # of the queries' terms only
            holding[row[0]] = row[1]
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()]
        asked = [(item, list(terms)) for item, terms in queries.items()]
        results.append(_search(postings, asked, np.array(weights, np.int64), documents, words, count))

    for item, text in rows:
        if item not in queries and len(queries) == QUERIES_TOGETHER:
            answer()
            queries, numbers = {}, {}
        own = queries.setdefault(item, {})
        for part in _terms(bytes(text)):
            own.update((numbers.setdefault(term, len(numbers)), None) for term in part)
    if numbers:
        answer()
    if not results:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.union, results).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("item_id", "rank", "doc_id", "score")

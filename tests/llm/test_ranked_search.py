import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from testdata_paths import tables

from starling.llm import jobs, ranked_search
from starling.llm.ranked_search import best_by_sorted_reads, rank_documents

ASCII = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").translate(ASCII))


def plain(docs, items, count=50):
    """Every document scored for every query."""
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    words = sum(sum(own.values()) for _, own in counted)
    holding = Counter(term for _, own in counted for term in own)
    asked = defaultdict(set)
    for item, text in items:
        asked[item] |= set(terms(text)) & set(holding)
    out = []
    for item, own in asked.items():
        scores = []
        for doc_id, times in counted:
            m = 50 + 50 * sum(times.values()) * len(counted) // words
            weight = lambda t: math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holding[t] + 1)))
            score = sum(weight(t) * (10**9 * times[t] // (1000 * times[t] + 20 * m)) for t in own if t in times)
            scores += [(-score, doc_id is None, doc_id)] if score else []
        out += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores, key=str_last)[:count], 1)]
    return sorted(out)


def str_last(row):
    return row[0], row[1], row[2] or 0


def test_sorted_reads_equal_full_sums():
    chance = np.random.default_rng(3)
    for documents in (3, 40, 3000):
        for spread in (3, 10_000):  # few different impacts make many ties
            lists, sums = [], np.zeros(documents, np.int64)
            for _ in range(7):
                docs = np.flatnonzero(chance.random(documents) < chance.random())
                impacts = chance.integers(0, spread, len(docs))
                sums[docs] += impacts
                order = np.lexsort((docs, -impacts))
                lists.append((docs[order], impacts[order]))
            want = np.lexsort((np.arange(documents), -sums))[:10]
            found, scores = best_by_sorted_reads(lists, documents, 10)
            assert found.tolist() == want[sums[want] > 0].tolist() and scores.tolist() == sums[found].tolist()


def test_reading_stops_early():
    """A clear winner is known from the first read."""
    read = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, slice):
                read.append(key.stop)
            return super().__getitem__(key)

    docs, impacts = np.arange(100_000), np.concatenate([[10**6], np.ones(99_999, np.int64)])
    found, scores = best_by_sorted_reads([(docs.view(Watched), impacts)], len(docs), 1)
    assert (found.tolist(), scores.tolist()) == ([0], [10**6]) and max(read) < 1000


def test_equals_plain_scoring(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES_TOGETHER", 3)
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", 100)
    monkeypatch.setattr(ranked_search, "FIRST_READ", 2)
    chance = random.Random(1)
    words = ["One", "two", "THREE", "four5", "é", "ÄB", "äb", "x"]
    docs = [(k, " ".join(chance.choices(words, range(1, 9), k=chance.randint(1, 30)))) for k in range(150)]
    docs += [(3, docs[3][1]), (None, "two é"), (200, None), (201, ""), (202, "?!"), (203, "x-" * 600_000 + "two")]
    items = [(0, "one é x"), (1, "two-two"), (1, "ÄB"), (2, None), (3, "unheard"), (4, ""), (5, "four5 three"), (6, "Two"), (7, "x")]
    got = rank_documents(
        spark.createDataFrame([(*row, 0) for row in docs], "doc_id long, text string, score int").repartition(3),
        spark.createDataFrame([(*row, 0) for row in items], "item_id long, text string, rank int"), 20,
    )
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, plain(docs, items, 20)))
    assert rank_documents(spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert rank_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_table(spark):
    docs, items = (spark.read.parquet(f"{tables('sf0.001')}/{name}.parquet").collect() for name in ("documents", "benchmark"))
    got = jobs.benchmark_matches(spark, tables("sf0.001"))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == plain([(r.doc_id, r.text) for r in docs], [(r.item_id, r.text) for r in items])

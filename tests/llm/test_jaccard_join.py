import random

from starling.llm.jaccard_join import similarity_components
from starling.llm.shingles import shingle_sets


def brute_force(rows, width, percent):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        grams = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)}
        sets.append(grams or ({tuple(words)} if words else set()))
    low = [row[0] for row in rows]
    moved = True
    while moved:
        moved = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b) and low[j] < low[i]:
                    low[i], moved = low[j], True
    return {row[0]: (len(s), c) for row, s, c in zip(rows, sets, low, strict=True)}


def test_equals_brute_force_on_families_of_near_copies(spark):
    # Made-up words; every family is one text with a few words replaced.
    pick = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    rows = []
    for _ in range(12):
        base = pick.choices(words, k=pick.choice([6, 30, 90]))
        for _ in range(15):
            copy = list(base)
            for _ in range(pick.choice([0, 0, 1, 2, 5])):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            rows.append((len(rows) * 3 % 541, " ".join(copy)))
    rows += [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "One"), (1004, "one"), (1005, "É one"), (1006, "é one")]
    rows.append((1007, " ".join(pick.choices(words, k=30000))))
    for width, percent in ((4, 85), (5, 80)):
        got = similarity_components(spark.createDataFrame(rows, "doc_id long, text string"), width, percent)
        assert {r[0]: (r[1], r[2]) for r in got.collect()} == brute_force(rows, width, percent)


def test_odd_tables(spark, corpus_schema):
    empty = similarity_components(spark.createDataFrame([], corpus_schema))
    assert empty.columns == ["doc_id", "n_shingles", "component_id"] and empty.count() == 0
    rows = [(7, "a b c d e f", 1, 2), (7, "a b c d e f", 1, 2), (None, "a b c d e f", None, None), (9, None, 3, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, set_id long, tokens long")
    got = sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in similarity_components(docs).collect())
    assert got == [("7", 2, 7), ("7", 2, 7), ("9", 0, 9), ("None", 2, 7)]


def test_sets_do_not_depend_on_neighbours_in_a_block():
    texts = ["a b c", "", "a b c d", None, "x", "a b c d"]
    together = [x.tolist() for x in shingle_sets(texts, 3)]
    assert together == [next(shingle_sets([t], 3)).tolist() for t in texts]
    assert together[2] == together[5] and together[0][0] in together[2] and together[1] == together[3] == []

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from testdata_paths import tables

from starling.llm import collocations, jobs
from starling.llm.collocations import Words, mine_collocations

ASCII = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, rank string"


def plain(rows, min_count, best):
    """All phrases counted by their words."""
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII)):
            run = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(run)
            for width in range(1, 5):
                for k in range(len(run) - width + 1):
                    counts[lang or "und"][tuple(run[k : k + width])] += 1
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        inner = {
            p[i : i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
            if 100 * a >= 80 * f[p[i : i + k]]
        }
        scored = []
        for p in found.keys() - inner:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("bits", [64, 7])  # with 7 bits most fingerprints stand for several phrases
def test_equals_plain_counting(spark, monkeypatch, bits):
    monkeypatch.setattr(collocations, "HELD_PHRASES", 50)
    chance = random.Random(5)
    some = ["New", "york", "NEW", "é", "à b", "x", "y", "zz", "ab", "a\x00"]
    rows = [
        (k, "".join(chance.choice(some) + chance.choice([" ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(60)), chance.choice(["en", "fr", None, "und"]))
        for k in range(60)
    ]
    rows += [rows[0], (None, None, "en"), (70, "", None), (71, " \t\n", "fr"), (72, "new york " * 3000, "de")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    got = mine_collocations(docs, min_count=6, best=25, fingerprint_bits=bits).collect()
    want = plain([row[1:] for row in rows], 6, 25)
    assert sorted(map(tuple, got)) == want and len(want) > 60


def test_nothing_to_find(spark):
    assert mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mine_collocations(spark.createDataFrame([(1, "one two three", None, None)], SCHEMA)).count() == 0


def test_equal_runs_have_equal_fingerprints():
    words = Words([b"a bb c. a bb", b"x a  BB c"], ["en", "en"])
    first, grams = words.runs(2)
    assert words.phrases(first, 2).to_pylist() == [b"a bb", b"bb c", b"a bb", b"x a", b"a bb", b"bb c"]
    assert grams[0] == grams[2] == grams[4] and grams[1] == grams[5] and len(np.unique(grams)) == 3


def test_table(spark):
    docs = spark.read.parquet(f"{tables('sf0.01')}/documents.parquet")
    got = jobs.collocations(spark, tables("sf0.01"))
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain([(row.text, row.lang) for row in docs.collect()], 30, 2000)

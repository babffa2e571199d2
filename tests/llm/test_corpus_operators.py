import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from starling.llm.byte_network import ByteNetwork
from starling.llm.exact_dedup import mark_exact_copies
from starling.llm.language import identify_language, language_profiles
from starling.llm.licenses import ANCHORS, SENTENCES, find_licenses
from starling.llm.main_text import extract_main_text, main_text, minimum_cut
from starling.llm.mixing import apply_mix, mix_sources, route, targets
from starling.llm.nearest import nearest_neighbours
from starling.llm.packing import pack_documents
from starling.llm.quality import score_quality, train_quality_network
from starling.llm.secrets_scan import example_findings, find_secrets, train_secret_model

# Made-up rows: nulls, empty texts, repeated rows, a long text and extra columns named like results.
ROWS = [
    (1, "Some plain text here.", "en", "a", 1.0), (2, "some PLAIN text here.", "en", "b", 1.0), (2, "some PLAIN text here.", "en", "b", 1.0),
    (3, None, None, None, None), (4, "", "en", "a", 2.0), (5, "ÄB äb", "de", "a", 2.0), (6, "äb äb", "de", None, 2.0),
    (7, "word " * 40000, "en", "a", 0.0), (None, "no id", "en", "a", 0.0), (9, " \n\t", "en", "c", 0.0),
]
SCHEMA = "doc_id long, text string, lang string, source string, score double"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_equal_a_plain_grouping(docs, nothing):
    groups = defaultdict(list)
    for row in ROWS:
        groups[(row[1] or "").encode().lower()].append(row[0])
    want = []
    for row in ROWS:
        text = (row[1] or "").encode().lower()
        keep = max((x for x in groups[text] if x is not None), default=None)
        want.append((row[0], keep, len(groups[text]), row[0] == keep, hashlib.sha256(text).hexdigest()))
    for bucket_keys in (1, 50_000):  # one key for each bucket makes the directory double
        got = mark_exact_copies(docs, bucket_keys)
        assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    assert mark_exact_copies(nothing).count() == 0


def test_packing_gives_back_every_token(docs, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    spark = docs.sparkSession
    odd = [(20, "two  blanks\n\n and more \t", "x"), (21, "<|endoftext|> it's 12,345 ¿qué?  ", "y"), (22, "emoji 🙂🙂\r\n", None)]
    rows = [(k, t, s) for k, t, s in [(r[0], r[1], r[3]) for r in ROWS if r[0] not in (None, 2)] + odd]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    ends, sequences = defaultdict(int), defaultdict(int)
    ids = {k: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for k, t, _ in rows}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == ends[p.doc_id] and p.doc_tokens == len(ids[p.doc_id])
        ends[p.doc_id] += p.length
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : ends[p.doc_id]].tobytes())
    assert dict(ends) == {k: len(v) for k, v in ids.items()}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences[p.sequence_id]
        sequences[p.sequence_id] += p.length
    assert max(sequences.values()) == 1024 and sum(n < 1024 for n in sequences.values()) <= 1
    assert pack_documents(nothing).count() == 0


def test_packing_mixes_sources_that_are_stored_apart(spark):
    rows = [(k, f"{k} " + "some words " * 150, "a" if k < 400 else "b") for k in range(800)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 8), "doc_id long, text string, source string")
    windows = defaultdict(lambda: [0, 0])
    for p in pack_documents(docs).collect():
        windows[p.sequence_id][p.doc_id >= 400] += p.length
    full = [a for a, b in windows.values() if a + b == 1024]
    assert len(full) > 200 and np.mean([abs(a - 512) for a in full]) < 200


def test_mix_meets_its_targets(docs, nothing):
    spark = docs.sparkSession
    weigh = lambda names: {name: float(3 - k % 3) for k, name in enumerate(names)}
    draw = random.Random(2)
    rows = [(k, "w " * draw.randint(0, 60), draw.choice([["a"], ["b"], ["c"], ["a", "b"], None])) for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, sources array<string>")
    mix = mix_sources(table, weigh)
    got = {r.doc_id: r for r in mix.collect()}
    assert len(got) == 400 and all(0 <= r.taken <= 2 * r.size for r in got.values())
    assert abs(sum(r.taken for r in got.values()) - 1.5 * sum(r.size for r in got.values())) < 5
    assert got == {r.doc_id: r for r in mix_sources(table, weigh).collect()}
    used = defaultdict(int)
    for row in apply_mix(table, mix).collect():
        used[row.doc_id] += len(row.text.split())
    assert used == {k: r.taken for k, r in got.items() if r.taken}
    assert mix_sources(nothing.selectExpr("*", "array(source) AS sources"), weigh).count() == 0


def test_route_reuses_words_only_when_it_must():
    assert targets({"a": 10, "b": 100}, {"a": 5.0, "b": 1.0}, 60.0, 2) == {"a": 20.0, "b": 40.0}
    # Source a can only be served once if the shared words are left to it.
    assert route({("a", "b"): 10, ("b",): 10}, {"a": 10, "b": 10}, 2) == {("a", "b"): 10, ("b",): 10}
    assert sum(route({("a", "b"): 10, ("b",): 10}, {"a": 15, "b": 20}, 2).values()) == 35


def test_quality_network_learns_and_scores_all_rows(docs, nothing):
    spark, draw = docs.sparkSession, random.Random(4)
    word = lambda: "".join(draw.choices("aeioustrn", k=5))
    rows = [(k, " ".join(word() + "$$$" * (k % 2) for _ in range(60))) for k in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1 - k % 2, 0) for k in range(200)], "doc_id long, quality int, toxic int")
    network = train_quality_network(table, labels)
    scores = {r.doc_id: r.score for r in score_quality(table, network).collect()}
    assert sum((scores[k] > 0.5) == (k % 2 == 0) for k in range(200, 300)) >= 97
    odd = score_quality(docs, network)
    assert odd.columns == docs.columns and all(0 <= r.score <= 1 for r in odd.collect()) and odd.count() == len(ROWS)
    assert score_quality(nothing, train_quality_network(nothing, labels)).count() == 0
    long = "abcd$ " * 50_000
    alone = [next(ByteNetwork().score([t])) for t in (long, "x", None)]
    assert list(ByteNetwork().score([long, "x", None])) == pytest.approx(alone, abs=1e-6)


def test_quality_is_learnt_from_long_texts_too(spark):
    texts = [(k, ("a calm and even sentence. " if k % 2 else "BUY!!! $$$ now >>> ") * (350 + k)) for k in range(24)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(16)], "doc_id long, quality int")
    scores = score_quality(docs, train_quality_network(docs, labels)).collect()
    assert all((row.score > 0.5) == (row.doc_id % 2 == 1) and row.score != 0.5 for row in scores)


def test_language_of_held_out_texts(docs, nothing):
    spark = docs.sparkSession
    # Made-up texts from a few words of each language.
    words = {"en": "the and with that which house through".split(), "de": "und der nicht schön haus zwischen durch".split()}
    draw = random.Random(8)
    rows = [(k, " ".join(draw.choices(words[l], k=12)), l) for k in range(100) for l in words]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language_profiles(table.where("doc_id < 50"))
    pairs = identify_language(table.selectExpr("doc_id * 2 + int(lang = 'de') AS doc_id", "text"), profiles).collect()
    assert all(r.lang_pred == ("de" if r.doc_id % 2 else "en") and 0 <= r.score <= 1 for r in pairs)
    odd = {r.doc_id: r.lang_pred for r in identify_language(docs, profiles).collect()}
    assert odd[3] == odd[4] == odd[9] == "und" and odd[1] in words
    assert language_profiles(nothing) == {} and identify_language(docs, {}).where("lang_pred <> 'und'").count() == 0


def test_neighbours_against_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(600, 24)).round(3)
    vectors[100:160] = vectors[100]  # many equal vectors
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [None] * 24), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for query in range(0, 600, 20):
        scores = (vectors * vectors[query]).sum(1)
        best = [int(k) for k in np.lexsort((np.arange(600), -scores)) if k != query][:10]
        hits += len({k for k, _ in got[query]} & set(best))
        assert all(score == scores[k] for k, score in got[query]) and len(got[query]) == 10
    assert set(got) == set(range(0, 600, 20)) and hits >= 0.9 * 300
    few = table.where("vec_id < 5")
    assert nearest_neighbours(few, few, 10).count() == 20
    assert nearest_neighbours(table.where("false"), table, 10).count() == 0


def test_main_text(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body class="post"><header><p>Site</p></header>
      <nav><ul><li><a href="/">Home</a></li></ul></nav><div id="cookie-notice">We use cookies to give you the best experience of all.</div>
      <article><h1>Head</h1><p>First &amp;  <b>bo</b>ld<br>line.<p>Second &eacute;<script>var a = "<p>no</p>";</script></p>
      <form><label>Mail</label></form><p>Last.</p><section class="comments"><p>A reader's long comment that looks much like an article.</p>
      </section></article><aside>More</aside><footer>Foot</footer>"""
    assert main_text(page) == "Head First & bold line. Second é Last."
    pages = spark.createDataFrame([(1, "u", page, "x"), (2, None, None, None), (3, "u", "", "x"), (4, "u", "<p", "x")], "page_id long, url string, html string, text string")
    assert [(r.page_id, r.n_chars) for r in extract_main_text(pages).orderBy("page_id").collect()][:3] == [(1, 38), (2, 0), (3, 0)]


def test_main_text_in_elements_named_like_boilerplate():
    long = "The river rose in the night, and by morning the lower streets were under water, so that people went to work by boat."
    article = f"<h1>Flood</h1><p>{long}</p><p>It fell.</p><p>{long}</p>"
    advert = "<div class='ad'><p>Buy the new boat of the year now, at a price that nobody else in the whole country can offer you.</p></div>"
    around = "<nav><a href='/'>Home</a></nav>{}<footer>All rights are with the publisher of this page.</footer>"
    want = f"Flood {long} It fell. {long}"
    sidebar = "<div class='sidebar'><ul><li><a href='/1'>Older news</a></li></ul><p>Write to us.</p></div>"
    assert main_text(around.format(f"<div class='content-sidebar-wrap'><main><article>{article}{advert}</article></main>{sidebar}</div>")) == want
    comments = f"<div class='comments'>{'<article class=comment-body><p>' + long + '</p></article>'}</div>" * 5
    assert main_text(around.format(f"<article class='post tag-cookies'>{article}{advert}</article>{comments}")) == want
    page = around.format(f"<div>{article * 3}</div>{advert}{sidebar}")
    assert main_text(f"<form id='page'>{page}</form>") == main_text(page) and main_text(page).count(long) == 6


def test_minimum_cut_equals_trying_all_labels():
    draw = random.Random(6)
    for _ in range(60):
        n = draw.randint(1, 7)
        leanings = [draw.uniform(-2, 2) for _ in range(n)]
        edges = [(a, b, draw.uniform(0, 1.5)) for a in range(n) for b in range(a) if draw.random() < 0.6]

        def cost(labels, leanings=leanings, edges=edges):
            against = sum(abs(x) for x, label in zip(leanings, labels, strict=True) if label != (x > 0))
            return against + sum(w for a, b, w in edges if labels[a] != labels[b])

        best = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(2**n))
        assert abs(cost(minimum_cut(leanings, edges)) - best) < 1e-6


def test_secret_spans(docs, nothing):
    spark = docs.sparkSession
    # Made-up credentials.
    key, other = "AKIA" + "ABCD1234" * 2, "ghp_" + "aB3dE5gH7jK9mN1pQ3sT5vW7"
    texts = [f'é password = "hunter22" and {key}', "token=abc", "0123456789abcdef01234567", f"login with {other} now", None, ""]
    model = train_secret_model(example_findings())
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(table, model).collect()}
    assert got[0] == [("assign", 2, 22), ("access", 28, 48)] and got[1] == got[4] == got[5] == []
    assert got[2] == [("hex", 0, 24)] and got[3] == [("model", 11, 39)]
    assert find_secrets(docs, model).count() == len(ROWS) and find_secrets(nothing, model).count() == 0


def test_licenses(docs, nothing):
    import re

    assert all(re.search(ANCHORS, text) or name == "apache2-use" for name, text in SENTENCES.items())
    spark = docs.sparkSession
    bsd = " ".join(SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary")).replace("source code", "source\n * code")
    texts = ["x | y\nReleased under the MIT License.", bsd, SENTENCES["bsd-source"] + " " + SENTENCES["bsd-grant"], "A licence to dance."]
    got = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licenses for r in got] == [["MIT"], ["BSD-2-Clause"], [], []] and len(got[2].sentences) == 2
    assert find_licenses(docs).where("size(licenses) = 0").count() == len(ROWS) and find_licenses(nothing).count() == 0


def test_licenses_by_their_usual_headers_and_texts(spark):
    header = """/* Copyright (C) 2020 Someone
 *
 * This program is free software{0} you can redistribute it and/or modify
 * it under the terms of the GNU {1}General Public License as published by
 * the Free Software Foundation{2} either version {3} of the License, or
 * (at your option) any later version. */"""
    bsd = "Copyright (c) 2020, Someone\n" + "\n\n".join(f"{k}. {SENTENCES[name]}" for k, name in enumerate(("bsd-grant", "bsd-source", "bsd-binary")))
    endorse = """\n\n3. Neither the name of Someone Inc. nor the names of its contributors may be used to endorse or
   promote products derived from this software without specific prior written permission."""
    cases = [
        (header.format(":", "", ",", 3), ["GPL-3.0"]), (header.format(";", "", ";", 2), ["GPL-2.0"]),
        (header.format(";", "Lesser ", ";", "2.1"), ["LGPL-2.1"]), (header.format(":", "Affero ", ",", 3), ["AGPL-3.0"]),
        ("modify it under the terms of the GNU General Public License version 2 as\npublished by the Free Software Foundation.", ["GPL-2.0"]),
        ("  GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright (C) 2007", ["GPL-3.0"]),
        ("  GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright (C) 2007", ["LGPL-3.0"]),
        ("   Apache License\n   Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\n 1. Definitions.", ["Apache-2.0"]),
        ("// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy", ["MPL-2.0"]),
        ("Eclipse Public License - v 2.0\n\nTHE ACCOMPANYING PROGRAM", ["EPL-2.0"]),
        ("To the extent possible under law, Someone has waived all copyright and related or neighboring rights to it.", ["CC0-1.0"]),
        ("CC0 1.0 Universal\n\nStatement of Purpose", ["CC0-1.0"]),
        (bsd + endorse, ["BSD-3-Clause"]), (bsd, ["BSD-2-Clause"]), (bsd + "\n\n" + bsd + endorse, ["BSD-2-Clause", "BSD-3-Clause"]),
    ]
    table = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(cases)], "doc_id long, text string")
    assert [r.licenses for r in find_licenses(table).orderBy("doc_id").collect()] == [want for _, want in cases]

import time

import numpy as np
import pytest

from starling.llm.secrets_scan import _view, candidates, example_findings, find_secrets, train_secret_model


@pytest.fixture(scope="module")
def model():
    return train_secret_model(example_findings())


def test_short_secrets_are_found_where_something_names_them(spark, model):
    # Made-up credentials, and harmless values of the same shape.
    secrets = ["pwd=Tr0ub4dor3", "the passphrase: k9Xw2mQ7 works", "postgres://app:s3cr3tpw@db", "pin is h4Rb0ur9x today"]
    harmless = ["version: v1.22.3 of it", "see https://www.example.org/page1 now", "order: A7F93K2", "at 10:30, in room 12b", "k9Xw2mQ7"]
    docs = spark.createDataFrame(list(enumerate(secrets + harmless)), "doc_id long, text string")
    found = {r.doc_id: [docs_text[s.start : s.end] for s in r.spans] for r in find_secrets(docs, model).collect()
             for docs_text in [(secrets + harmless)[r.doc_id]]}
    assert [found[k] for k in range(4)] == [["Tr0ub4dor3"], ["k9Xw2mQ7"], ["s3cr3tpw"], ["h4Rb0ur9x"]]
    assert not any(found[k] for k in range(4, len(found)))


def test_held_out_findings(model):
    findings = example_findings(2000, seed=977)
    hits = model.probabilities([_view(*f[:3]) for f in findings]) >= model.threshold
    labels = np.array([f[3] for f in findings]) == 1
    assert hits[labels].mean() > 0.95 and hits[~labels].mean() < 0.05


def test_candidates_keep_clear_of_known_spans_and_take_linear_time():
    text = "key=abc123def pwd=xyz789uvw"
    assert candidates(text) == [(4, 13), (18, 27)] and candidates(text, [(0, 0, 13)]) == [(18, 27)]
    start = time.monotonic()
    for part in ("=a", "a1", "pass ", ": ", "=a1b2c3 "):
        candidates(part * 100_000)
    assert time.monotonic() - start < 10

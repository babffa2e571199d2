"""Finding secrets in texts: fixed patterns, and a character network for the rest.

Patterns find assignments to names such as "password", access keys and long
hexadecimal strings. Every other long run of key characters that has letters and
digits is a candidate. A convolutional network reads the candidate together with the
characters around it; candidates above a threshold are findings too. The network is
trained on labelled findings. Its output is calibrated on findings held out of the
training, and the threshold is the highest that still recalls the required share.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.byte_network import ByteNetwork

ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.A | re.I
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
LONG = re.compile(r"[A-Za-z0-9+/_=-]{16,}+")
# A shorter value counts where something names it: after a sign, or after a word for credentials.
VALUE = r"[\"']?(?!//)([A-Za-z0-9+/_=!#$%^&*.-]{6,}+)"
AFTER_SIGN = re.compile(rf"[:=]\x20*+{VALUE}")
AFTER_WORD = re.compile(
    r"\b(?:pass(?:word|phrase|code)?|passwd|pwd|pw|pin|login|key|token|secret|credentials?|auth|bearer)\x20++(?:is\x20++)?" + VALUE, re.A | re.I
)
DIGIT, LETTER = re.compile("[0-9]"), re.compile("[A-Za-z]")
KINDS = ("assign", "access", "hex", "model")
BEFORE, AFTER = 32, 8

Span = tuple[int, int, int]  # start, place in KINDS, end
Finding = tuple[str, str, str, int]  # text before, candidate, text after, 1 for a secret


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find; a match that is too short still uses up its characters."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6] if ":" in text or "=" in text else []
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEXADECIMAL.finditer(text)]


def candidates(text: str, known: Sequence[Span] = ()) -> list[tuple[int, int]]:
    """Places that may hold a secret and that no known span overlaps, in order and apart from each other."""
    places = [m.span() for m in LONG.finditer(text)]
    places += [m.span(1) for pattern in (AFTER_SIGN, AFTER_WORD) for m in pattern.finditer(text)]
    places = [(a, b) for a, b in places if DIGIT.search(text, a, b) and LETTER.search(text, a, b)]
    places.sort(key=lambda place: (place[0], -place[1]))
    taken = sorted((start, end) for start, _, end in known)
    found, at, last = [], 0, 0
    for start, end in places:
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if start >= last and (at == len(taken) or taken[at][0] >= end):
            found.append((start, end))
            last = end
    return found


def _view(before: str, candidate: str, after: str) -> bytes:
    """Candidate and context as bytes; the candidate's have the top bit set."""
    plain = lambda text: text.encode("ascii", "replace")
    return plain(before[-BEFORE:]) + bytes(b | 0x80 for b in plain(candidate)) + plain(after[:AFTER])


def example_findings(count: int = 8000, seed: int = 41) -> list[Finding]:
    """Made-up labelled findings: keys as services issue them, chosen passwords, and harmless strings."""
    draw = random.Random(seed)
    small, large, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    any_of = lambda letters, n: "".join(draw.choices(letters, k=n))
    word = lambda: any_of(small, draw.randint(2, 9))
    prose = lambda n: " ".join(word() for _ in range(n))
    secrets = [
        lambda: draw.choice(["ghp_", "gho_", "glpat-", "xoxb-", "sk_live_", "rk_live_", "npm_", "hf_"]) + any_of(small + large + digits, draw.randint(20, 40)),
        lambda: any_of(small + large + digits + "+/", draw.randint(28, 64)) + draw.choice(["", "=", "=="]),
        lambda: "AIza" + any_of(small + large + digits + "-_", 35),
        lambda: "eyJ" + any_of(small + large + digits + "-_", draw.randint(30, 90)),
        lambda: any_of(large + digits, draw.randint(20, 40)),
    ]
    harmless = [
        lambda: "-".join(word() for _ in range(draw.randint(3, 6))) + "-" + any_of(digits, draw.randint(1, 4)),
        lambda: "/".join(word() for _ in range(draw.randint(3, 6))) + "/" + any_of(digits, draw.randint(1, 5)),
        lambda: "_".join(word() for _ in range(draw.randint(3, 5))) + any_of(digits, 2),
        lambda: any_of(small, draw.randint(14, 24)) + any_of(digits, draw.randint(1, 4)),
        lambda: "".join(word().title() for _ in range(4)) + any_of(digits, 2),
        lambda: "-".join(any_of(digits, draw.randint(3, 6)) for _ in range(4)) + word(),
        lambda: (any_of(large, draw.randint(2, 5)) + "-") * 3 + any_of(digits, 4),
    ]
    # Short values, which only the text around them tells apart.
    mixed = lambda: any_of(small + large + digits, draw.randint(5, 13)) + any_of(digits, 1) + any_of(small, 1)
    chosen = lambda: word().title() + any_of("!#$%_-", draw.randint(0, 1)) + any_of(digits, draw.randint(2, 4)) + any_of(small, 2)
    sign = lambda: draw.choice(["=", ": ", ":", " = ", '="', ": '"])
    secret_names = "pwd pw PASS DB_PASS passphrase passcode pass pin login credentials auth user_pwd access_key client_key".split()
    other_names = (
        "version id order page size room model date file ref time name url build ticket flight isbn sku part colour class "
        "see at note to and figure table section code user host port commit branch".split()
    )
    in_address = lambda: f"{draw.choice(['postgres', 'mysql', 'redis', 'amqp', 'https', 'ftp'])}://{word()}:"
    spoken = lambda: draw.choice(["password ", "passphrase is ", "login ", "pin is ", "password is ", "credentials "])
    plain = [
        mixed, lambda: any_of(digits, 4) + "-" + any_of(digits, 2) + "-" + any_of(digits, 2) + "T" + any_of(digits, 2),
        lambda: f"v{any_of(digits, 1)}.{any_of(digits, 2)}.{any_of(digits, 1)}", lambda: word() + any_of(digits, 3) + ".html",
        lambda: any_of(large, 3) + "-" + any_of(digits, 4), lambda: any_of(digits, 4) + draw.choice(["px", "km", "kg", "th"]),
    ]
    leads = {1: ["key ", "auth ", "bearer ", "credentials ", "", "", "export KEY ", "login with "], 0: ["see ", "file ", "page ", "", "", "at www.example.org/", "order ", "id "]}
    found = []
    for k in range(count):
        label = k % 2
        if k % 4 >= 2:
            value = draw.choice([mixed, chosen])() if label else draw.choice(plain)()
            name = draw.choice(secret_names if label else [*other_names, word()]) + sign()
            if label:
                name = draw.choice([name, name, in_address(), spoken()])
            after = f"@{word()}/{word()}" if "://" in name else f"{draw.choice(['', '', ',', ';', chr(34)])} {prose(2)}"
            found.append((f"{prose(4)} {name}", value, after, label))
            continue
        found.append((f"{prose(4)} {draw.choice(leads[label])}", draw.choice(secrets if label else harmless)(), f" {prose(2)}", label))
    return found


@dataclass
class SecretModel:
    """A trained network with its calibration and threshold."""

    network: ByteNetwork
    slope: float
    shift: float
    threshold: float

    def probabilities(self, views: Sequence[bytes]) -> np.ndarray:
        raw = np.clip(np.array(list(self.network.score(views))), 1e-9, 1 - 1e-9)
        return 1 / (1 + np.exp(-(self.slope * np.log(raw / (1 - raw)) + self.shift)))


def train_secret_model(findings: Sequence[Finding], recall: float = 0.98) -> SecretModel:
    """Fit on four fifths of the labelled findings, calibrate and set the threshold on the rest.

    The threshold is the highest probability at which ``recall`` of the held-out
    secrets are found. Without held-out secrets nothing is reported.
    """
    views = [_view(*finding[:3]) for finding in findings]
    labels = np.array([finding[3] for finding in findings], float)
    held = np.arange(len(views)) % 5 == 4
    model = SecretModel(ByteNetwork(filters=24, hidden=12), 1.0, 0.0, 2.0)
    model.network.fit([v for v, h in zip(views, held, strict=True) if not h], labels[~held], epochs=6)
    if not labels[held].sum():
        return model
    raw = np.clip(np.array(list(model.network.score([v for v, h in zip(views, held, strict=True) if h]))), 1e-6, 1 - 1e-6)
    logits, y = np.log(raw / (1 - raw)), labels[held]
    for _ in range(500):  # logistic calibration of the logits
        error = 1 / (1 + np.exp(-(model.slope * logits + model.shift))) - y
        model.slope -= 0.02 * float((error * logits).mean() + 0.01 * (model.slope - 1))
        model.shift -= 0.1 * float(error.mean())
    found = np.sort(1 / (1 + np.exp(-(model.slope * logits + model.shift)))[y > 0])
    model.threshold = float(found[int((1 - recall) * len(found))])
    return model


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Secret spans of every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``
    and ``spans``, an array of (kind, start, end) in code points, end exclusive, by
    start and then kind: assign, access, hex, model. The network adds findings that no
    pattern overlaps. Null and empty texts have no spans.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans: list[list[Span]] = []
            views, places = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                text = text or ""
                spans.append(pattern_spans(text))
                for start, end in candidates(text, spans[-1]):
                    views.append(_view(text[max(0, start - BEFORE) : start], text[start:end], text[end : end + AFTER]))
                    places.append((row, (start, 3, end)))
            if views:
                for (row, span), chance in zip(places, model.probabilities(views), strict=True):
                    if chance >= model.threshold:
                        spans[row].append(span)
            rows = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(own)] for own in spans]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    )

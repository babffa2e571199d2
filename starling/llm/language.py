"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent character n-grams (one to three characters) of a
language or a document. A document gets the language whose profile is nearest by
out-of-place distance: the sum, over the document's n-grams, of how far each one's
rank is from its rank in the language's profile, or the profile's length if absent.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 300
UNKNOWN = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_SLICE = 1 << 18


def _grams(text: str) -> np.ndarray:
    """Codes of all n-grams within words; words are framed by blanks."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    blank = points == 32
    two = points[:-1] << 21 | points[1:]
    three = two[:-1] << 21 | points[2:]
    return np.concatenate([points[~blank], two[~(blank[:-1] & blank[1:])], three[~blank[1:-1]]])


def _count(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram codes of a text and their counts, whatever the text's length."""
    parts = []
    for start in range(0, len(text), _SLICE):
        piece = text[max(0, start - 2) : start + _SLICE]
        codes, counts = np.unique(_grams(piece), return_counts=True)
        if start:  # n-grams that lie wholly in the two repeated characters were counted before
            seen, again = np.unique(_grams(piece[:2]), return_counts=True)
            counts[np.searchsorted(codes, seen)] -= again
        parts.append((codes, counts))
    if len(parts) == 1:
        return parts[0]
    codes, back = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return codes, np.bincount(back, np.concatenate([p[1] for p in parts])).astype(np.int64)


def clean(text: str | None) -> str:
    """Lower-cased letters with one blank around every word; empty without letters.

    Signs such as ½ or ² count as parts of words, but a text of nothing else has no letter.
    """
    words = _NOT_LETTERS.sub(" ", text or "").strip().lower()
    return f" {words} " if any(map(str.isalpha, words)) else ""


def language_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """Profiles of all languages named in ``lang``, counted over every row of ``docs``.

    ``docs`` has ``text`` and ``lang``; rows without either are ignored. Only the
    finished profiles, ``size`` codes for each language, reach the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[str]] = defaultdict(list)
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                texts[lang].append(clean(text))
            for lang, own in texts.items():
                codes, counts = _count(" ".join(own))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(counts.astype(np.int64))],
                    ["lang", "gram", "n"],
                )

    counted = (
        docs.where("lang is not null and text is not null").select("text", "lang")
        .mapInArrow(run, "lang string, gram long, n long").where("n > 0")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = counted.withColumn("rank", rank).where(F.col("rank") <= size).orderBy("lang", "rank").collect()
    profiles = defaultdict(list)
    for row in rows:
        profiles[row.lang].append(row.gram)
    return {lang: np.array(codes, np.int64) for lang, codes in profiles.items()}


class ProfileMatcher:
    """Compares documents with all language profiles at once."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE):
        self.names, self.size = sorted(profiles), size
        self.codes = np.unique(np.concatenate([*profiles.values(), np.zeros(1, np.int64)]))
        self.ranks = np.full((len(self.codes) + 1, len(self.names)), -1, np.int64)
        for k, name in enumerate(self.names):
            self.ranks[np.searchsorted(self.codes, profiles[name]), k] = np.arange(len(profiles[name]))

    def match(self, text: str | None) -> tuple[str, float]:
        """The nearest language and its nearness from 0 to 1; ties go to the first name."""
        text = clean(text)
        if not text or not self.names:
            return UNKNOWN, 0.0
        codes, counts = _count(text)
        if len(codes) > self.size:  # everything that can be among the most frequent, ties included
            least = np.partition(counts, -self.size)[-self.size]
            codes, counts = codes[counts >= least], counts[counts >= least]
        codes = codes[np.argsort(-counts, kind="stable")][: self.size]
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        ranks = self.ranks[np.where(self.codes[at] == codes, at, len(self.codes))]
        apart = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(codes))[:, None])).sum(0)
        best = int(apart.argmin())
        return self.names[best], 1.0 - float(apart[best]) / (self.size * len(codes))


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``lang_pred`` and ``score`` from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if there are no profiles.
    """
    matcher = ProfileMatcher(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [matcher.match(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double"
    )

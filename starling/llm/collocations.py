"""Phrases whose words occur together more often than apart, by Rabin-Karp fingerprints.

Counting every phrase by its text would move the text several times. Instead, prefix
polynomials give the 64-bit fingerprint of every run of words by one subtraction:

1. Tasks count the fingerprints of all words and pairs, and a shuffle adds them up.
2. The same is done for three and four words, but only where every pair in them is
   frequent, as a phrase is never more frequent than its parts.
3. Only where a fingerprint is frequent is the phrase itself read from the text, from a
   pointer to its first place in the part at hand. All other places with that fingerprint
   are compared with it word by word, and the ones that differ are counted on their own.

The last counts go by the phrases' text, so two phrases with one fingerprint are never
mixed up. Frequent fingerprints are known to the tasks by a bitmap, sized by their
number up to ``MOST_BITS``. Beyond that more phrases are counted than needed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.byte_texts import parts
from starling.llm.shingles import mix
from starling.sources.tables import new_run_dir, write_parquet

LONGEST = 4
UNKNOWN = "und"
PIECE_END = re.compile(rb"[.,;:!?\x0a-\x0d]")
BITS_PER_GRAM, MOST_BITS = 16, 1 << 26
HELD_GRAMS, HELD_PHRASES = 1 << 20, 1 << 18  # counted in a task before they are passed on

# What a byte is: 0 part of a word, 1 a blank, 2 the end of a piece.
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
_BASE = 0x5851F42D4C957F2D
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(length: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) < length:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(length, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


class Words:
    """The words of some texts, and the fingerprint of every run of words within a piece."""

    def __init__(self, texts: Sequence[bytes], langs: Sequence[str], bits: int = 64):
        self.data = b"\n".join(texts).lower() + b"\n"
        self.bytes = np.frombuffer(self.data, np.uint8)
        kind = _KIND[self.bytes]
        edges = np.flatnonzero(np.diff(kind == 0, prepend=False))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.piece = np.cumsum(kind == 2, dtype=np.int32)[self.starts]
        self.text = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), self.starts, side="right")
        self.shift = np.uint64(64 - bits)
        seeds = [int.from_bytes(blake2b(lang.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little") for lang in langs]
        self.seeds = np.array(seeds, np.uint64)[self.text]
        prefix, (_, down) = self._prefix(self.bytes.astype(np.uint64) + np.uint64(1))
        self.words = mix((prefix[self.ends] - prefix[self.starts]) * down[self.starts]) >> self.shift
        self.sums, _ = self._prefix(mix(self.words, 1))

    @staticmethod
    def _prefix(values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Sums of value times power before every place: a run's polynomial is a difference of two."""
        tables = _power_tables(len(values) + 1)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * tables[0][: len(values)], out=sums[1:])
        return sums, tables

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and fingerprints of all runs of ``width`` words within a piece."""
        count = max(0, len(self.words) - width + 1)
        first = np.flatnonzero(self.piece[:count] == self.piece[width - 1 :][:count])
        value = (self.sums[first + width] - self.sums[first]) * _powers[1][first]
        return first, mix(value ^ self.seeds[first], width) >> self.shift << self.shift

    def numbers(self) -> np.ndarray:
        """A number for every word; words with the same number have the same bytes."""
        _, place, same = np.unique(self.words, return_index=True, return_inverse=True)
        length, model = self.ends - self.starts, place[same]
        other = np.flatnonzero((length == length[model]) & (model != np.arange(len(model))))
        differs = length != length[model]
        if len(other):
            size = length[other]
            begin = np.cumsum(size) - size
            step = np.arange(size.sum()) - np.repeat(begin, size)
            unlike = self.bytes[np.repeat(self.starts[other], size) + step] != self.bytes[np.repeat(self.starts[model[other]], size) + step]
            differs[other] = np.add.reduceat(unlike, begin, dtype=np.int64) > 0
        model[differs] = np.flatnonzero(differs)
        return model

    def phrases(self, first: np.ndarray, width: int) -> pa.Array:
        """The runs of ``width`` words from the given first ones, with one blank between words."""
        word = (first[:, None] + np.arange(width)).ravel()
        length = self.ends[word] - self.starts[word]
        size = length.copy()
        size.reshape(-1, width)[:, :-1] += 1
        ends = np.cumsum(size)
        step = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - size, size)
        letters = self.bytes[np.repeat(self.starts[word], size) + step]
        letters[step == np.repeat(length, size)] = 0x20
        offsets = np.concatenate([[0], ends[width - 1 :: width]]).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])


class Bitmap:
    """A set of fingerprints that may also hold others, but misses none."""

    def __init__(self, grams: DataFrame):
        """Read the column ``gram``; every 64 bits are put together on Spark."""
        bits = min(max(grams.count() * BITS_PER_GRAM, 1 << 12), MOST_BITS)
        self.shift = np.uint64(64 - (bits - 1).bit_length())
        slots = grams.select(F.shiftrightunsigned("gram", int(self.shift)).alias("slot"))
        words = slots.groupBy(F.expr("slot div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits")).toArrow()
        self.bits = np.zeros(1 << (64 - int(self.shift) - 6), np.uint64)
        self.bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)

    def holds(self, grams: np.ndarray) -> np.ndarray:
        slot = grams >> self.shift
        return (self.bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _blocks(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[tuple[Words, list[str]]]:
    """The words of all texts, about a megabyte at a time, and the language of each text."""
    texts: list[bytes] = []
    langs: list[str] = []
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1), strict=True):
            for part in parts(text.as_py(), PIECE_END):
                texts.append(part)
                langs.append(lang.as_py())
                size += len(part)
                if size > 1 << 20:
                    yield Words(texts, langs, bits), langs
                    texts, langs, size = [], [], 0
    if texts:
        yield Words(texts, langs, bits), langs


def _added(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints with the sums of their counts."""
    keys, values = np.concatenate(grams), np.concatenate(counts)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values


def _count_fingerprints(texts: DataFrame, choose: Callable[[Words], Iterator[np.ndarray]], bits: int, totals: bool) -> DataFrame:
    """Counts of the chosen fingerprints as (gram, n), and if wanted each language's words as (lang, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: list[np.ndarray] = []
        counts: list[np.ndarray] = []
        words: Counter[str] = Counter()

        def table(langs: Sequence[str | None], keys: np.ndarray | list[None], values: np.ndarray | list[int]) -> pa.RecordBatch:
            keys = pa.array(keys.view(np.int64)) if isinstance(keys, np.ndarray) else pa.array(keys, pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), keys, pa.array(values, pa.int64())], ["lang", "gram", "n"])

        def release() -> Iterator[pa.RecordBatch]:
            for start in range(0, len(grams[0]), 1 << 17):
                keys, values = grams[0][start : start + (1 << 17)], counts[0][start : start + (1 << 17)]
                yield table([None] * len(keys), keys, values)
            grams.clear()
            counts.clear()

        for block, langs in _blocks(batches, bits):
            for found in choose(block):
                keys, values = np.unique(found, return_counts=True)
                grams.append(keys)
                counts.append(values)
            if totals:
                for text, n in enumerate(np.bincount(block.text, minlength=len(langs)).tolist()):
                    words[langs[text]] += n
            if sum(map(len, grams)) > HELD_GRAMS:
                merged = _added(grams, counts)
                grams[:], counts[:] = [merged[0]], [merged[1]]
                if len(merged[0]) > HELD_GRAMS // 2:
                    yield from release()
        if grams:
            merged = _added(grams, counts)
            grams[:], counts[:] = [merged[0]], [merged[1]]
            yield from release()
        if words:
            yield table(list(words), [None] * len(words), list(words.values()))

    # Tasks have added up their own counts, so adding them up again before the shuffle would gain nothing.
    found = texts.mapInArrow(run, "lang string, gram long, n long").repartition("gram", "lang")
    return found.groupBy("gram", "lang").agg(F.sum("n").alias("n"))


def _count_phrases(texts: DataFrame, frequent: Bitmap, longest: int, bits: int) -> DataFrame:
    """Exact counts, by their text, of all phrases whose fingerprint may be frequent."""

    keys = ["lang", "phrase", "words"]

    def added(tables: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(tables).group_by(keys).aggregate([("a", "sum")]).rename_columns([*keys, "a"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[pa.Table] = []
        for block, langs in _blocks(batches, bits):
            numbers, names = block.numbers(), pa.array(langs, pa.string())
            for width in range(1, longest + 1):
                first, grams = block.runs(width)
                kept = frequent.holds(grams)
                first = first[kept]
                _, pointer, same = np.unique(grams[kept], return_index=True, return_inverse=True)
                pointer = first[pointer]
                model = pointer[same]
                unlike = block.seeds[first] != block.seeds[model]
                for k in range(width):
                    unlike |= numbers[first + k] != numbers[model + k]
                times = np.bincount(same[~unlike], minlength=len(pointer))
                places = np.concatenate([pointer, first[unlike]])
                times = np.concatenate([times, np.ones(len(places) - len(times), np.int64)])
                columns = [names.take(pa.array(block.text[places])), block.phrases(places, width), pa.array(np.full(len(places), width, np.int32)), pa.array(times)]
                found.append(pa.table(columns, [*keys, "a"]))
            if sum(map(len, found)) > HELD_PHRASES:
                found = [added(found)]
                if len(found[0]) > HELD_PHRASES // 2:
                    yield from found.pop().to_batches(1 << 16)
        if found:
            yield from added(found).to_batches(1 << 16)

    counted = texts.mapInArrow(run, "lang string, phrase binary, words int, a long").groupBy("lang", "phrase", "words")
    return counted.agg(F.sum("a").alias("a")).withColumn("phrase", F.col("phrase").cast("string"))


def _with_parts(phrases: DataFrame) -> DataFrame:
    """Every phrase with the counts of its two parts at the cut that scores lowest."""
    word = F.split("phrase", " ")
    cuts = phrases.where("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select(
        "lang", "phrase", "words", "a", "k",
        F.array_join(F.slice(word, F.lit(1), F.col("k")), " ").alias("head"),
        F.array_join(F.slice(word, F.col("k") + 1, F.col("words")), " ").alias("tail"),
    )
    for part, count in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("a").alias(count)), ["lang", part])
    # As decimals, since the product may pass 64 bits.
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    return cuts.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score"
    )


def _inside_longer(phrases: DataFrame, longest: int) -> DataFrame:
    """The highest count of a longer phrase around each phrase that lies inside one."""
    word = F.split("phrase", " ")
    spans = [(start, width) for width in range(2, longest) for start in range(1, longest - width + 2)]
    inner = F.array(*[
        F.when(F.col("words") > max(width, start + width - 2), F.array_join(F.slice(word, start, width), " "))
        for start, width in spans
    ])
    inner = phrases.where("words > 2").select("lang", F.col("a").alias("around"), F.explode(inner).alias("phrase"))
    return inner.where("phrase is not null").groupBy("lang", "phrase").agg(F.max("around").alias("around"))


def mine_collocations(
    docs: DataFrame, min_count: int = 30, best: int = 2000, longest: int = LONGEST, fingerprint_bits: int = 64
) -> DataFrame:
    """The strongest phrases of two to ``longest`` words in every language.

    ``docs`` has ``text`` and ``lang``; other columns are ignored. Texts are lower-cased
    in A-Z only and split at ``. , ; : ! ?`` and line ends into pieces, and these at
    blanks and tabs into words. A null text is empty, a null language is ``und``. Rows
    that repeat count again. A phrase of at least ``min_count`` occurrences is scored by
    how much of its two parts' occurrences it makes up, at the cut where that is least.
    Phrases that mostly occur inside a longer one are left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (occurrences), ``l`` and ``r`` (those of
    the parts), ``n`` (words of the language) and ``score``; no rows without such phrases.
    Ties go to the more frequent phrase and then to the smaller text.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "collocations")
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("binary").alias("text"))
    bits = fingerprint_bits

    def stored(rows: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_parquet(rows, f"{folder}/{name}"))

    def short(block: Words) -> Iterator[np.ndarray]:
        yield from (block.runs(width)[1] for width in (1, 2))

    counts = stored(_count_fingerprints(texts, short, bits, True).where(f"n >= {min_count} or lang is not null"), "short")
    frequent = counts.where("gram is not null").select("gram")
    if longest > 2:
        pairs = Bitmap(frequent)

        def long(block: Words) -> Iterator[np.ndarray]:
            good = np.zeros(len(block.words) + 1, bool)
            first, grams = block.runs(2)
            good[first] = pairs.holds(grams)
            for width in range(3, longest + 1):
                first, grams = block.runs(width)
                kept = good[first]
                for k in range(1, width - 1):
                    kept &= good[first + k]
                yield grams[kept]

        more = stored(_count_fingerprints(texts, long, bits, False).where(f"n >= {min_count}").select("gram"), "long")
        frequent = frequent.union(more)
    phrases = _count_phrases(texts, Bitmap(frequent), longest, bits).where(f"a >= {min_count}")
    phrases = stored(phrases, "phrases")
    scored = _with_parts(phrases).join(_inside_longer(phrases, longest), ["lang", "phrase"], "left")
    scored = scored.where("around is null or cast(around as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * 80")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    top = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    words = counts.where("lang is not null").select("lang", "n")
    return top.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

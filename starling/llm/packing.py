"""Packing tokenised documents into training sequences with a controlled source mixture.

Documents are first spread over the tasks at random, so that each task has all sources
at hand however the documents are stored. A task keeps a queue for every source. Sequences are windows of a
fixed number of tokens. A source earns its share of every token packed and pays for
the tokens it places; the source that is owed most places next. What a source is
owed carries over from window to window and from task to task, and the unfinished last window of each task
carries over, with its tokens, into windows shared by many tasks.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import zlib
from array import array
from collections import defaultdict, deque
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.sources.tables import new_run_dir, write_parquet

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"
SPACE_RUN = re.compile(r"\s\s")
TURN_TOKENS = 256  # what a source places in one turn
BUFFER_TOKENS = 1 << 20  # queued in a task before windows are filled
TAILS_TOGETHER = 256  # tasks whose unfinished windows are joined
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Encoder:
    """Byte-level token ids from a rank file; text never yields a special token."""

    def __init__(self, rank_file: str):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        # Without runs of white space no look-ahead is needed, which is faster.
        self._plain = tiktoken.Encoding("plain", pat_str=SPLIT + r"\s", mergeable_ranks=ranks, special_tokens={})
        self._full = tiktoken.Encoding("full", pat_str=SPLIT + r"\s+(?!\S)|\s+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return (self._full if SPACE_RUN.search(text) else self._plain).encode_ordinary(text)


class Packer:
    """Fills windows from source queues; yields pieces of documents in window order."""

    def __init__(self, shares: dict[str | None, float], window: int, placed: dict[str | None, int]):
        self.shares, self.window = shares, window
        self.queues: dict[str | None, deque] = defaultdict(deque)
        self.placed: dict[str | None, float] = defaultdict(float, placed)
        self.turns: list[tuple[float, str, str | None]] = []
        self.queued = self.sequence = self.filled = 0

    def add(self, source: str | None, doc_id: int | None, ids: array, start: int = 0, total: int | None = None) -> None:
        if not self.queues[source]:
            heapq.heappush(self.turns, self._turn(source))
        self.queues[source].append([doc_id, ids, start, 0, total or len(ids)])
        self.queued += len(ids)

    def _turn(self, source: str | None) -> tuple[float, str, str | None]:
        """Least first: how many tokens were due in all when this source had earned what it placed."""
        return self.placed[source] / max(self.shares.get(source, 0), 1e-12), source or "", source

    def pack(self, leave: int) -> Iterator[tuple]:
        """Place queued tokens while more than ``leave`` remain."""
        while self.queued > leave:
            source = heapq.heappop(self.turns)[2]
            turn = TURN_TOKENS
            while turn and self.queues[source] and self.queued > leave:
                doc_id, ids, start, done, total = head = self.queues[source][0]
                length = min(turn, len(ids) - done, self.window - self.filled)
                part = ids[done : done + length]
                yield doc_id, start + done, length, total, self.sequence, self.filled, part, source
                head[3] += length
                if head[3] == len(ids):
                    self.queues[source].popleft()
                turn, self.queued, self.placed[source] = turn - length, self.queued - length, self.placed[source] + length
                self.filled += length
                if self.filled == self.window:
                    self.filled, self.sequence = 0, self.sequence + 1
            if self.queues[source]:
                heapq.heappush(self.turns, self._turn(source))


def _crc(ids: array) -> int:
    return zlib.crc32(ids.tobytes())


def _encode(docs: DataFrame, rank_file: str, end_id: int) -> DataFrame:
    """Token ids of every document, as numbers of two bytes if they all fit and of four otherwise."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(rank_file)
        for batch in batches:
            tokens, packed = [], []
            for text in batch.column(2):  # a list of ids takes many times the memory of their bytes, so one at a time
                ids = encoder.encode(text.as_py() or "")
                ids.append(end_id)
                tokens.append(len(ids))
                packed.append(array("H" if max(ids) < 1 << 16 else "I", ids).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(tokens, pa.int64()), pa.array(packed, pa.binary())],
                ["doc_id", "source", "tokens", "packed"],
            )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text")
    return docs.mapInArrow(run, "doc_id long, source string, tokens long, packed binary")


def _placed_before(spread: DataFrame) -> list[dict[str | None, int]]:
    """Tokens of each source in all partitions before the first, the second and so on; last, in all."""
    sizes = spread.select(F.spark_partition_id().alias("task"), "source", "tokens")
    sizes = sizes.groupBy("task", "source").agg(F.sum("tokens").alias("n")).collect()
    own: dict[int, dict[str | None, int]] = defaultdict(dict)
    for row in sizes:
        own[row.task][row.source] = row.n
    before: list[dict[str | None, int]] = [{}]
    for task in range(max(own, default=-1) + 1):
        before.append(before[-1] | {source: before[-1].get(source, 0) + n for source, n in own[task].items()})
    return before


def pack_documents(
    docs: DataFrame,
    rank_file: str | None = None,
    window: int = 1024,
    end_id: int = 0,
    shares: dict[str | None, float] | None = None,
) -> DataFrame:
    """Pack every document into sequences of at most ``window`` tokens.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored. A
    document is the token ids of its text followed by ``end_id``; a null text is
    empty, so that only ``end_id`` remains. ``shares`` gives target proportions of
    the sources; left out, they are the sources' parts of all tokens. Sources without
    a share come last. All tokens are packed: where a source runs out, the others
    fill its part.

    Returns one row for each piece of a document: ``doc_id``, ``start`` (the
    document's ids before the piece), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in
    the sequence. Only the last sequence of each few hundred tasks is not full.
    """
    spark = docs.sparkSession
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    folder = new_run_dir(spark, "packing")
    # Partitions are dealt row by row, so no source and no id can fill one; the order within them is random too.
    spread = _encode(docs, rank_file, end_id).hint("rebalance").sortWithinPartitions(F.xxhash64("doc_id", "tokens"))
    spread = spark.read.parquet(write_parquet(spread, f"{folder}/spread"))
    before = _placed_before(spread)
    if shares is None:
        total = sum(before[-1].values())
        shares = {source: n / total for source, n in before[-1].items()}

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        packer = Packer(shares, window, before[min(task, len(before) - 1)])
        last: list[tuple] = []  # pieces of the window that is being filled

        def rows(leave: int) -> Iterator[pa.RecordBatch]:
            nonlocal last
            done: list[tuple] = []
            for piece in packer.pack(leave):
                last.append(piece)
                if piece[5] + piece[2] == window:
                    done += last
                    last = []
                if len(done) > 50_000:
                    yield table(done, False)
                    done = []
            if done:
                yield table(done, False)

        def table(pieces: list[tuple], unfinished: bool) -> pa.RecordBatch:
            doc_id, start, length, tokens, sequence, offset, ids, source = map(list, zip(*pieces, strict=True))
            return pa.RecordBatch.from_arrays(
                [*(pa.array(x, pa.int64()) for x in (doc_id, start, length, map(_crc, ids), tokens)),
                 pa.array([task << 32 | s for s in sequence], pa.int64()), pa.array(offset, pa.int64()),
                 pa.array(source, pa.string()), pa.array([i.tobytes() if unfinished else None for i in ids], pa.binary())],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source", "ids"],
            )

        for batch in batches:
            for doc_id, source, tokens, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = array("I", array("H" if len(packed) == 2 * tokens else "I", packed))
                packer.add(source, doc_id, ids)
                if packer.queued > BUFFER_TOKENS:
                    yield from rows(BUFFER_TOKENS // 2)
        yield from rows(0)
        if last:
            yield table(last, True)

    def join_tails(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces, out = pieces.sort_values(["sequence_id", "offset"]), []
        sources = [source if isinstance(source, str) else None for source in pieces.source]
        end = (int(pieces.sequence_id.min() >> 32) // TAILS_TOGETHER + 1) * TAILS_TOGETHER
        placed = dict(before[min(end, len(before) - 1)])  # by these tasks and those before, without what is left here
        for source, length in zip(sources, pieces.length, strict=True):
            placed[source] -= length
        packer = Packer(shares, window, placed)
        for source, row in zip(sources, pieces.itertuples(), strict=True):
            packer.add(source, row.doc_id, array("I", row.ids), row.start, row.doc_tokens)
        name = -1 - int(pieces.sequence_id.min())  # below zero: apart from the tasks' own sequences
        for doc_id, start, length, tokens, sequence, offset, ids, _ in packer.pack(0):
            out.append((doc_id, start, length, _crc(ids), tokens, name - sequence, offset))
        result = pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
        return result.astype({"doc_id": "Int64"})

    packed = spread.mapInArrow(fill, PIECES + ", source string, ids binary")
    packed = spark.read.parquet(write_parquet(packed, f"{folder}/pieces"))
    together = F.shiftright("sequence_id", 32) / F.lit(TAILS_TOGETHER)
    tails = packed.where("ids is not null").groupBy(F.floor(together).alias("tasks")).applyInPandas(join_tails, PIECES)
    return packed.where("ids is null").drop("source", "ids").union(tails)

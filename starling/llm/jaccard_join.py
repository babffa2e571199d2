"""Exact Jaccard self-join of documents with a token-group matrix.

Documents whose word-shingle sets have a Jaccard similarity of at least a given
percentage are linked, and every document gets the smallest id it can reach over
links. No pair is missed and none is guessed:

1. One pass computes every document's set. Of each set, the shingles in a fixed
   slice of the hash space are counted. A document whose slice holds more
   shingles that no other set has than similarity leaves room for cannot have a
   partner and is settled. Equal sets are one set from here on.
2. The remaining sets are counted in full in the same way.
3. Similar sets are partitioned into groups. The matrix row of a group is the
   union of its members' shingles with the members that hold each of them.
4. A set is a query to the groups that share one of its lowest shingles (similar
   sets always share one). The overlap of the query with a group's union bounds
   its overlap with every member, so only groups that reach the needed overlap
   are opened, and their members' exact overlaps are counted.

Groups hold a bounded number of members, growing with the square root of a
family of near copies, a query reports one link for each connected part of a group,
and sets that are connected already are not compared again, so that no family is
expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.components import connected_components
from starling.llm.shingles import mix, set_identity, shingle_sets
from starling.sources.tables import new_run_dir, write_parquet

GROUP_MEMBERS = 64
QUERIES_PER_SALT = 4096
FAMILY_OFFERS = 4
BITMAP_BITS = 1 << 23


def _room(size: str, percent: int) -> str:
    """SQL for how many of its shingles a set may lack in a similar set."""
    return f"floor((100 - {percent}) * {size} / 100)"


def _list_column(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def _set_sizes(docs: DataFrame, width: int, slice_share: float) -> DataFrame:
    limit = np.uint64(min(slice_share, 1.0) * (2**64 - 2048))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal sets of one task are counted once
        for batch in batches:
            sizes, ids, slices = [], [], []
            for hashes in shingle_sets(batch.column(1).to_pylist(), width):
                identity = set_identity(hashes)
                new = len(hashes) and identity not in seen
                seen.add(identity)
                sizes.append(len(hashes))
                ids.append(identity)
                slices.append(hashes[: np.searchsorted(hashes, limit)] if new else hashes[:0])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), _list_column(slices)],
                ["doc_id", "n_shingles", "set_id", "tokens"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_id long, tokens array<long>")


def _private_counts(sets: DataFrame) -> DataFrame:
    """Per set, how many of the given tokens no other set has."""
    return (
        sets.select("set_id", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
        .where("set_id = last")
        .groupBy("set_id")
        .agg(F.count("*").alias("private"))
    )


def _family_offers(hashes: np.ndarray) -> np.ndarray:
    """A few of a set's shingles, drawn alike from every set, so that similar sets have most in common."""
    order = mix(hashes, 21) >> np.uint64(1)
    return order if len(order) <= FAMILY_OFFERS else np.partition(order, FAMILY_OFFERS - 1)[:FAMILY_OFFERS]


def _full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The whole shingle sets of the wanted documents and of a few more.

    A bitmap of fixed size says which ids may be wanted, so texts are not shuffled.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(BITMAP_BITS))
    words = wanted.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 64).alias("word"))
    bitmap = np.zeros(BITMAP_BITS, bool)
    for row in words.agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits")).collect():
        bitmap[row.word * 64 : row.word * 64 + 64] = np.unpackbits(np.array([row.bits], "<i8").view(np.uint8), bitorder="little")
    bitmap = np.packbits(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(0).to_numpy()
            batch = batch.filter(pa.array((bitmap[slots >> 3] >> (7 - (slots & 7)) & 1).astype(bool)))
            sets = list(shingle_sets(batch.column(2).to_pylist(), width))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([set_identity(x) for x in sets], pa.int64()),
                 pa.array(list(map(len, sets)), pa.int64()), _list_column(list(map(_family_offers, sets))), _list_column(sets)],
                ["doc_id", "set_id", "size", "offers", "tokens"],
            )

    docs = docs.where("doc_id is not null").select(slot.alias("slot"), "doc_id", "text")
    columns = "doc_id long, set_id long, size long, offers array<long>, tokens array<long>"
    return docs.mapInArrow(run, columns).where("size > 0")


class _Group:
    """One row of the token-group matrix: the union of the members' tokens and who holds each."""

    def __init__(self, members: list[tuple[int, np.ndarray]]):
        self.ids = np.array([m[0] for m in members], np.int64)
        self.sizes = np.array([len(m[1]) for m in members], np.int64)
        flat = np.concatenate([m[1] for m in members])
        owner = np.repeat(np.arange(len(members)), self.sizes)
        order = np.argsort(flat, kind="stable")
        self.owner = owner[order]
        self.union, first = np.unique(flat[order], return_index=True)
        self.first = np.append(first, len(flat))
        self.parts = np.arange(len(members))

    def overlaps(self, tokens: np.ndarray, percent: int) -> np.ndarray:
        """Members similar to a query; the group is opened only if its union allows one."""
        at = np.minimum(np.searchsorted(self.union, tokens), len(self.union) - 1)
        at = at[self.union[at] == tokens]
        least = max(self.sizes.min(), -(-percent * len(tokens) // 100))
        if (100 + percent) * len(at) < percent * (len(tokens) + least):
            return np.zeros(0, np.int64)
        starts, lengths = self.first[at], self.first[at + 1] - self.first[at]
        places = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        common = np.bincount(self.owner[places], minlength=len(self.ids))
        return np.flatnonzero(100 * common >= percent * (len(tokens) + self.sizes - common))

    def connect(self, members: list[tuple[int, np.ndarray]], percent: int) -> None:
        """Number the group's connected parts."""
        for k, (_, tokens) in enumerate(members):
            near = self.parts[self.overlaps(tokens, percent)]
            low = min(near.min(), self.parts[k])
            self.parts[np.isin(self.parts, np.append(near, self.parts[k]))] = low


def _open_groups(percent: int):
    """Reads rows sorted by group and salt, members before queries; returns links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, members, group = None, [], None
        for batch in batches:
            a, b = [], []
            keys = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
            asks, ids, lists = batch.column(2).to_pylist(), batch.column(3).to_numpy(), batch.column(4)
            offsets, flat = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)
            for k, row_key in enumerate(keys):
                tokens = flat[offsets[k] : offsets[k + 1]]
                if row_key != key:
                    key, members, group = row_key, [], None
                if not asks[k]:
                    members.append((ids[k], tokens.copy()))
                    continue
                if group is None:
                    group = _Group(members)
                    group.connect(members, percent)
                    a += group.ids.tolist()
                    b += group.ids[group.parts].tolist()
                hits = np.unique(group.parts[group.overlaps(tokens, percent)])
                a += [ids[k]] * len(hits)
                b += group.ids[hits].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def _grouped(sets: DataFrame, wanted: DataFrame, percent: int) -> DataFrame:
    """Partition the sets that may have a partner into groups of similar content and size.

    Of the families that its shingles offer, a set joins the one that most sets could
    join: a family of near copies then fills few groups, also with the copies in which
    one or another shingle was changed. Everything is decided on rows without tokens,
    which are then moved once.
    """
    band = F.floor(F.log("size") / float(np.log(100 / percent))).cast("int")
    private = F.coalesce("private", F.lit(0))
    kept = (
        sets.select("doc_id", "set_id", "size", "offers", band.alias("band"))
        .join(wanted.select("doc_id", "set_id"), ["doc_id", "set_id"], "left_semi").dropDuplicates(["set_id"])
        .join(_private_counts(sets), "set_id", "left").where(private <= F.expr(_room("size", percent)))
        # No similar set can be larger than this, given the shingles that only this one has.
        .withColumn("reach", F.floor((F.col("size") - private) * (100 + percent) / percent) - F.col("size"))
    )
    offers = kept.select("doc_id", "set_id", "reach", "band", F.explode("offers").alias("family"))
    takers = offers.groupBy("family", "band").agg(F.count("*").alias("takers"))
    kept = (
        offers.join(takers, ["family", "band"]).groupBy("doc_id", "set_id", "reach", "band")
        .agg(F.max_by("family", F.struct("takers", "family")).alias("family"))
    )
    families = kept.groupBy("family", "band").agg(F.count("*").alias("members"))
    chunks = F.ceil(F.col("members") / F.greatest(F.lit(GROUP_MEMBERS), F.sqrt("members")))
    group = F.xxhash64("family", "band", F.pmod(F.xxhash64("set_id"), chunks)).alias("group_id")
    placed = kept.join(families, ["family", "band"]).select("doc_id", "set_id", "reach", "band", group)
    return sets.select("doc_id", "set_id", "size", "tokens").join(placed, ["doc_id", "set_id"]).drop("doc_id")


def _links(grouped: DataFrame, asked: DataFrame, percent: int, path: str) -> DataFrame:
    """Open the asked groups: rows (set_id, group_id) become links between similar sets."""
    load = asked.groupBy("group_id").agg(F.count("*").alias("queries"))
    salt = F.pmod(F.xxhash64("set_id"), F.ceil(F.col("queries") / QUERIES_PER_SALT)).cast("int")
    asked = asked.join(load, "group_id").select("set_id", "group_id", salt.alias("salt"))
    asked = grouped.sparkSession.read.parquet(write_parquet(asked, path))  # small ones need no shuffle of the sets
    queries = asked.join(grouped.select("set_id", "tokens"), "set_id").select(
        "group_id", "salt", F.lit(True).alias("asks"), "set_id", "tokens"
    )
    opened = (
        asked.select("group_id", "salt").distinct().join(grouped.select("group_id", "set_id", "tokens"), "group_id")
        .select("group_id", "salt", F.lit(False).alias("asks"), "set_id", "tokens")
    )
    return (
        opened.union(queries)
        .repartition("group_id", "salt")
        .sortWithinPartitions("group_id", "salt", "asks")
        .mapInArrow(_open_groups(percent), "a long, b long")
    )


def _connected_sets(grouped: DataFrame, percent: int, folder: str) -> DataFrame:
    """Connected components (node, component) of the similar sets.

    First every set asks its own group and, for each of its lowest shingles, two
    groups that have it. That connects most of each family with as many questions as
    it has sets. Then only sets of different components are left to compare: the
    members of the smaller one ask the groups of the larger one.
    """
    spark = grouped.sparkSession
    # Tokens are sorted as unsigned numbers in every set, so similar sets share one of the first.
    lowest = F.explode(F.slice("tokens", F.lit(1), F.expr(f"int({_room('size', percent)}) + 1"))).alias("token")
    probes = grouped.select("set_id", "size", "reach", "band", "group_id", lowest)
    # Two groups for each token that several groups have; what this leaves out is asked below.
    pivots = probes.groupBy("token", "band").agg(F.min("group_id").alias("pivot"), F.max("group_id").alias("last"))
    pivots = pivots.where("pivot < last").select("token", "band", F.explode(F.array("pivot", "last")).alias("pivot"))
    near = (
        probes.join(pivots, ["token", "band"]).where("group_id <> pivot")
        .groupBy("set_id", F.col("pivot").alias("group_id")).agg(F.count("*").alias("shared"), F.first("size").alias("size"))
        .where(f"10 * shared > {_room('size', percent)}").select("set_id", "group_id")
    )
    own = grouped.groupBy("group_id").agg(F.count("*").alias("n"), F.min("set_id").alias("set_id")).where("n > 1")
    asked = spark.read.parquet(write_parquet(near.union(own.select("set_id", "group_id")), f"{folder}/first-asked"))
    links = spark.read.parquet(write_parquet(_links(grouped, asked, percent, f"{folder}/first-salted"), f"{folder}/first-links"))
    labels = connected_components(links)

    weights = labels.groupBy("component").agg(F.count("*").alias("weight"))
    known = labels.join(weights, "component").select(F.col("node").alias("set_id"), "component", "weight")
    probes = probes.join(known, "set_id", "left").select(
        "token", "set_id", "size", "reach", "band", "group_id",
        F.struct(F.coalesce("weight", F.lit(1)).alias("weight"), F.coalesce("component", "set_id").alias("id")).alias("part"),
    )
    probes = spark.read.parquet(write_parquet(probes, f"{folder}/probes"))
    mixed = probes.groupBy("token").agg(F.min("part.id").alias("low"), F.max("part.id").alias("high")).where("low <> high")
    probes = probes.join(mixed.select("token"), "token")
    matrix = probes.groupBy("token", F.col("band").alias("their_band"), "group_id").agg(
        F.max("part").alias("their_part"), F.max("reach").alias("their_reach"),
        F.min("size").alias("least"), F.max("size").alias("most"),
    )
    # Similar sets of sizes n and s have at least c (n + s) shingles in common, so each lacks few
    # of the other's, and of their lowest shingles they share more than the smaller of these two.
    t, c = percent / 100, percent / (100 + percent)
    bound = F.least(
        (c - t) * F.first("size") + c * F.min("least"), (c - t) * F.max("most") + c * F.first("size")
    )
    asked = (
        probes.drop("group_id").join(matrix, "token")
        .where("part < their_part and abs(band - their_band) <= 1 and least <= reach and size <= their_reach")
        .groupBy("set_id", "group_id").agg(F.count("*").alias("shared"), bound.alias("bound"))
        .where("shared > bound - 0.001").select("set_id", "group_id").join(asked, ["set_id", "group_id"], "left_anti")
    )
    asked = spark.read.parquet(write_parquet(asked, f"{folder}/asked"))
    found = labels.select(F.col("node").alias("a"), F.col("component").alias("b")).union(
        _links(grouped, asked, percent, f"{folder}/salted")
    )
    return connected_components(found)


def similarity_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document its set size and the smallest doc_id reachable over similar documents.

    ``docs`` needs columns ``doc_id`` (long) and ``text``; others are ignored.
    Two documents are linked when ``100 * |A and B| >= percent * |A or B|`` for
    their sets of ``width``-word shingles. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, one row per input row.

    A null or empty text, or one without words, has the empty set: it is linked
    with nothing and is its own component. Repeated rows and equal texts are
    linked. A row with a null ``doc_id`` keeps its place and takes part, but is
    never a component's id.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "jaccard-join")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # With this share, over a third of a document's slice must occur elsewhere.
    slice_share = 1.6 * (100 - percent) / 100
    sized = spark.read.parquet(write_parquet(_set_sizes(docs, width, slice_share), f"{folder}/sized"))
    classes = sized.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    open_sets = (
        classes.join(_private_counts(sized), "set_id", "left")
        .where(f"coalesce(private, 0) <= {_room('n_shingles', percent)} and doc_id is not null")
        .select("doc_id", "set_id", "n_shingles")
    )
    open_sets = spark.read.parquet(write_parquet(open_sets, f"{folder}/open"))
    sets = spark.read.parquet(write_parquet(_full_sets(docs, open_sets, width), f"{folder}/sets"))
    grouped = spark.read.parquet(write_parquet(_grouped(sets, open_sets, percent), f"{folder}/grouped"))
    labels = _connected_sets(grouped, percent, folder).withColumnRenamed("node", "set_id")
    joined = classes.join(labels, "set_id")
    lowest = joined.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = joined.join(lowest, "component").select("set_id", "n_shingles", "component_id")
    alone = classes.join(linked, ["set_id", "n_shingles"], "left").select(
        "set_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    return sized.join(alone, ["set_id", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )

"""Mixing overlapping sources to target weights.

Documents are aggregated by the set of sources they belong to. A minimum-cost flow
then routes words from these patterns to the sources' quotas; using a document again
costs more each time. Last, every pattern's words are taken from its documents in a
seeded order, so that reruns agree.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.sources.tables import new_run_dir, write_parquet

Pattern = tuple[str | None, ...]
WORD = r"[^ \t-\r]+"
SLOTS = 4096


def source_order(name: str | None) -> tuple[bool, bytes]:
    """Sources by code point, null last."""
    return name is None, (name or "").encode("utf-8", "surrogatepass")


def targets(sizes: dict[str | None, int], weights: dict[str | None, float], total: float, repeats: int) -> dict[str | None, float]:
    """Share ``total`` by weight; no source gets more than ``repeats`` times its size,
    and what it leaves is shared among the others."""
    fixed: dict[str | None, float] = {}
    while True:
        free = [s for s in sizes if s not in fixed]
        rest, weight = total - sum(fixed.values()), sum(weights[s] for s in free)
        shares = {s: rest * weights[s] / weight if weight else 0.0 for s in free}
        above = [s for s in free if shares[s] > repeats * sizes[s]]
        if not above:
            return fixed | shares
        fixed |= {s: float(repeats * sizes[s]) for s in above}


def route(patterns: dict[Pattern, int], quotas: dict[str | None, int], repeats: int) -> dict[Pattern, int]:
    """Words to take from each pattern so that quotas are met at the least repetition.

    Successive cheapest paths: a path may take words from a pattern or reroute words
    of another one. The k-th use of a pattern's words costs k - 1.
    """
    taken: dict[Pattern, int] = defaultdict(int)
    flow: dict[tuple[Pattern, str | None], int] = defaultdict(int)
    members: dict[str | None, list[Pattern]] = defaultdict(list)
    for pattern in patterns:
        for source in pattern:
            members[source].append(pattern)
    for use in range(1, repeats + 1):  # costs rise with use, so cheaper uses are filled first
        for source in sorted(quotas, key=source_order):
            while quotas[source] > 0:
                # Search from the quota back to a pattern that has words left at this cost.
                came, queue, end = {source: None}, deque([source]), None
                while queue and end is None:
                    here = queue.popleft()
                    for pattern in members[here]:
                        if pattern in came:
                            continue
                        came[pattern] = here
                        if taken[pattern] < use * patterns[pattern]:
                            end = pattern
                            break
                        for other in pattern:
                            if other not in came and flow[pattern, other] > 0:
                                came[other] = pattern
                                queue.append(other)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None or path[-1] != source:
                    path.append(came[path[-1]])
                steps = list(zip(path[::2], path[1::2], strict=True))  # pattern gives to source
                back = list(zip(path[2::2], path[1::2], strict=False))  # pattern no longer gives to source
                amount = min(quotas[source], use * patterns[end] - taken[end], *(flow[step] for step in back))
                for step in steps:
                    flow[step] += amount
                for step in back:
                    flow[step] -= amount
                taken[end] += amount
                quotas[source] -= amount
    return dict(taken)


def mix_sources(
    docs: DataFrame,
    weigh: Callable[[Sequence[str | None]], dict[str | None, float]],
    share: float = 1.5,
    repeats: int = 2,
    seed: int = 7,
    slack: float = 0.0,
) -> DataFrame:
    """How many words the mix takes from every document.

    ``docs`` has ``doc_id``, ``text`` and ``sources``, an array of the names of all
    sources that hold the document; a null or empty array stands for the null
    source. ``weigh`` gives the sources' weights, from their names in order. The mix
    has ``share`` times the words of all documents, and takes none more than
    ``repeats`` times.

    Returns per row ``doc_id``, ``size`` (words of the text, 0 for null), ``sources``,
    ``source_size`` and ``target`` (of the first source) and ``taken``. Of each
    pattern one document at most is taken in part. It is taken whole or left, whichever
    is nearer, if that misses the pattern's words by no more than the share ``slack`` of
    them; so a mix with some slack cuts documents only in a small corpus or where one is
    a large part of its source. Null, empty and blank texts have no words and give
    none. Repeated rows count each; ids should be unique, or rows sharing one may change places.
    """
    spark = docs.sparkSession
    names = F.array_sort(F.array_distinct(F.coalesce("sources", F.array(F.lit(None).cast("string")))))
    names = F.when(F.size(names) > 0, names).otherwise(F.array(F.lit(None).cast("string")))
    order = F.xxhash64(F.lit(seed), "doc_id")
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), names.alias("sources"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    sized = sized.withColumn("draw", order).withColumn("slot", F.pmod("draw", F.lit(SLOTS)))
    sized = spark.read.parquet(write_parquet(sized, f"{new_run_dir(spark, 'mixing')}/sized"))
    slots = sized.groupBy("sources", "slot").agg(F.sum("size").alias("words"))
    # One row for each distinct set of sources reaches the driver.
    patterns = {tuple(r.sources): r.words for r in slots.groupBy("sources").agg(F.sum("words").alias("words")).collect()}
    sizes: dict[str | None, int] = defaultdict(int)
    for pattern, words in patterns.items():
        for source in pattern:
            sizes[source] += words
    ordered = sorted(sizes, key=source_order)
    goal = targets(sizes, weigh(ordered), share * sum(patterns.values()), repeats)
    taken = route(patterns, {s: round(goal[s]) for s in goal}, repeats)
    plan = spark.createDataFrame(
        [(list(p), sizes[p[0]], goal[p[0]], n, taken.get(p, 0)) for p, n in patterns.items()],
        "sources array<string>, source_size long, target double, pattern_words long, pattern_taken long",
    )
    before = F.sum("words").over(Window.partitionBy("sources").orderBy("slot")) - F.col("words")
    starts = slots.join(plan, "sources").withColumn("before", before).drop("words")
    running = F.sum("size").over(Window.partitionBy("sources", "slot").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    full = F.expr("if(pattern_words > 0, pattern_taken div pattern_words, 0)")
    rest = F.col("pattern_taken") - full * F.col("pattern_words") - F.col("before") - (F.col("running") - F.col("size"))
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest))
    near = F.least(part, F.col("size") - part) <= slack * F.col("pattern_taken")
    last = F.when(near, F.when(2 * part >= F.col("size"), F.col("size")).otherwise(0)).otherwise(part)
    return (
        sized.withColumn("running", running).join(starts, ["sources", "slot"])
        .select("doc_id", "size", "sources", "source_size", "target", (full * F.col("size") + last).alias("taken"))
    )


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents as a mix takes them: each as often as it is used.

    ``mix`` has ``doc_id``, ``size`` and ``taken`` for every document. The last use of
    a document that is taken in part holds its first words only. Documents that are
    not taken, and rows without an id, are left out. Keeps the columns of ``docs``,
    with ``n_chars`` brought up to date if there is one.
    """
    uses = mix.where("taken > 0").select("doc_id", F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    use = F.explode(F.expr("sequence(1, int(ceil(_taken / _size)))")).alias("_use")
    used = docs.join(uses, "doc_id").select("*", use).withColumn("_left", F.expr("int(_taken - (_use - 1) * _size)"))
    blank_first = F.col("text").rlike(r"^[ \t-\r]").cast("int")
    rest = F.element_at(F.split("text", r"[ \t-\r]+", F.col("_left") + 1 + blank_first), -1)
    start = F.col("text").substr(F.lit(1), F.char_length("text") - F.char_length(rest))
    used = used.withColumn("text", F.when(F.col("_left") < F.col("_size"), F.rtrim(start)).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        used = used.withColumn("n_chars", F.char_length("text").cast("long"))
    return used.select(docs.columns)

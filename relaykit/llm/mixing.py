"""Mixing overlapping sources to target weights, as a min-cost flow.

Documents with the same set of sources share a membership pattern and are summed up; the
flow runs from patterns through sources to their quotas.  Every further use of the same words
costs more than the one before, so words repeat only where a quota can't be met
otherwise.  The network has a node per pattern and source, whatever the number of documents.
Documents are then taken in a seeded order until the flow of their pattern is used up.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from relaykit.llm.tables import corpus, stored

WORD = r"[^ \t-\r]+"
SLOTS = 4096  # parts in which a pattern's documents are put in order
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5  # of all words, what the mix takes
MOST_USES = 2


def quotas(sizes: dict[str | None, int], weights: dict[str | None, float], share: float = SHARE,
           most: float = MOST_USES) -> dict[str | None, float]:
    """Each source's part of ``share`` times all words, by weight.  A source gives ``most`` times its
    words at the utmost; the excess goes to the others by weight until none is above."""
    left, open_sources, out = share * sum(sizes.values()), set(sizes), {}
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / total > most * sizes[s]}
        if not full:
            return out | {s: left * weights[s] / total for s in open_sources}
        out |= {s: float(most * sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        open_sources -= full
    return out


def min_cost_flow(words: list[int], members: list[list[int]], wanted: list[int], uses: int) -> list[dict[int, int]]:
    """How many words of each pattern go to each of its sources.

    ``members``: sources of each pattern; ``wanted``: quota of each source.  The k-th use of a
    pattern's words costs k - 1.  Cheapest paths are filled one after the other.
    """
    flow: list[dict[int, int]] = [dict.fromkeys(m, 0) for m in members]
    used, got = [0] * len(words), [0] * len(wanted)
    holders: list[list[int]] = [[] for _ in wanted]
    for p, sources in enumerate(members):
        for s in sources:
            holders[s].append(p)
    for use in range(1, uses + 1):  # all that fits into cheaper uses flows first
        while True:
            # Breadth first over patterns with words left; a source can hand words of a pattern back.
            before: dict[tuple[str, int], tuple[str, int] | None] = {
                ("pattern", p): None for p in range(len(words)) if used[p] < use * words[p]}
            queue, end = deque(before), None
            while queue and end is None:
                kind, x = node = queue.popleft()
                if kind == "source" and got[x] < wanted[x]:
                    end = node
                    continue
                ways = [("source", s) for s in members[x]] if kind == "pattern" else [("pattern", p) for p in holders[x] if flow[p][x]]
                for way in ways:
                    if way not in before:
                        before[way] = node
                        queue.append(way)
            if end is None:
                break
            path = [end]
            while before[path[-1]] is not None:
                path.append(before[path[-1]])
            path.reverse()
            start = path[0][1]
            back = [flow[b][a] for (kind, a), (_, b) in zip(path, path[1:]) if kind == "source"]
            amount = min([use * words[start] - used[start], wanted[end[1]] - got[end[1]], *back])
            for (kind, a), (_, b) in zip(path, path[1:]):
                if kind == "pattern":
                    flow[a][b] += amount
                else:
                    flow[b][a] -= amount
            used[start] += amount
            got[end[1]] += amount
    return flow


def mixed(docs: DataFrame, wanted: dict[str | None, float], seed: int = 0, uses: int = MOST_USES) -> DataFrame:
    """``docs`` (id, size, sources: array of strings) -> ``id, size, sources, draws, taken``.

    ``draws`` lists the source that each use of the document counts for, and ``taken`` is its size
    times their number, ``uses`` times its size at most.  Sources without a quota get nothing; a null
    size is 0.  Repeated rows are documents of their own.  The same seed gives the same mix.
    """
    rows = docs.select("id", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
                       F.array_sort(F.array_distinct("sources")).alias("sources"), F.xxhash64(F.lit(seed), "id", "size").alias("rank"))
    rows = rows.withColumn("slot", F.pmod("rank", F.lit(SLOTS)))
    slots = stored(rows.groupBy("sources", "slot").agg(F.sum("size").alias("words")), "mix-slots")
    patterns = slots.groupBy("sources").agg(F.sum("words").alias("words")).orderBy("sources").collect()

    names = list(wanted)
    number = {name: i for i, name in enumerate(names)}
    members = [[number[s] for s in p["sources"] or [] if s in number] for p in patterns]
    flow = min_cost_flow([p["words"] for p in patterns], members, [round(wanted[s]) for s in names], uses)
    spans = []  # the words of a pattern, laid end to end once per use, and who gets which stretch
    for pattern, parts in zip(patterns, flow):
        ends = [sum(list(parts.values())[: i + 1]) for i in range(len(parts))]
        spans.append((pattern["sources"], [(end - n, end, names[s]) for end, (s, n) in zip(ends, parts.items()) if n]))
    spans = docs.sparkSession.createDataFrame(
        spans, "sources array<string>, spans array<struct<low: long, high: long, source: string>>")

    by_slot = Window.partitionBy("sources").orderBy("slot")
    starts = slots.select("sources", "slot", (F.sum("words").over(by_slot) - F.col("words")).alias("before"),
                          F.sum("words").over(Window.partitionBy("sources")).alias("all")).join(spans, "sources")
    inside = Window.partitionBy("sources", "slot").orderBy("rank", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("ahead", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(starts, ["sources", "slot"])

    def takers(use: Column) -> Column:  # whoever has the document's middle word
        middle = F.col("before") + F.col("ahead") + F.col("size") / 2 + use * F.col("all")
        return F.transform(F.filter("spans", lambda s: (s["low"] <= middle) & (middle < s["high"])), lambda s: s["source"])

    return placed.withColumn("draws", F.flatten(F.array(*(takers(F.lit(use)) for use in range(uses))))).select(
        "id", "size", "sources", "draws", (F.size("draws") * F.col("size")).cast("long").alias("taken"))


def weights_in_turn(sources: list[str | None]) -> dict[str | None, float]:
    """5, 2, 1 and again, for sources by code point with null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(ordered)}


def mixed_sources(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, source), each in one source, mixed to ``weights_in_turn``.

    A null source is a source of its own.  ``size`` counts words; a null text has none.
    """
    sized = stored(docs.select(F.col("doc_id").alias("id"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                               F.array("source").alias("sources")), "sizes")
    source = F.col("sources")[0]
    sizes = {r["source"]: r["size"] for r in sized.groupBy(source.alias("source")).agg(F.sum("size").alias("size")).collect()}
    targets = quotas(sizes, weights_in_turn(list(sizes)))
    known = docs.sparkSession.createDataFrame(
        [(s, sizes[s], float(targets[s])) for s in sizes], "source string, source_size long, target double")
    return mixed(sized, targets).join(known, source.eqNullSafe(F.col("source"))).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", F.size("draws").alias("uses"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How often each of ``documents`` goes into the mix."""
    return mixed_sources(corpus(spark, root, "documents"))

"""Mixing documents so that each source gives its target share of words.

A document can belong to several sources.  Documents with the same sources form
a pattern; only the patterns' total sizes reach the driver, where a min-cost flow
sends their words to the sources' quotas.  Taking a document again costs more
each time, so the flow repeats words only where a quota needs it.  The flow says
how many words of each pattern to take.  Every document is taken whole as often
as that goes into the pattern's size; the rest goes to documents in the order of
a seeded hash, as many as fit, and then to the largest others that still fit.

Special cases: a null text has size 0 and is never taken; a null source is a
source of its own, after all others; repeated rows count as documents of their
own; an empty table gives an empty mix.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routegraph.llm.tables import stored

#: Bins of the seeded hash.  Only the bin where a pattern's rest runs out is sorted.
BINS = 4096

#: Documents of about one size that may fill what a pattern's rest leaves open.
FILLERS = 8


def n_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_shares(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Divide the sum of ``sizes`` by weight, none over ``most`` times its size.

    What a cap leaves over is divided anew among the rest until no cap is passed.
    """
    targets = [0.0] * len(sizes)
    open_, rest = set(range(len(sizes))), float(sum(sizes))
    while open_:
        weight = sum(weights[i] for i in open_)
        over = [i for i in open_ if rest * weights[i] / weight > most * sizes[i]]
        for i in over or open_:
            targets[i] = float(most * sizes[i]) if over else rest * weights[i] / weight
        if not over:
            break
        open_ -= set(over)
        rest = float(sum(sizes)) - sum(targets)
    return targets


def route(capacity: Sequence[int], members: Sequence[Sequence[int]], quotas: Sequence[int], most: int) -> list[int]:
    """Words to take from each pattern by a min-cost flow.

    ``members`` lists the sources of each pattern.  A pattern's words can be taken
    ``most`` times, the i-th time at cost i.  The flow fills as much of the quotas
    as the patterns allow, at the least total cost.
    """
    n, m = len(capacity), len(quotas)
    begin, end = n + m, n + m + 1
    heads: list[int] = []
    room: list[int] = []
    cost: list[int] = []
    edges: list[list[int]] = [[] for _ in range(n + m + 2)]

    def connect(a: int, b: int, most_flow: int, price: int) -> None:
        for x, y, flow, own in ((a, b, most_flow, price), (b, a, 0, -price)):
            edges[x].append(len(heads))
            heads.append(y)
            room.append(flow)
            cost.append(own)

    for p in range(n):
        for i in range(most):
            connect(begin, p, capacity[p], i + 1)
        for s in members[p]:
            connect(p, n + s, most * capacity[p], 0)
    for s in range(m):
        connect(n + s, end, quotas[s], 0)
    while True:
        price = [math.inf] * (n + m + 2)
        by = [-1] * (n + m + 2)
        price[begin], queue, queued = 0, deque([begin]), {begin}
        while queue:
            x = queue.popleft()
            queued.discard(x)
            for e in edges[x]:
                if room[e] and price[x] + cost[e] < price[heads[e]]:
                    price[heads[e]], by[heads[e]] = price[x] + cost[e], e
                    if heads[e] not in queued:
                        queue.append(heads[e])
                        queued.add(heads[e])
        if price[end] == math.inf:
            break
        path, x = [], end
        while x != begin:
            path.append(by[x])
            x = heads[by[x] ^ 1]
        flow = min(room[e] for e in path)
        for e in path:
            room[e] -= flow
            room[e ^ 1] += flow
    return [sum(room[e] for e in edges[p] if heads[e] == begin) for p in range(n)]


def _null_last(source: str | None) -> tuple[bool, str]:
    return source is None, source or ""


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3, seed: int = 42,
    id_col: str = "doc_id", text_col: str = "text", sources: Column | None = None,
) -> DataFrame:
    """Sizes, targets and the words taken of every document.

    ``sources`` is an array column of the sources a document belongs to (default:
    column ``source`` alone).  Sources in the order of their code points, null
    last, weigh ``weights`` in turn.  No document is taken more than ``most``
    times.  Columns: ``id_col``, ``sources``, ``size``, ``source_size`` and
    ``target`` (both of the first source) and ``taken``.
    """
    sources = F.array("source") if sources is None else F.array_sort(F.array_distinct(sources))
    order = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    rows = stored(
        docs.select(
            F.col(id_col), sources.alias("sources"), F.to_json(sources).alias("_pattern"),
            n_words(F.col(text_col)).alias("size"), order.alias("_order"), F.pmod(order, F.lit(BINS)).alias("_bin"),
        ),
        "mix",
    )
    patterns = rows.groupBy("_pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("size")).collect()
    names = sorted({s for p in patterns for s in p["sources"] or []}, key=_null_last)
    patterns = sorted((p for p in patterns if p["sources"]), key=lambda p: [_null_last(s) for s in p["sources"]])
    place = {name: i for i, name in enumerate(names)}
    members = [[place[s] for s in p["sources"]] for p in patterns]
    sizes = [0] * len(names)
    for own, p in zip(members, patterns):
        for i in own:
            sizes[i] += p["size"]
    targets = capped_shares(sizes, [weights[i % len(weights)] for i in range(len(names))], most)
    taken = route([p["size"] for p in patterns], members, [round(t) for t in targets], most)
    plan = docs.sparkSession.createDataFrame(
        [
            (p["_pattern"], sizes[own[0]], targets[own[0]], t // max(p["size"], 1), t % max(p["size"], 1))
            for p, own, t in zip(patterns, members, taken)
        ],
        "_pattern string, source_size long, target double, _whole long, _rest long",
    )

    bins = rows.groupBy("_pattern", "_bin").agg(F.sum("size").alias("_size"))
    earlier = Window.partitionBy("_pattern").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.select("_pattern", "_bin", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_pattern", "_bin").orderBy("_order", id_col).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_before") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    again = (F.col("_rest") > 0) & (before + F.col("size") <= F.col("_rest"))
    rows = rows.join(bins, ["_pattern", "_bin"]).join(plan, "_pattern", "left")
    rows = rows.withColumn("_again", F.coalesce(again.cast("long"), F.lit(0))).withColumn("_row", F.monotonically_increasing_id())
    rows = stored(rows, "mix-taken")
    return rows.join(_fillers(rows), "_row", "left").select(
        id_col, "sources", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"),
        F.coalesce(F.col("size") * (F.col("_whole") + F.col("_again") + F.coalesce("_filler", F.lit(0))), F.lit(0)).alias("taken"),
    )


def _fillers(rows: DataFrame) -> DataFrame:
    """Rows (``_row``) that fill what those taken ``_again`` leave of their pattern's ``_rest``.

    The smallest documents of each power of two are on offer; larger ones go first.
    """
    gaps = rows.groupBy("_pattern").agg((F.first("_rest") - F.sum(F.col("size") * F.col("_again"))).alias("_gap"))
    smallest = Window.partitionBy("_pattern", F.floor(F.log2("size"))).orderBy("size", "_order", "_row")
    offers = rows.where("_again = 0 and size > 0").join(gaps, "_pattern").where("size <= _gap")
    offers = offers.withColumn("_place", F.row_number().over(smallest)).where(F.col("_place") <= FILLERS)

    def fill(state: Column, offer: Column) -> Column:
        taken = F.struct((state["gap"] - offer["size"]).alias("gap"), F.array_append(state["rows"], offer["_row"]).alias("rows"))
        return F.when(offer["size"] <= state["gap"], taken).otherwise(state)

    offers = offers.groupBy("_pattern").agg(F.first("_gap").alias("_gap"), F.sort_array(F.collect_list(F.struct("size", "_row")), False).alias("_offers"))
    start = F.struct(F.col("_gap").alias("gap"), F.array().cast("array<long>").alias("rows"))
    return offers.select(F.explode(F.aggregate("_offers", start, fill, lambda state: state["rows"])).alias("_row"), F.lit(1).alias("_filler"))

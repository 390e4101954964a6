"""PageRank on DataFrames.

For N vertices, damping ``d``, edge weights ``w(u, v)``, out-weight ``W(u)``
and ``D`` the total rank of vertices with no outgoing edge, PageRank is the
solution with sum 1 of

    r(v) = (1 - d) / N + d * (sum over u->v of r(u) * w(u, v) / W(u) + D / N).

Rounds move little more than the ranks themselves.  Vertices are dealt to blocks
by a hash of their key, and edges to the block of their source.  Before the first
round, every pair of blocks agrees on the vertices that edges of the one reach in
the other, and on their order.  In a round a block then sends each other one the
sums for these vertices as plain numbers, without keys.

Hub vertices with very many out-edges would make one block hold a large share of
all edges.  The edges of sources with more than ``hot_out_edges`` lie with their
targets instead; the ranks of these few sources are known to all blocks.

Ranks of an undirected graph settle in about half the rounds by Chebyshev's
iteration, which corrects each update by the ranks of the round before; it holds
where, as there, all eigenvalues are real.  They nearly follow the degrees, so it
starts from these.  Ranks and sums travel in single precision where its error, some
1e-7, is far below the tolerance.  ``rounds=k`` instead applies exactly k textbook
updates from ``r = 1/N``, in double precision.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routegraph.session import checkpoint_dir, stored

#: Edges and vertices in a block, about.
BLOCK = 1_000_000

#: In the tables of places: a block's dangling vertices, its hot sources and its first ranks.
DANGLING, HOT, FIRST = -1, -2, -3

_OUTGOING = "block int, other int, sources binary, places binary, shares binary, targets binary"
_SUMS = "block int, other int, ranks binary"
_STATE = "block int, ranks binary, before binary, dangling double, total double, change double, hot binary"


@dataclass
class PageRankResult:
    """Ranks (``key``, ``pagerank``), rounds applied and the last relative change."""

    ranks: DataFrame
    rounds: int
    last_change: float


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    """Rows as an Arrow table; ``schema`` as for Spark."""
    kinds = {"int": pa.int32(), "double": pa.float64(), "binary": pa.binary()}
    columns = [c.split() for c in schema.split(", ")]
    return pa.table({name: pa.array([row[i] for row in rows], kinds[kind]) for i, (name, kind) in enumerate(columns)})


def _arrays(column: pa.ChunkedArray, kind: type = np.float64) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py() or b"", kind) for x in column]


def _numbered(vertices: DataFrame) -> tuple[DataFrame, int, int]:
    """Vertices with a 64-bit ``id`` that no two share, their count, and the seed of the ids."""
    for seed in range(20):
        named = stored(vertices.select("key", F.xxhash64(F.lit(seed), "key").alias("id")), "pagerank-vertices")
        n = named.count()
        if named.select("id").distinct().count() == n:
            return named, n, seed
    raise ValueError("some vertices are listed more than once")


def _outgoing(hot: np.ndarray, hot_totals: np.ndarray, blocks: int, base: float, slope: float, kind: type):
    """What a block sends: for each block that its edges reach, their sources, places among the targets, and shares.

    Also its first ranks, which are ``base`` and ``slope`` times the weight of a vertex's edges.
    """

    def work(edges: pa.Table, vertices: pa.Table) -> pa.Table:
        ids = np.sort(np.asarray(vertices.column("id")))
        s, t, w, at = (np.asarray(edges.column(c)) for c in ("s", "t", "w", "hot"))
        source = np.where(at < 0, np.searchsorted(ids, s), len(ids) + at)
        total = np.bincount(source, w, len(ids) + len(hot))
        is_own = np.isin(hot, ids)
        own_hot, weights = hot[is_own], total[: len(ids)].copy()
        weights[np.searchsorted(ids, own_hot)] = hot_totals[is_own]
        number = (vertices if vertices.num_rows else edges).column("block")[0].as_py()
        dangling = ids[(total[: len(ids)] == 0) & ~np.isin(ids, own_hot)]
        first = (base + slope * weights).astype(kind)
        rows = [(what, number, None, None, None, x.tobytes()) for what, x in ((DANGLING, dangling), (HOT, own_hot), (FIRST, first))]
        total[len(ids) :] = 1.0  # the weights of hot sources are shares already
        share, to = w / total[source], t % blocks
        order = np.lexsort((t, to))
        source, share, to, t = source[order].astype(np.int32), share[order], to[order], t[order]
        cuts = np.flatnonzero(np.diff(to, prepend=-1))
        for start, end in zip(cuts, [*cuts[1:], len(to)]):
            targets, places = np.unique(t[start:end], return_inverse=True)
            arrays = source[start:end], places.astype(np.int32), share[start:end], targets
            rows.append((number, int(to[start]), *[x.tobytes() for x in arrays]))
        return _table(_OUTGOING, rows)

    return work


def _incoming(targets: pa.Table, vertices: pa.Table) -> pa.Table:
    """Where the targets of other blocks' sums stand among a block's own vertices."""
    ids = np.sort(np.asarray(vertices.column("id")))
    places = [np.searchsorted(ids, x).astype(np.int32).tobytes() for x in _arrays(targets.column("targets"), np.int64)]
    return _table("block int, other int, places binary", [*zip(targets.column("other").to_pylist(), targets.column("block").to_pylist(), places)])


def _send(hot_ranks: np.ndarray, kind: type):
    """A block's sums for the targets of its edges."""

    def work(outgoing: pa.Table, state: pa.Table) -> pa.Table:
        number, rows = state.column("block")[0].as_py(), []
        ranks = np.concatenate([*_arrays(state.column("ranks"), kind), hot_ranks])
        parts = [_arrays(outgoing.column(c), of) for c, of in (("sources", np.int32), ("places", np.int32), ("shares", np.float64))]
        for other, sources, places, shares in zip(outgoing.column("other").to_pylist(), *parts):
            rows.append((other, number, np.bincount(places, ranks[sources] * shares).astype(kind).tobytes()))
        return _table(_SUMS, rows)

    return work


def _receive(constant: float, damping: float, step: float, keep: bool, kind: type):
    """A block's next ranks, from its last ones and the sums sent to it."""

    def work(incoming: pa.Table, messages: pa.Table) -> pa.Table:
        places = dict(zip(incoming.column("other").to_pylist(), _arrays(incoming.column("places"), np.int32)))
        senders, sums = messages.column("other").to_pylist(), _arrays(messages.column("ranks"), kind)
        own = senders.index(None)
        last, before = sums[own], _arrays(messages.column("before"), kind)[own]
        total = np.zeros(len(last))
        for sender, values in sorted((s, i) for i, s in enumerate(senders) if s is not None):
            total[places[sender]] += sums[values]
        ranks = constant + damping * total
        if step != 1.0:
            ranks = step * (ranks - before) + before
        ranks = ranks.astype(kind)
        return _table(_STATE, [(
            messages.column("block")[0].as_py(), ranks.tobytes(), last.tobytes() if keep else None,
            float(ranks[places[DANGLING]].sum(dtype=np.float64)), float(ranks.sum(dtype=np.float64)),
            float(np.abs(ranks / last - 1).max()), ranks[places[HOT]].tobytes(),
        )])

    return work


def _named(total: float, kind: type):
    """The ranks of a block's vertices by their keys, as shares of ``total``."""

    def work(vertices: pa.Table, state: pa.Table) -> pa.Table:
        order = np.argsort(np.asarray(vertices.column("id")))
        ranks = _arrays(state.column("ranks"), kind)[0].astype(np.float64) / total
        return pa.table({"key": vertices.column("key").take(pa.array(order)), "pagerank": ranks})

    return work


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float,
    tol: float = 1e-5,
    max_rounds: int = 300,
    rounds: int | None = None,
    undirected: bool = False,
    hot_out_edges: int = 100_000,
) -> PageRankResult:
    """Rank ``vertices`` (column ``key``) over ``edges`` (``src``, ``dst``, ``weight``).

    Repeated (src, dst) rows add their weights; edges must only name listed
    vertices.  ``undirected`` edges count both ways.  Without ``rounds``, iterates
    until the ranks are within about ``tol`` (relative) of the solution, judged by
    their last change, and raises an error if that takes more than ``max_rounds``
    rounds; with ``rounds``, applies exactly that many textbook updates.  Returns
    ranks summing to 1.  Runs Spark jobs and needs a checkpoint folder
    (see ``routegraph.session``).
    """
    spark = vertices.sparkSession
    checkpoint_dir(spark)
    named, n, seed = _numbered(vertices)
    if n == 0:
        return PageRankResult(named.select("key", F.lit(0.0).alias("pagerank")), 0, 0.0)
    ids = [F.xxhash64(F.lit(seed), c) for c in ("src", "dst")]
    links = stored(edges.select(ids[0].alias("s"), ids[1].alias("t"), F.col("weight").cast("double").alias("w")), "pagerank-edges")
    if undirected:
        links = links.unionByName(links.select(F.col("t").alias("s"), F.col("s").alias("t"), "w"))
    m, weight = links.agg(F.count(F.lit(1)), F.sum("w")).first()
    blocks = math.ceil((m + n) / BLOCK)
    exact = rounds is not None
    quick = undirected and not exact and m > 0
    kind = np.float32 if not exact and tol >= 1e-5 else np.float64
    base, slope = ((1.0 - damping) / n, damping / weight) if quick else (1.0 / n, 0.0)

    # At most one source for every ``hot_out_edges`` edges.
    busy = links.groupBy("s").agg(F.sum("w").alias("total"), F.count(F.lit(1)).alias("m")).where(F.col("m") > hot_out_edges)
    busy = busy.select("s", "total").collect()
    hot, hot_totals = np.array([r.s for r in busy], np.int64), np.array([r.total for r in busy], np.float64)
    known = spark.createDataFrame([(r.s, i, r.total) for i, r in enumerate(busy)], "s long, hot int, total double")
    at = lambda c: F.pmod(F.col(c), F.lit(blocks)).cast("int").alias("block")
    dealt = links.join(F.broadcast(known), "s", "left").select(
        F.when(F.col("hot").isNull(), at("s")).otherwise(at("t")).alias("block"), "s", "t",
        (F.col("w") / F.coalesce("total", F.lit(1.0))).alias("w"), F.coalesce("hot", F.lit(-1)).alias("hot"),
    )
    owned = named.select(at("id"), "id")
    # Laid out by block once, which a persisted table keeps, so rounds move only ranks and sums.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = lambda df: df.repartition(parts, "block").sortWithinPartitions("block").persist()
    sending = _outgoing(hot, hot_totals, blocks, base, slope, kind)
    found = stored(dealt.groupBy("block").cogroup(owned.groupBy("block")).applyInArrow(sending, _OUTGOING), "pagerank-blocks")
    targets = found.select("block", "other", "targets").where(F.col("block") != FIRST)
    incoming = laid_out(
        targets.groupBy("other").cogroup(owned.groupBy("block")).applyInArrow(_incoming, "block int, other int, places binary")
    )
    outgoing = laid_out(found.drop("targets").where(F.col("block") >= 0))

    state = found.where(F.col("block") == FIRST).select(
        F.col("other").alias("block"), F.col("targets").alias("ranks"), F.lit(None).cast("binary").alias("before")
    )
    dangling = (targets.where(F.col("block") == DANGLING).agg(F.sum(F.octet_length("targets"))).first()[0] or 0) / 8 * base
    hot_ranks = base + slope * hot_totals

    # By how much the error shrinks in a round.
    rate = (1 - math.sqrt(1 - damping**2)) / damping if quick else damping
    done, change, step = 0, float("inf"), 1.0
    while done < (rounds if exact else max_rounds):
        constant = (1.0 - damping + damping * dangling) / n
        sent = outgoing.groupBy("block").cogroup(state.select("block", "ranks").groupBy("block")).applyInArrow(_send(hot_ranks, kind), _SUMS)
        sent = sent.unionByName(state.select("block", "ranks", "before"), allowMissingColumns=True)
        state = incoming.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(
            _receive(constant, damping, step, quick, kind), _STATE
        ).checkpoint()
        seen = state.select("block", "dangling", "total", "change", "hot").collect()  # one row for each block
        dangling = sum(r.dangling for r in seen)
        for r in seen:
            hot_ranks[hot % blocks == r.block] = np.frombuffer(r.hot, kind)
        change = max(r.change for r in seen)
        done += 1
        if quick:
            step = 1 / (1 - damping**2 / (2 if done == 1 else 4 / step))
        if not exact and change * rate / (1 - rate) < tol:
            break
    else:
        if not exact:
            raise RuntimeError(f"ranks still change by {change:.2g} after {done} rounds; raise max_rounds or tol")
    incoming.unpersist()
    outgoing.unpersist()
    total = 1.0 if exact else sum(r.total for r in seen)
    keyed = named.select(at("id"), "id", "key").groupBy("block").cogroup(state.groupBy("block"))
    schema = f"key {named.schema['key'].dataType.simpleString()}, pagerank double"
    return PageRankResult(stored(keyed.applyInArrow(_named(total, kind), schema), "pagerank"), done, change)

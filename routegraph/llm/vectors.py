"""Exact top-k search and near-duplicate links over a table of vectors.

Both compare blocks of rows with each other: rows are dealt to blocks of bounded
size, and each pair of blocks is one group of a Spark job, so memory is bounded
and no row travels with all others.

Vectors that are null or hold a null or non-finite component take no part.
Vectors of unequal length are filled up with zeros.  Rows with equal ids count
once, with the smallest of their vectors; rows with a null id are left out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routegraph.llm.components import components, local_roots
from routegraph.llm.tables import stored

#: Rows in a block of candidates, and in a block of queries.
BLOCK = 8192
QUERY_BLOCK = 4096


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor holds a null or non-finite component."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(fine, F.lit(False))


def _rows(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """One row for each id: ``id`` and ``v``, all vectors of one length."""
    rows = (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        .where(F.col("id").isNotNull() & usable(F.col("v")))
        .groupBy("id").agg(F.min("v").alias("v"))
    )
    longest = rows.agg(F.max(F.size("v"))).first()[0] or 1
    return rows.withColumn("v", F.concat("v", F.array_repeat(F.lit(0.0), F.lit(max(longest, 1)) - F.size("v"))))


def _matrix(table: pa.Table, column: str = "v") -> np.ndarray:
    values = table.column(column).combine_chunks()
    values = values.chunk(0) if isinstance(values, pa.ChunkedArray) else values
    return np.asarray(values.flatten()).reshape(table.num_rows, -1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows: in doubles where those hold them, else in long arithmetic."""
    most = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    return (a @ b.T) if most < 2**53 else a.astype(np.int64) @ b.astype(np.int64).T


def top_scores(
    vectors: DataFrame, k: int = 20, every: int = 20, scale: int = 64, slices: int = 2,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` highest integer inner products of each query, by a uniform threshold.

    Components become ``floor(scale * x)``.  Queries are the rows whose id is a
    multiple of ``every``; every other row is a candidate.  A score is the sum of
    partial scores over ``slices`` parts of the components:

    1. each block of candidates gives, for each query and slice, its ``k`` best
       entries; the k-th best of their whole scores is a safe cutoff;
    2. with the cutoff at hand, each block collects the entries that reach an
       equal share of it in some slice, which any row at or above it must;
    3. only for those are the other slices added, and the best ``k`` are kept.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; ties go to
    the smaller id.
    """
    rows = stored(
        _rows(vectors, id_col, vector_col).withColumn("v", F.transform("v", lambda x: F.floor(x * scale).cast("double"))), "scores"
    )
    queries = rows.where(F.col("id") % every == 0)
    n_rows, n_queries = rows.count(), queries.count()
    row_blocks, query_blocks = math.ceil(n_rows / BLOCK) or 1, math.ceil(n_queries / QUERY_BLOCK) or 1
    # The same on every run, and of the type that exploded blocks have: a cogroup matches no int with a long.
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    right = rows.withColumn("r", block(row_blocks)).withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))

    def dealt(queries: DataFrame) -> DataFrame:
        left = queries.withColumn("q", block(query_blocks)).withColumn("r", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))))
        return left.groupBy("q", "r").cogroup(right.groupBy("q", "r"))

    def best(queries: pa.Table, rows: pa.Table) -> pa.Table:
        return _found(queries, rows, k, slices, None)

    def reaching(queries: pa.Table, rows: pa.Table) -> pa.Table:
        return _found(queries, rows, k, slices, np.asarray(queries.column("cutoff")))

    found = "query_id long, vec_id long, score long"
    first = dealt(queries).applyInArrow(best, found)
    cutoffs = _ranked(first.distinct(), k).groupBy("query_id").agg(F.min("score").alias("cutoff"), F.count("*").alias("n"))
    lowest = F.when(F.col("n") == k, F.col("cutoff")).otherwise(F.lit(-(2**62)))
    queries = queries.join(cutoffs, queries["id"] == cutoffs["query_id"], "left").select("id", "v", F.coalesce(lowest, F.lit(-(2**62))).alias("cutoff"))
    return _ranked(dealt(stored(queries, "queries")).applyInArrow(reaching, found), k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _found(queries: pa.Table, rows: pa.Table, k: int, slices: int, cutoffs: np.ndarray | None) -> pa.Table:
    """Entries of one block for each query: its best per slice, or those that can reach the cutoff."""
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if queries.num_rows and rows.num_rows:
        query_ids, row_ids = np.asarray(queries.column("id")), np.asarray(rows.column("id"))
        order = np.argsort(row_ids)
        q, x, row_ids = _matrix(queries), _matrix(rows)[order], row_ids[order]
        parts = np.array_split(np.arange(q.shape[1]), min(slices, q.shape[1]))
        for first in range(0, len(q), 256):
            own = slice(first, first + 256)
            partial = [_products(q[own][:, part], x[:, part]) for part in parts]
            other = query_ids[own][:, None] != row_ids[None, :]
            if cutoffs is None:
                kept = np.zeros(other.shape, bool)
                for scores in partial:
                    hidden = np.where(other, scores, scores.min() - 1)
                    at = np.argpartition(-hidden, min(k, len(x)) - 1, axis=1)[:, : min(k, len(x))]
                    np.put_along_axis(kept, at, True, axis=1)
            else:
                share = cutoffs[own][:, None] / len(parts)
                kept = partial[0] >= share
                for scores in partial[1:]:
                    kept |= scores >= share
            i, j = np.nonzero(kept & other)
            total = sum(scores[i, j].astype(np.int64) for scores in partial)
            if cutoffs is not None:
                i, j, total = (a[total >= cutoffs[own][i]] for a in (i, j, total))
                order = np.lexsort((row_ids[j], -total, i))
                i, j, total = i[order], j[order], total[order]
                place = np.arange(len(i)) - np.searchsorted(i, i)
                i, j, total = i[place < k], j[place < k], total[place < k]
            out.append((query_ids[own][i], row_ids[j], total))
    columns = [np.concatenate([np.zeros(0, np.int64), *(o[c] for o in out)]) for c in range(3)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))


def collision_rule(cosine: float, projections: int, width: float, recall: float) -> int:
    """The largest number of collisions that pairs at ``cosine`` reach with probability ``recall``.

    ``width`` is half a window, in standard deviations of such a pair's difference.
    """
    p = math.erf(width / math.sqrt(2))
    reached = 0.0
    for n in range(projections, -1, -1):
        reached += math.comb(projections, n) * p**n * (1 - p) ** (projections - n)
        if reached >= recall:
            return n
    return 0


def link_vectors(
    vectors: DataFrame, cosine: float = 0.9, projections: int = 24, width: float = 1.5, recall: float = 0.999,
    id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 11,
) -> DataFrame:
    """Near-duplicate vectors by counting collisions of one-dimensional projections.

    Rows are sorted by a first random projection and cut into blocks; only blocks
    whose windows touch are compared.  There, a pair collides in another
    projection when its values lie within a window around each other.  Pairs with
    as many collisions as a pair at ``cosine`` reaches with probability ``recall``
    are verified in double precision.

    One row for every id: ``vec_id``, ``n_links`` (other vectors linked),
    ``component_id`` (the smallest id reachable by links) and ``kept``.  Zero
    vectors, and those that take no part, link with nothing.
    """
    everyone = vectors.select(F.col(id_col).cast("long").alias("vec_id")).where("vec_id is not null").distinct()
    rows = _rows(vectors, id_col, vector_col)
    largest = F.array_max(F.transform("v", F.abs))
    rows = rows.where(largest > 0).withColumn("v", _divided(largest))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    rows = rows.withColumn("v", _divided(length))
    rows = stored(rows, "vectors")
    classes = rows.groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    size = rows.select(F.size("v")).first()
    directions = np.random.default_rng(seed).standard_normal((size[0] if size else 1, projections + 1))
    spread = math.sqrt(2 * (1 - cosine))  # of such a pair's difference in a projection
    needed = collision_rule(cosine, projections, width, recall)

    first = F.array(*map(F.lit, directions[:, 0].tolist()))
    along = F.aggregate(F.zip_with("v", first, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    classes = stored(classes.withColumn("p", along), "classes")
    n_blocks = math.ceil(classes.count() / QUERY_BLOCK) or 1
    cuts = classes.approxQuantile("p", [i / n_blocks for i in range(1, n_blocks)], 0.1 / n_blocks) if n_blocks > 1 else []
    inner = F.array(*map(F.lit, cuts)).cast("array<double>")
    block = lambda p: F.size(F.filter(inner, lambda cut: cut <= p))  # of a value in the sorted projection
    window = 3.5 * spread
    low, own, high = block(F.col("p") - window), block(F.col("p")), block(F.col("p") + window)
    placed = classes.withColumn("own", own)
    left = placed.withColumn("x", F.col("own")).withColumn("y", F.explode(F.sequence("own", high)))
    right = placed.withColumn("y", F.col("own")).withColumn("x", F.explode(F.sequence(low, "own"))).where("x < y")

    def compare(group: pa.Table) -> pa.Table:
        return _linked(group, directions[:, 1:], width * spread, needed, cosine)

    found = stored(
        left.unionByName(right).groupBy("x", "y").applyInArrow(compare, "id long, n_links long, root long"), "vector-links"
    )
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    reached = components(found.select("id", "root")).groupBy("id").agg(F.min("component").alias("component"))
    of_class = classes.join(counts, "id", "left").join(reached, "id", "left").select(
        "v", (F.coalesce("n_links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    linked = rows.join(of_class, "v").select(F.col("id").alias("vec_id"), "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return everyone.join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def _divided(by: Column) -> Column:
    """Vector ``v`` divided by a number, which the outer function works out once, not for every component."""
    return F.transform(F.array(by), lambda once: F.transform("v", lambda x: x / once))[0]


def _linked(group: pa.Table, directions: np.ndarray, window: float, needed: int, cosine: float) -> pa.Table:
    """Links between two sorted blocks, or within one: how many each row has, and its local root."""
    ids, copies, vectors = np.asarray(group.column("id")), np.asarray(group.column("n")), _matrix(group)
    order = np.argsort(ids)
    ids, copies, vectors = ids[order], copies[order], vectors[order]
    side = np.asarray(group.column("own"))[order] == group.column("x")[0].as_py()
    a = np.flatnonzero(side)
    b = a if side.all() else np.flatnonzero(~side)
    steps = 4096 / max(np.abs(vectors @ directions).max(initial=1.0), 1.0)
    places = np.round(vectors @ directions * steps).astype(np.int16).T.copy()
    reach = np.uint16(2 * math.ceil(window * steps) + 2)
    i, j = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first in range(0, len(a), 128):
        own = a[first : first + 128]
        hits = np.zeros((len(own), len(b)), np.uint8)
        for place in places:
            # Within the window: the difference, moved up by half a window, is no more than a whole one.
            apart = (place[own] + np.int16(reach // 2))[:, None] - place[b][None, :]
            hits += apart.view(np.uint16) <= reach
        x, y = np.nonzero(hits >= needed)
        x, y = own[x], b[y]
        if b is a:
            x, y = x[x < y], y[x < y]
        for part in range(0, len(x), 50_000):
            p, q = x[part : part + 50_000], y[part : part + 50_000]
            near = np.einsum("ij,ij->i", vectors[p], vectors[q]) >= cosine
            i.append(p[near])
            j.append(q[near])
    i, j = np.concatenate(i), np.concatenate(j)
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    root = local_roots(len(ids), i, j)
    own = links > 0
    return pa.table({"id": ids[own], "n_links": links[own].astype(np.int64), "root": ids[root[own]]})

"""Connected components of links between integer ids, wholly on the executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routegraph.llm.tables import stored

#: Links that a task holds before it contracts them.
MOST_LINKS = 500_000


def local_roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the smallest node that it reaches by links ``i``-``j``."""
    root = np.arange(n)
    while len(i):
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            break
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A link from each node to its local root instead of the links ``a``-``b``."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = local_roots(len(ids), ends[: len(a)], ends[len(a) :])
    own = root != np.arange(len(ids))
    return ids[own], ids[root[own]]


def _contract(batches):
    """Links of one partition, replaced by links from each node to its local root."""
    a = b = np.zeros(0, np.int64)
    for batch in batches:
        a, b = np.append(a, np.asarray(batch.column(0))), np.append(b, np.asarray(batch.column(1)))
        if len(a) > MOST_LINKS:
            a, b = _forest(a, b)
            if len(a) > MOST_LINKS // 2:
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
                a = b = np.zeros(0, np.int64)
    a, b = _forest(a, b)
    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """Columns ``id`` and ``component``: the smallest id reachable, for each linked id.

    ``links`` has two columns of ids, in either order.  Each round links every node
    to the smallest node around it, first for its larger and then for its smaller
    neighbours, until each node is linked to its component's smallest alone.
    """
    x, y = links.columns
    links = links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where("a > b")
    # Written first, so that no task runs this in a second Python worker beside the one that finds links.
    links = stored(stored(links, "links").mapInArrow(_contract, "a long, b long"), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
        around = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
        least = around.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = around.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        links = small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").union(least.select("a", F.col("m").alias("b"))).distinct()
        links = stored(links, "links")

"""Near-duplicate documents by a chosen-path set similarity join.

A document is its set of distinct word shingles; two documents are linked when
their sets' Jaccard similarity reaches a threshold.

1. Equal sets form one class, whatever the number of copies.
2. Each class branches into the nodes of several independent trees: node ``r`` is
   the smallest of its shingles under the r-th random order.  Nodes that stay
   large branch again by further chosen minwise shingles.  A linked pair shares a
   node with a probability that the number of trees makes as high as wanted.
3. Inside a node all classes are compared by short signatures, and those that may
   be linked are joined into candidate groups.
4. Inside a candidate group the full sets are compared exactly.

Large nodes and groups are cut into chunks, and pairs of chunks are compared as
tasks of their own, so no task holds a whole large group.  Only a spanning forest
of the links found in a task leaves it, never all pairs.

Special cases: a document without words (null or empty text) has an empty set and
links with nothing; one with fewer words than a shingle has one shingle, its whole
sequence.  Rows with a null id take no part: their component is null and they are
kept.  Repeated rows share their result, so either all or none are kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routegraph.llm.components import components, local_roots
from routegraph.llm.shingles import mix, shingle_sets
from routegraph.llm.tables import stored
from routegraph.llm.texts import slices

#: Minwise values in a signature; each leaves one byte.
SIGNATURE = 128
#: Independent trees.  A pair at similarity 0.8 misses all with a chance of 0.2 ** 8.
TREES = 8
#: Classes in a node above which it branches again, and children of each class there.
LARGE, CHILDREN = 2048, 3
#: Classes, and shingles, in a chunk of a node or group.
CHUNK, CHUNK_SHINGLES = 1024, 1_000_000
#: Bytes of text sketched at once, and rows of a comparison judged at once.
SKETCH_BYTES, ROWS = 500_000, 256

_ORDERS = np.random.default_rng(5).integers(0, 2**31, SIGNATURE, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _sketch(width: int):
    """For each document: size and key of its set, minwise values for the trees, and signature."""

    def run(batches):
        for batch in batches:
            for part in slices(batch.column(1), most_bytes=SKETCH_BYTES):
                n = part.last - part.first
                hashes, starts = shingle_sets(part, width)
                sizes = np.diff(starts)
                full = np.flatnonzero(sizes)
                keys = np.zeros(n, np.uint64)
                least = np.zeros((n, SIGNATURE), np.uint32)
                if len(full):
                    keys[full] = mix(np.add.reduceat(mix(hashes), starts[full]) + sizes[full].astype(np.uint64))
                    short = (hashes >> np.uint64(32)).astype(np.uint32)
                    for i, order in enumerate(_ORDERS):
                        least[full, i] = np.minimum.reduceat(short * order, starts[full])
                signatures = ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.first, n),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(keys.view(np.int64)),
                        pa.array(list(least[:, :TREES].astype(np.int64)), pa.list_(pa.int64())),
                        pa.array([row.tobytes() for row in signatures], pa.binary()),
                        batch.column(2).slice(part.first, n),
                    ],
                    names=["id", "n_shingles", "set", "least", "signature", "source"],
                )

    return run


def _signatures(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, SIGNATURE)


def _joined(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Roots after the links ``i``-``j`` have come to those already taken in."""
    return local_roots(len(root), np.append(np.arange(len(root)), i), np.append(root, j))


def _alike(least_equal: int):
    """Links from each class of a node to the first class of those it may be linked with."""

    def run(group: pa.Table) -> pa.Table:
        ids, signatures = np.asarray(group.column("set")), _signatures(group.column("signature"))
        root = np.arange(len(ids))
        columns = signatures.T.copy()
        for first in range(0, len(ids), ROWS):
            equal = np.zeros((len(ids[first : first + ROWS]), len(ids) - first), np.uint8)
            for column in columns:
                equal += column[first : first + ROWS, None] == column[None, first:]
            x, y = np.nonzero(equal >= least_equal)
            root = _joined(root, x + first, y + first)
        own = root != np.arange(len(ids))
        return pa.table({"a": ids[own], "b": ids[root[own]]})

    return run


def _confirmed(width: int, percent: int):
    """Exact links inside a candidate group: from each class to the first one it reaches."""

    def run(group: pa.Table) -> pa.Table:
        ids = np.asarray(group.column("set"))
        texts = group.column("text").combine_chunks()
        hashes, owners, first = [], [], 0
        for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
            for part in slices(chunk):
                own, starts = shingle_sets(part, width)
                hashes.append(own)
                owners.append(np.repeat(np.arange(part.last - part.first), np.diff(starts)) + first)
                first += part.last - part.first
        hashes, owners = np.concatenate(hashes), np.concatenate(owners)
        sizes = np.bincount(owners, minlength=len(ids))
        _, place, count = np.unique(hashes, return_inverse=True, return_counts=True)
        shared = count[place] > 1
        place, owners = np.unique(place[shared], return_inverse=True)[1], owners[shared]
        order = np.argsort(place, kind="stable")
        place, owners = place[order], owners[order]
        common = np.zeros((len(ids), len(ids)), np.float32)
        for low in range(0, int(place.max(initial=-1)) + 1, 2048):
            a, b = np.searchsorted(place, [low, low + 2048])
            has = np.zeros((len(ids), min(2048, int(place[-1]) + 1 - low)), np.float32)
            has[owners[a:b], place[a:b] - low] = 1
            common += has @ has.T
        root = np.arange(len(ids))
        for first in range(0, len(ids), ROWS):
            both = common[first : first + ROWS].astype(np.int64)
            union = sizes[first : first + ROWS, None] + sizes - both
            i, j = np.nonzero((100 * both >= percent * union) & (both > 0))
            root = _joined(root, i + first, j)
        own = root != np.arange(len(ids))
        return pa.table({"a": ids[own], "b": ids[root[own]]})

    return run


def _chunked(rows: DataFrame, group: str, weight: str | None = None) -> DataFrame:
    """Rows of ``group`` dealt to pairs of chunks: columns ``x`` <= ``y`` name the pair.

    Needs columns ``n`` (rows of the group) and, if given, ``weight`` (its shingles).
    """
    chunks = F.ceil(F.col("n") / CHUNK)
    if weight:
        chunks = F.greatest(chunks, F.least(F.col("n"), F.ceil(F.col(weight) / CHUNK_SHINGLES)))
    own = F.pmod(F.xxhash64("set", group), F.col("chunks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda other: F.struct(F.least("own", other).alias("x"), F.greatest("own", other).alias("y")))
    return rows.withColumn("chunks", chunks.cast("long")).withColumn("own", own).withColumn("pair", F.explode(pairs)).select("*", "pair.x", "pair.y").drop("pair", "own", "chunks")


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked when ``100 * intersection >= percent * union`` holds for
    their sets of ``width``-word shingles.  ``component_id`` is the smallest id
    reachable by links; ``kept`` tells whether it is the document's own.
    """
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    source = F.xxhash64("text").alias("source")
    sketches = stored(
        given.select("id", "text", source).mapInArrow(
            _sketch(width), "id long, n_shingles long, `set` long, least array<long>, signature binary, source long"
        ),
        "sketches",
    )
    classes = stored(
        sketches.where("n_shingles > 0 and id is not null").groupBy("set").agg(
            F.min(F.struct("id", "source")).alias("first"), F.first("least").alias("least"),
            F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"),
        ),
        "classes",
    )
    # A true link's share of equal signature bytes is below this only once in a thousand times.
    share = percent / 100
    least_equal = int(SIGNATURE * (share - 3.1 * (share * (1 - share) / SIGNATURE) ** 0.5))

    nodes = classes.select("set", F.posexplode("least").alias("tree", "value")).select("set", F.xxhash64("tree", "value").alias("node"))
    sizes = nodes.groupBy("node").agg(F.count("*").alias("n"), F.min("set").alias("a"), F.max("set").alias("b"))
    sizes = stored(sizes.where("n > 1"), "nodes")
    signatures = classes.select("set", "signature")
    members = nodes.join(sizes.where("n > 2").select("node", "n"), "node").join(signatures, "set")
    large = members.where(F.col("n") > LARGE)
    members = members.where(F.col("n") <= LARGE)
    for child in range(CHILDREN):
        place = F.pmod(F.xxhash64("node", F.lit(child)), F.lit(SIGNATURE)).cast("int") + 1
        branch = F.xxhash64("node", F.lit(child), F.substring("signature", place, F.lit(1)))
        branched = large.select("set", "signature", branch.alias("node"))
        counts = branched.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
        members = members.unionByName(branched.join(counts, "node"))
    in_nodes = _chunked(members, "node").groupBy("node", "x", "y").applyInArrow(_alike(least_equal), "a long, b long")

    pairs = sizes.where("n = 2").select("a", "b").distinct()
    pairs = pairs.join(signatures.toDF("a", "of_a"), "a").join(signatures.toDF("b", "of_b"), "b")

    def similar(batches):
        for batch in batches:
            equal = (_signatures(batch.column(2)) == _signatures(batch.column(3))).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(equal >= least_equal))

    candidates = components(in_nodes.union(pairs.select("a", "b", "of_a", "of_b").mapInArrow(similar, "a long, b long")))
    candidates = candidates.toDF("set", "group").join(classes.select("set", "first", "n_shingles"), "set")
    totals = candidates.groupBy("group").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
    wanted = candidates.join(totals, "group").select("set", "group", "n", "total", F.col("first.id").alias("id"), F.col("first.source").alias("source"))
    texts = given.withColumn("source", source).join(wanted.hint("shuffle_hash"), ["id", "source"])
    groups = _chunked(texts.select("set", "group", "n", "total", "text"), "group", "total").groupBy("group", "x", "y")
    reached = components(groups.applyInArrow(_confirmed(width, percent), "a long, b long")).toDF("set", "root")

    of_set = classes.select("set", F.col("first.id").alias("first")).join(reached, "set", "left")
    of_set = of_set.withColumn("root", F.coalesce("root", "set"))
    smallest = of_set.groupBy("root").agg(F.min("first").alias("component_id"))
    of_set = of_set.join(smallest, "root").select("set", "component_id")
    return (
        sketches.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set")).alias("set"))
        .join(of_set, "set", "left")
        .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")))
        .select(
            F.col("id").alias("doc_id"), "n_shingles", "component_id",
            F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"),
        )
    )

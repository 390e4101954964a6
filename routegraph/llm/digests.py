"""Exact deduplication against a lasting index of text digests.

``DigestIndex`` is a table with one row for each distinct text seen so far: its
digest and the id of the document that stays.  The table is bucketed and sorted by
digest.  New documents are reduced to one row for each digest, which a sort-merge
anti-join sets against the index; what it lacks is appended.  Only digests and ids
move between tasks, never texts, and the index itself is not shuffled.

A text that very many documents share would bring all their rows to one task when
they look up who stays.  Digests with more than ``1 / MOST_HOT`` of all rows are
therefore looked up in a broadcast table, which has fewer than ``MOST_HOT`` rows.

Special cases: a null text counts as empty.  Of rows with equal texts and ids just one
stays.  A null id comes after all others.  Of an earlier call's texts none is kept
again, so ``keep_id`` then names a document of that call.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routegraph.llm.tables import stored
from routegraph.session import fresh_folder

#: Digests held by more than one in this many rows are broadcast.
MOST_HOT = 1_000


def text_digest(text: str) -> Column:
    """SHA-256 of a text in which every run of white space is one space."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), "[\\x20\\x09-\\x0D]+", " "), 256))


class DigestIndex:
    """The table ``name``, made on first use with ``buckets`` buckets.

    Its files lie in ``path``, or in the warehouse if that is None.  Both the number
    of buckets and the place stay as they were when the table was made.
    """

    def __init__(self, spark: SparkSession, name: str, path: str | None = None, buckets: int | None = None):
        self.spark, self.name, self.path = spark, name, path
        self.buckets = buckets or min(int(spark.conf.get("spark.sql.shuffle.partitions")), 100_000)

    @classmethod
    def fresh(cls, spark: SparkSession) -> DigestIndex:
        """An empty index of its own for one run."""
        return cls(spark, f"text_digests_{uuid.uuid4().hex}", fresh_folder(spark, "text-digests"))

    def _append(self, entries: DataFrame) -> None:
        # One task for each bucket, so that an addition makes one file in each.
        writer = entries.repartition(self.buckets, "digest").write.bucketBy(self.buckets, "digest").sortBy("digest").mode("append")
        (writer.option("path", self.path) if self.path else writer).saveAsTable(self.name)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Take in documents; one row for each, also for those that go.

        Columns: ``id_col``, ``keep_id`` (the document that stays), ``group_size``
        (rows of ``docs`` with this text), ``kept`` and ``text_sha256``.  The result is
        written before the index grows, so a call that fails can be repeated.
        """
        rows = docs.select(
            F.col(id_col).alias("id"), text_digest(text_col).alias("digest"), F.monotonically_increasing_id().alias("row")
        )
        rows = stored(rows, "digests")
        first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row")).alias("first")
        groups = stored(rows.groupBy("digest").agg(first, F.count("*").alias("size")), "digest-groups")
        if not self.spark.catalog.tableExists(self.name):
            self._append(groups.select("digest", F.col("first.id").alias("keep_id")).limit(0))
        index = self.spark.table(self.name).hint("merge")

        new = groups.join(index, "digest", "left_anti").select("digest", F.col("first.id").alias("keep_id"), "size", "first.row")
        old = groups.join(index, "digest").select("digest", "keep_id", "size", F.lit(None).cast("long").alias("row"))
        found = stored(new.union(old), "digest-owners").withColumnRenamed("row", "first_row")
        hot = F.broadcast(found.where(F.col("size") > rows.count() / MOST_HOT))
        owned = rows.join(hot, "digest").unionByName(
            rows.join(hot.select("digest"), "digest", "left_anti").join(found.hint("merge"), "digest")
        )
        result = stored(
            owned.select(
                F.col("id").alias(id_col), "keep_id", F.col("size").alias("group_size"),
                F.col("row").eqNullSafe(F.col("first_row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
            ),
            "exact-duplicates",
        )
        self._append(found.where("first_row is not null").select("digest", "keep_id"))
        return result

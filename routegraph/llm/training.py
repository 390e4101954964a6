"""What the trained operators share: samples of labelled rows and document frequencies."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routegraph.llm.ngrams import trigram_counts


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to a fold, by the CRC-32 of its id as text; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def inverse_frequencies(docs: DataFrame, text_col: str, bins: int, table: np.ndarray) -> np.ndarray:
    """Inverse document frequency of each trigram bin over all rows given."""

    def run(batches):
        total = np.zeros(bins + 1, np.int64)
        for batch in batches:
            for first, last, counts in trigram_counts(batch.column(0), bins, table):
                total[:bins] += (counts > 0).sum(axis=0)
                total[bins] += last - first
        yield pa.RecordBatch.from_arrays([pa.array(range(bins + 1), pa.int32()), pa.array(total)], names=["bin", "n"])

    rows = docs.select(text_col).mapInArrow(run, "bin int, n long").groupBy("bin").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(bins + 1)
    for row in rows:
        total[row["bin"]] = row["n"]
    return (np.log((1 + total[bins]) / (1 + total[:bins])) + 1).astype(np.float32)


def sample_counts(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, most: int, bins: int, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Labels and trigram counts of at most ``most`` rows of each label.

    ``labels`` has two columns, an id and its label.  The rows taken are those with
    the smallest hash, so a rerun takes the same ones.  Their ids go to all tasks,
    which is safe because their number is bounded, and no text is shuffled.
    """
    labels = labels.toDF("_id", "_label").dropna().distinct().withColumn("_order", F.xxhash64("_id", "_label"))
    labels = labels.withColumn("_bin", F.shiftright("_order", 48))
    # Counts of 65,536 bins of the hash tell where a label has enough rows, so only those are sorted.
    earlier = Window.partitionBy("_label").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    filled = labels.groupBy("_label", "_bin").agg(F.count("*").alias("_n")).withColumn("_before", F.sum("_n").over(earlier))
    first = labels.join(filled.where(F.coalesce("_before", F.lit(0)) < most), ["_label", "_bin"])
    order = Window.partitionBy("_label").orderBy("_order", "_id")
    chosen = first.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= most).select("_id", "_label")
    rows = docs.select(id_col, text_col).dropna().join(F.broadcast(chosen), F.col(id_col) == F.col("_id"))
    rows = rows.select(F.col("_label").cast("string").alias("label"), text_col)

    def run(batches):
        for batch in batches:
            for first, last, counts in trigram_counts(batch.column(1), bins, table):
                packed = [row.tobytes() for row in np.minimum(counts, 65535).astype(np.uint16)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(packed, pa.binary())], names=["label", "counts"])

    found = sorted((row["label"], bytes(row["counts"])) for row in rows.mapInArrow(run, "label string, counts binary").collect())
    labels = np.array([label for label, _ in found], object)
    counts = np.frombuffer(b"".join(c for _, c in found), np.uint16).reshape(len(found), bins)
    return labels, counts.astype(np.float32)

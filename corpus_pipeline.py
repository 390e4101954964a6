"""From raw documents to token ids: filter, deduplicate, clean, mix and encode.

``STAGES`` lists the steps.  Each takes ``(spark, docs, base)``, with the tables of
the data folder ``base``, and gives the documents for the next one.  ``run``
applies them in turn to the folder's ``documents``; what a stage gives is written
to the shared folder first, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routegraph.llm import mixing, neardup, passages, pieces, quality, queries
from routegraph.llm.tables import stored


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, and all other columns in one, so that no name can clash."""
    others = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", F.struct(*others).alias("others"))


def _unpacked(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return packed.select([F.col("text") if name == "text" else F.col("others")[name].alias(name) for name in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality model does not reject.

    Texts that are null or empty have a score like any other.  Without labels, or with
    one label alone, all scores are that of the labels, and all documents stay if it is
    0.5 or more.
    """
    model = queries.quality_model(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return _unpacked(quality.score_quality(_packed(docs), model).where("score >= 0.5"), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Documents without words stay, and so do those without an id.  Rows that repeat an
    id stay or go together.
    """
    copies = neardup.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies.hint("shuffle_hash"), "doc_id", "left_anti")


def cut_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Texts without passages of 100 bytes that an earlier document has.

    A character that a cut splits goes whole.  A text may end up empty; null becomes
    empty.  If there is a column ``n_chars``, it follows the new text.
    """
    found = passages.remove_repeats(_packed(docs), length=100, characters=True)
    left = _unpacked(found.withColumn("text", F.col("kept").cast("string")), docs)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Each document as often as the mix of sources takes it.

    Documents without words are not taken.  Rows that repeat an id are taken equally often.
    """
    times = mixing.mix_sources(docs).where("taken > 0").groupBy("doc_id").agg(F.max(F.expr("taken div size")).alias("times"))
    times = times.withColumnRenamed("doc_id", "id")
    packed = _packed(docs)
    taken = packed.join(times.hint("shuffle_hash"), packed["doc_id"].eqNullSafe(times["id"]))
    return _unpacked(taken.withColumn("time", F.explode(F.sequence(F.lit(1), F.col("times")))), docs)


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of each text, with digests of the ids and of what they decode to.

    A text that is null or empty has the end id alone.
    """
    return pieces.round_trip(docs, queries.piece_model(), with_ids=True)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_passages),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages, applied to the documents of a data folder."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base)

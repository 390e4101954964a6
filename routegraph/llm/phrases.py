"""Mining phrases whose words belong together, by dynamic itemset counting.

A phrase can only be frequent if the two phrases that it has without its last and
without its first word are.  So the texts are dealt into shards, which are scanned in
turn, over and over.  Single words are counted from the start; a longer phrase is
counted from the scan after both its parts have reached the threshold, and until it has
seen every shard once.  So phrases of all lengths are counted in the same scans.

In these scans a phrase is a 64-bit hash.  Which phrases have reached the threshold,
and in which scan, is told to the tasks by tables of ``SLOTS`` entries, one for each
length, whose size does not depend on the texts.  Phrases that share a slot may be
counted without need, never missed.  A last scan counts the texts of all phrases found,
so hashes decide no result.

Special cases: a null text counts as empty, a null language as ``und``; rows that
repeat count each time; a text of any length is cut between pieces, which phrases
never cross.  Without frequent phrases the result is empty.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routegraph.llm.tables import stored
from routegraph.llm.texts import SLICE_BYTES, windows
from routegraph.session import fresh_folder

#: Entries in the table of frequent phrases of one length, a power of two.
SLOTS = 2**23
_SMALL = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t" + bytes(range(65, 91)), b"\n" * 10 + b" " + bytes(range(97, 123)))
_FACTORS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _numbered(data: bytes) -> tuple[bytes, np.ndarray]:
    """The distinct words of a text, one to a line, and the text as numbers of them.

    Words count from 1; 0 stands between pieces.
    """
    known: dict[bytes, int] = defaultdict(int, {b"\n": 0, b"": 1})
    known.default_factory = known.__len__
    words = data.replace(b"\n", b" \n ").split(b" ")
    codes = np.fromiter(map(known.__getitem__, words), np.int32, len(words))
    codes = codes[codes != 1]
    return b"\n".join(list(known)[2:]), np.maximum(codes - 1, 0)


def _blocks(docs: DataFrame, text_col: str, lang_col: str, shards: int) -> DataFrame:
    """The texts as numbered words, in blocks of one language, dealt over the shards."""

    def run(batches):
        made = TaskContext.get().partitionId()
        waiting, size = defaultdict(list), defaultdict(int)

        def blocks(lang: str) -> Iterator[pa.RecordBatch]:
            nonlocal made
            size.pop(lang)
            for part in windows("\n".join(waiting.pop(lang)).encode().translate(_SMALL), b"\n"):
                words, codes = _numbered(part)
                yield pa.RecordBatch.from_pylist([{
                    "lang": lang, "shard": made % shards, "n_words": int(np.count_nonzero(codes)), "words": words, "codes": codes.tobytes(),
                }])
                made += 1

        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                for text, lang in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    lang = "und" if lang is None else lang
                    waiting[lang].append(text or "")
                    size[lang] += len(text or "")
                    if size[lang] > SLICE_BYTES or sum(size.values()) > 8 * SLICE_BYTES:
                        yield from blocks(max(size, key=size.get))
        for lang in list(waiting):
            yield from blocks(lang)

    made = docs.select(text_col, F.col(lang_col).cast("string")).mapInArrow(run, "lang string, shard long, n_words long, words binary, codes binary")
    path = fresh_folder(docs.sparkSession, "phrase-blocks")
    made.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(made.schema).parquet(path)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of phrases from those of the phrases without their last and first words."""
    mixed = left * _FACTORS[0] + right
    mixed ^= mixed >> np.uint64(32)
    mixed *= _FACTORS[1]
    return mixed ^ mixed >> np.uint64(29)


def _marks(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """What a table holds for some hashes; its size is a power of two."""
    return table[(keys & np.uint64(len(table) - 1)).astype(np.int64)]


def _read(batch: pa.RecordBatch, longest: int) -> Iterator[tuple[str, list[bytes], np.ndarray, np.ndarray]]:
    """Language, words, their hashes and the numbered text of each block.

    The first word stands for none.  The text ends in as many zeros as phrases have words.
    """
    for lang, words, codes in zip(*(batch.column(name).to_pylist() for name in ("lang", "words", "codes"))):
        words = [b"", *words.split(b"\n")]
        seed = xxhash.xxh32_intdigest(lang)
        hashes = np.array([xxhash.xxh3_64_intdigest(word, seed) for word in words], np.uint64)
        yield lang, words, hashes, np.append(np.frombuffer(codes, np.int32), np.zeros(longest, np.int32))


def _scan(reached, step: int, shards: int, longest: int):
    """Counts of the phrases that are due in this scan, for each block."""

    def counted(size: int, keys: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), size, np.int8)), pa.array(times.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, names=["key", "size", "n"])

    def run(batches):
        tables = reached.value
        for batch in batches:
            for _, _, own, codes in _read(batch, longest):
                if step < shards:
                    yield counted(1, own[1:], np.bincount(codes, minlength=len(own))[1:])
                since = _marks(tables[0], own)
                since[0] = 0
                keys, since = own[codes], since[codes]
                for size in range(2, longest + 1):
                    at = np.flatnonzero((since[:-1] > 0) & (since[1:] > 0))
                    found = _joined(keys[at], keys[at + 1])
                    due = np.maximum(since[at], since[at + 1]) > step - shards
                    yield counted(size, *np.unique(found[due], return_counts=True))
                    if size < longest:
                        keys, since = np.zeros(len(keys) - 1, np.uint64), np.zeros(len(keys) - 1, np.uint8)
                        keys[at], since[at] = found, _marks(tables[size - 1], found)

    return run


def _frequent(blocks: DataFrame, least: int, shards: int, longest: int, slots: int) -> np.ndarray:
    """Tables of the slots of all phrases that occur ``least`` times, by length."""
    spark = blocks.sparkSession
    #: The scan from which on phrases count as frequent; 0 for never.
    reached = np.zeros((longest, slots), np.uint8)
    state, step, last = None, 0, 0
    while step < shards or step <= last + shards:
        shared = spark.sparkContext.broadcast(reached)
        counts = blocks.where(F.col("shard") == step % shards).select("lang", "words", "codes").mapInArrow(
            _scan(shared, step, shards, longest), "key long, size byte, n long"
        )
        counts = counts.withColumn("before", F.lit(0).cast("long"))
        if state is not None:  # without lengths whose counts are complete
            counts = counts.union(state.where(F.col("size") * shards > step).select("key", "size", F.lit(0).cast("long"), "n"))
        counts = counts.groupBy("key").agg(F.max("size").alias("size"), F.sum("n").alias("n"), F.sum("before").alias("before"))
        new = (F.col("before") < least) & (F.col("n") + F.col("before") >= least)
        state = stored(counts.select("key", "size", (F.col("n") + F.col("before")).alias("n"), new.alias("new")), "phrase-counts")
        shared.destroy()
        # Never more than the entries of the tables.
        found = state.where("new").select("size", F.col("key").bitwiseAND(F.lit(slots - 1)).alias("slot")).distinct().toArrow()
        size, slot = np.asarray(found.column("size")), np.asarray(found.column("slot"))
        reached[size.astype(np.int64) - 1, slot] = step + 1
        if (size < longest).any():
            last = step
        step += 1
    return reached


def _texts(reached, longest: int):
    """The phrases of each block whose slots are marked, as texts with their counts."""

    def run(batches):
        tables = reached.value
        for batch in batches:
            for lang, words, own, codes in _read(batch, longest):
                text = pa.array(words, pa.binary()).cast(pa.string())
                marked = _marks(tables[0], own) > 0
                marked[0] = False
                keys, marked, ids = own[codes], marked[codes], codes.astype(np.int64)
                for size in range(1, longest + 1):
                    if size > 1:
                        at = np.flatnonzero(marked[:-1] & marked[1:])
                        found = _joined(keys[at], keys[at + 1])
                        # Pairs of exact numbers get exact numbers again.
                        _, numbers = np.unique(ids[at] << 32 | ids[at + 1], return_inverse=True)
                        keys, marked, ids = (np.zeros(len(keys) - 1, kind) for kind in (np.uint64, bool, np.int64))
                        keys[at], marked[at], ids[at] = found, _marks(tables[size - 1], found) > 0, numbers
                    at = np.flatnonzero(marked)
                    _, first, times = np.unique(ids[at], return_index=True, return_counts=True)
                    parts = [text.take(pa.array(codes[at[first] + i])) for i in range(size)]
                    phrase = pc.binary_join_element_wise(*parts, " ") if size > 1 else parts[0]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(first), pa.string()), phrase, pa.array(np.full(len(first), size, np.int32)), pa.array(times.astype(np.int64))],
                        names=["lang", "phrase", "size", "n"],
                    )

    return run


def frequent_phrases(blocks: DataFrame, least: int, shards: int, longest: int, slots: int = SLOTS) -> DataFrame:
    """Columns ``lang``, ``phrase``, ``size`` (words) and ``n`` of all phrases that occur ``least`` times."""
    shared = blocks.sparkSession.sparkContext.broadcast(_frequent(blocks, least, shards, longest, slots))
    found = blocks.select("lang", "words", "codes").mapInArrow(_texts(shared, longest), "lang string, phrase string, size int, n long")
    return stored(found.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrases")


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, longest: int = 4,
    top: int = 2_000, within: int = 80, shards: int = 3, slots: int = SLOTS,
) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language.

    A phrase that occurs ``a`` times and falls into parts that occur ``l`` and ``r``
    times scores ``2000000 * a / (l + r)``, rounded down, where it is cut so that this is
    least.  Phrases that stand inside a longer one in ``within`` percent of their
    places or more are left out.  Columns: ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (words of the language) and ``score``.
    """
    blocks = _blocks(docs, text_col, lang_col, shards)
    phrases = frequent_phrases(blocks, least, shards, longest, slots)
    words = F.split("phrase", " ")
    found = phrases.where("size > 1").withColumnRenamed("n", "a")

    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice(words, 1, F.col("k")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("right"),
    )
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr("2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = found.where("size > 2").withColumn("words", words).select(
        "lang", "a", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("part")
    ).withColumn("from", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part") + 1)))
    inner = inner.groupBy("lang", F.array_join(F.slice("words", F.col("from"), F.col("part")), " ").alias("phrase")).agg(F.max("a").alias("longer"))
    covered = F.expr(f"100 * cast(longer as decimal(20, 0)) >= {within} * cast(a as decimal(20, 0))")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.select("lang", "phrase", "a", "cut.*").join(inner, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))
    best = best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    sizes = blocks.groupBy("lang").agg(F.sum("n_words").alias("n"))
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

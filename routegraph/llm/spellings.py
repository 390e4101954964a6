"""Grouping rare spellings with the frequent word that they are a slip of.

Words are runs of Latin letters (``A-Z``, ``a-z`` and U+00C0 to U+00FF).  Two words are
near if one inserted, deleted or replaced letter turns one into the other.

Near words are found with bit-sliced indexes: for each position and letter, one bit for
every indexed word that has the letter there.  A word is read letter by letter against
all indexed words at once; one set holds those that agree so far, others those with one
error, where a letter too many shifts the position by one.

One index over the whole vocabulary would cost its square.  But two near words have the
first or the second half of the shorter one in common, so each index holds words that
share a half, and words of two lengths.  A half that very many words share has its words
asked in several tasks.

Special cases: null and empty texts have no words; a word of any length is handled;
rows that repeat count each time.  Characters other than those letters end a word.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routegraph.llm.tables import stored
from routegraph.llm.texts import windows

#: Distinct words that a task counts before it passes them on.
COUNTED = 500_000
#: Indexed words in one group of tasks' work, and the most that one task asks of one half.
GROUP = 50_000
#: Words in one index.
BLOCK = 2_048
#: Latin-1 letters stay, capitals A to Z become small, all else ends a word.
LETTERS = bytes(c if c >= 0xC0 or chr(c).isascii() and chr(c).isalpha() else 0x20 for c in range(256)).lower()


def words_of(texts: list[str]) -> Iterator[list[bytes]]:
    """Words of some texts in Latin-1, in lists of bounded size."""
    for part in windows(" ".join(texts).encode("latin-1", "replace").translate(LETTERS), b" "):
        yield part.split()


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 1) -> DataFrame:
    """Columns ``word`` and ``n``: how often each word of at least ``min_length`` letters occurs."""

    def table(counts: Counter) -> pa.RecordBatch:
        long = [(word.decode("latin-1"), n) for word, n in counts.items() if len(word) >= min_length]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], names=["word", "n"])

    def run(batches):
        counts: Counter = Counter()
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                for words in words_of([text or "" for text in batch.column(0).slice(first, 200).to_pylist()]):
                    counts.update(words)
                    if len(counts) > COUNTED:
                        yield table(counts)
                        counts = Counter()
        yield table(counts)

    return docs.select(text_col).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _near_in(letters: np.ndarray, group: np.ndarray, asking: np.ndarray, asked: np.ndarray, skip_half: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a word from ``asking`` and a near one of ``asked``, both rows of ``letters``.

    ``letters`` has one column more than the asking words have letters; shorter words
    end in zero.  Words pair within their ``group`` only.  With ``skip_half``, words
    that agree in their first half are left out.
    """
    size = letters.shape[1] - 1
    own = letters[asked]
    width = -(-len(asked) // 64) * 8

    def bits(rows: np.ndarray) -> np.ndarray:
        packed = np.packbits(rows, axis=-1, bitorder="little")
        return np.pad(packed, [(0, 0)] * (rows.ndim - 1) + [(0, width - packed.shape[-1])]).view(np.uint64)

    slices = []  # for each position: a row number for each letter, and the letters' bits
    for at in range(size + 1):
        present = np.unique(own[:, at])
        row = np.full(256, len(present))
        row[present] = np.arange(len(present))
        slices.append((row, np.vstack([bits(own[:, at] == present[:, None]), np.zeros((1, width // 8), np.uint64)])))
    longer = bits(own[:, size] > 0)
    groups, number = np.unique(group[asking], return_inverse=True)
    exact = bits(group[asked] == groups[:, None])[number]
    replaced = np.zeros_like(exact)
    inserted = np.zeros_like(exact)
    same_half = np.zeros_like(exact)
    for at in range(size):
        if skip_half and at == size // 2:
            same_half = exact
        letter = letters[asking, at]
        here, ahead = (table[row[letter]] for row, table in slices[at : at + 2])
        replaced = replaced & here | exact & ~here
        inserted = (inserted | exact) & ahead
        exact = exact & here
    found = (replaced & ~longer | (inserted | exact) & longer) & ~same_half
    i, j = np.nonzero(np.unpackbits(found.view(np.uint8), axis=1, count=len(asked), bitorder="little"))
    return asking[i], asked[j]


def _blocks(group: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of whole groups of at most ``BLOCK`` words; a larger group has a range of its own."""
    ends = np.append(np.flatnonzero(np.diff(group)) + 1, len(group))
    first = last = 0
    for end in ends:
        if end - first > BLOCK and last > first:
            yield first, last
            first = last
        last = int(end)
    if last > first:
        yield first, last


def _nearest(words: pa.Table) -> pa.Table:
    """For each word the number of near ones in this table, and the most frequent of them."""
    words = words.sort_by([("size", "ascending"), ("side", "ascending"), ("half", "ascending"), ("part", "ascending"), ("word", "ascending")])
    text = np.array([word.encode("latin-1") for word in words.column("word").to_pylist()], object)
    size, side = np.asarray(words.column("size")), np.asarray(words.column("side"))
    asks, n, lengths = np.asarray(words.column("asks")), np.asarray(words.column("n")), np.array([len(word) for word in text])
    half, part = words.column("half").combine_chunks(), np.asarray(words.column("part"))
    half = np.asarray(half.dictionary_encode().indices)
    new = np.append(True, (np.diff(size) != 0) | (np.diff(side) != 0) | (np.diff(half) != 0) | (np.diff(part) != 0))
    group = np.cumsum(new)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    kinds = np.append(np.flatnonzero(np.append(True, (np.diff(size) != 0) | (np.diff(side) != 0))), len(text))
    for begin, end in zip(kinds[:-1], kinds[1:]):
        m = int(size[begin])
        for first, last in _blocks(group[begin:end]):
            at = np.arange(begin + first, begin + last)
            letters = np.array(text[at], f"S{m + 1}").view(np.uint8).reshape(len(at), m + 1)
            asking = np.flatnonzero(asks[at] & (lengths[at] == m))
            for a in range(0, len(asking), BLOCK):
                for b in range(0, len(at), BLOCK):
                    i, j = _near_in(letters, group[at], asking[a : a + BLOCK], np.arange(b, min(b + BLOCK, len(at))), bool(side[begin]))
                    longer = lengths[at[j]] > m  # the longer word does not ask, so it learns here
                    left += [at[i], at[j[longer]]]
                    right += [at[j], at[i[longer]]]
    own, near = np.concatenate(left), np.concatenate(right)
    rank = np.empty(len(text), np.int64)
    rank[np.argsort(text)] = np.arange(len(text))
    order = np.lexsort((rank[near], -n[near], own))
    own, near = own[order], near[order]
    word, first, count = np.unique(own, return_index=True, return_counts=True)
    taken = words.column("word")
    return pa.table({"word": taken.take(word), "n_near": count.astype(np.int64), "near_n": n[near[first]], "near": taken.take(near[first])})


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (``word``, ``n``) with near ones: ``n_near``, and the most
    frequent near word as ``near`` with its ``near_n``; ties go to the smallest."""
    length = F.length("word")

    def halves(size):
        first = F.floor(size / 2).cast("int")
        both = F.substr("word", F.lit(1), first), F.right("word", size - first)
        return [F.struct(size.alias("size"), F.lit(side).alias("side"), half.alias("half")) for side, half in enumerate(both)]

    entries = words.withColumn("key", F.explode(F.array(*halves(length), *halves(length - 1)))).select("key.*", "word", "n")
    entries = stored(entries, "spelling-halves")
    # At most 4 / GROUP rows for each word of the vocabulary.
    common = entries.groupBy("size", "side", "half").agg(F.count("*").alias("members")).where(F.col("members") > GROUP)
    parts = F.coalesce(F.ceil(F.col("members") / GROUP), F.lit(1)).cast("int")
    entries = entries.join(F.broadcast(common), ["size", "side", "half"], "left").withColumn("parts", parts)
    entries = entries.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    entries = entries.withColumn("asks", F.pmod(F.xxhash64("word"), F.col("parts")) == F.col("part"))
    tasks = math.ceil(4 * words.count() / GROUP) or 1
    entries = entries.withColumn("task", F.pmod(F.xxhash64("size", "side", "half", "part"), F.lit(tasks)))
    found = entries.select("task", "size", "side", "half", "part", "word", "n", "asks").groupBy("task").applyInArrow(
        _nearest, "word string, n_near long, near_n long, near string"
    )
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.near", "best.near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Columns ``word`` and ``root``: where the forms of ``forms`` (``word``, ``form``) lead.

    Each round doubles the steps taken.  Counts grow fivefold from a word to its form,
    so few rounds are needed.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        links = stored(links, "spelling-roots")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")


def group_spellings(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Each word of at least ``min_length`` letters that occurs ``min_count`` times or more.

    Columns: ``word``; ``form``, its most frequent near word, if that occurs ``ratio``
    times as often, else null; ``root``, where forms lead from word to word; ``n``,
    ``n_near`` and ``form_n``, the counts of the word, its near words and its form.
    """
    words = stored(count_words(docs, text_col, min_length).where(F.col("n") >= min_count), "words")
    is_form = F.col("near_n") >= ratio * F.col("n")
    formed = words.join(near_words(words), "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near_n")).alias("form_n"),
    )
    formed = stored(formed, "spellings")
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

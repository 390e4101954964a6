"""Removing passages that also occur in an earlier document.

A byte goes when a string of ``length`` bytes that covers it also starts in a
document with a smaller id.  Strings are judged on the texts as given.

Sorting the suffixes of all texts would move fifty times their size, so anchors
come first.  In each string, the run of ``GRAM`` bytes with the smallest hash is its
anchor; equal strings have equal anchors, and strings that begin close together
mostly share one.  Slices of documents send the hashes of their anchors, learn
which occur in other documents too, and send only the text around those.  All text
around one anchor meets in one task, where the suffixes are sorted (see
``suffixes``); strings that occur in several documents stand together there.

A passage that very many documents have is common in every slice.  So each slice
settles its own copies: of equal pieces of text around an anchor it sends just the one of
the first document.  If an anchor still has more pieces than one task should hold, their
strings go apart, and a hash of the whole string says where to.

Special cases: a null text counts as empty; texts shorter than ``length`` bytes
lose nothing; a null id comes after all others; rows with equal ids take nothing
from each other.  A cut may split a character, unless whole characters are asked for.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructType

from routegraph.llm.suffixes import eight_bytes, equal_strings
from routegraph.llm.texts import Slice, slices
from routegraph.session import fresh_folder

GRAM = 16
#: Bytes of text in one slice of documents, the unit that asks and is answered, and
#: of text for each task that compares.
SLICE, COMPARED = 2_000_000, 2_500_000
#: An anchor is common when slices name it more often than ``MANY`` times: once or
#: twice each, and once more for every ``STEP`` different pieces of text around it.
STEP, MANY = 16, 65_536
_BYTE = np.random.default_rng(77).integers(1, 2**63, 256, dtype=np.uint64)
_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def anchors(part: Slice, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the anchors of a slice, the first and last string start of each, and
    hashes of the text of those strings.

    Strings that begin in a row and have one anchor make one entry, a piece of text.
    """
    empty = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    if len(part.data) < length:
        return empty
    grams = _BYTE[part.data]
    for i, factor in enumerate(_FACTORS):  # of 2, 4, 8 and 16 bytes
        grams = grams[: -(2**i)] * factor + grams[2**i :]
    grams ^= grams >> np.uint64(29)
    grams *= _FACTORS[3]
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, window = 1, length - GRAM + 1
    while width < window:
        step = min(width, window - width)
        ranked = np.minimum(ranked[:-step], ranked[step:])
        width += step
    at = (ranked & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = np.zeros(len(at) + 1, np.int8)  # string starts whose string ends in the same document
    ends = part.starts[1:] - length + 1
    fits = ends > part.starts[:-1]
    whole[part.starts[:-1][fits]] += 1
    whole[ends[fits]] -= 1
    starts = np.flatnonzero(np.cumsum(whole[:-1]))
    if not len(starts):
        return empty
    new = np.ones(len(starts), bool)
    new[1:] = (at[starts[1:]] != at[starts[:-1]]) | (starts[1:] != starts[:-1] + 1)
    first = starts[new]
    last = np.append(starts[np.flatnonzero(new)[1:] - 1], starts[-1])
    end = last + length - GRAM
    marks = (end - first).astype(np.uint64)
    for offset in range(0, length + window - 1, GRAM):
        marks = (marks ^ grams[np.minimum(first + offset, end)]) * _FACTORS[0]
        marks ^= marks >> np.uint64(29)
    return grams[at[first]], first, last, marks


def _ordered(docs: pa.Table) -> pa.Table:
    """The documents of a slice in an order that does not depend on how they came."""
    return docs.sort_by([("_id", "ascending"), ("_order", "ascending")])


def _parts(docs: pa.Table):
    """Slices of a table's texts, each with its first row and first byte in the table."""
    row = byte = 0
    column = docs.column("_text").combine_chunks()
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        for part in slices(chunk, 500_000):  # small arrays stay in the processor's cache
            yield part, row, byte
            row += part.last - part.first
            byte += len(part.data)


def _asked(hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The task that looks after each anchor, and 32 other bits of its hash."""
    return ((hashes >> np.uint64(32)) % np.uint64(n)).astype(np.int64), (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _collect(docs: pa.Table, length: int, n: int):
    """All pieces of a slice: task, key, row, first and last start, hash, and the first piece with that hash."""
    found = []
    for part, row, byte in _parts(docs):
        hashes, first, last, marks = anchors(part, length)
        task, key = _asked(hashes, n)
        owner = np.searchsorted(part.starts, first, "right") - 1 + row
        found.append((task, key, owner, first + byte, last + byte, marks))
    task, key, owner, first, last, marks = (np.concatenate(c) for c in zip(*found))
    _, lead, place = np.unique(marks, return_index=True, return_inverse=True)
    return task, key, owner, first, last, lead[place]


def _keys(tasks: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of task and key as one sorted number, and each entry's place among them."""
    return np.unique(tasks.astype(np.uint64) << np.uint64(32) | keys, return_inverse=True)


def _stretches(first: np.ndarray, last: np.ndarray, length: int) -> bytes:
    """First and last (exclusive) bytes of the strings from ``first`` to ``last``, which increase."""
    new = np.append(True, first[1:] != last[:-1] + 1)[: len(first)]
    end = np.append(new[1:], True)[: len(first)]
    return np.stack([first[new], last[end] + length]).astype(np.int32).tobytes()


def _same_text(text: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the ``size`` bytes (8 at least) from ``a`` equal those from ``b``."""
    same = np.ones(len(a), bool)
    for offset in range(0, size.max(initial=0), 8):
        at = np.minimum(offset, size - 8)
        same &= eight_bytes(text, a + at) == eight_bytes(text, b + at)
    return same


def _ask(length: int, n: int):
    def run(docs: pa.Table) -> pa.Table:
        number = docs.column("_slice")[0].as_py()
        tasks, keys, owners, _, _, lead = _collect(_ordered(docs), length, n)
        distinct, place = _keys(tasks, keys)
        # Copies are settled here.  A key with pieces of several documents is sent twice.
        leads = lead == np.arange(len(lead))
        owners, spoken = owners[leads], place[leads]
        low, high = np.full(len(distinct), len(docs)), np.full(len(distinct), -1)
        np.minimum.at(low, spoken, owners)
        np.maximum.at(high, spoken, owners)
        sent = np.repeat(distinct, 1 + (low < high) + np.bincount(spoken, minlength=len(distinct)) // STEP)
        task = (sent >> np.uint64(32)).astype(np.int64)
        to, begin = np.unique(task, return_index=True)
        blobs = [part.astype(np.uint32).tobytes() for part in np.split(sent, begin[1:])] if len(sent) else []
        return pa.table({"task": pa.array(to, pa.int64()), "_slice": pa.array([number] * len(to), pa.int64()), "keys": pa.array(blobs, pa.binary())})

    return run


def _answer(many: int):
    """For each slice, the keys of this task that other documents hold too, and which are common."""

    def run(asked: pa.Table) -> pa.Table:
        blobs = [np.frombuffer(blob, np.uint32) for blob in asked.column("keys").to_pylist()]
        shared, times = np.unique(np.concatenate(blobs), return_counts=True)
        shared, common = shared[times > 1], times[times > 1] > many
        answers, marks = [], []
        for blob in blobs:
            blob = blob[np.append(True, blob[1:] != blob[:-1])[: len(blob)]]
            at = np.minimum(np.searchsorted(shared, blob), max(len(shared) - 1, 0))
            known = shared[at] == blob if len(shared) else np.zeros(len(blob), bool)
            answers.append(blob[known].tobytes())
            marks.append(common[at[known]].tobytes())
        return pa.table({
            "task": asked.column("task"), "_slice": asked.column("_slice"),
            "keys": pa.array(answers, pa.binary()), "common": pa.array(marks, pa.binary()),
        })

    return run


def _first_of_each(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each string, the place in ``starts`` of the first one equal to it."""
    first = np.arange(len(starts))
    members, classes = equal_strings(text, starts, length) if len(starts) else (first, first)
    if len(members):
        least = np.full(classes.max() + 1, len(starts))
        np.minimum.at(least, classes, members)
        first[members] = least[classes]
    return first


def _dealt(text: np.ndarray, starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """The task that each string goes to, by a hash of all its bytes."""
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(length):
        hashes = (hashes ^ _BYTE[text[starts + i]]) * _FACTORS[0]
        hashes ^= hashes >> np.uint64(29)
    return _asked(hashes, n)[0]


def _send(length: int, n: int):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        out = {name: [] for name in ("task", "_slice", "text", "sizes", "ids", "starts")}
        if len(docs) and len(answers):
            number = docs.column("_slice")[0].as_py()
            docs = _ordered(docs)
            ids = np.asarray(docs.column("_id"))
            shared = np.concatenate([
                np.frombuffer(blob, np.uint32).astype(np.uint64) | np.uint64(task << 32)
                for task, blob in zip(answers.column("task").to_pylist(), answers.column("keys").to_pylist())
            ])
            common = np.concatenate([np.frombuffer(blob, bool) for blob in answers.column("common").to_pylist()])
            by = np.argsort(shared)
            shared, common = shared[by], common[by]
            tasks, keys, owners, first, last, lead = _collect(docs, length, n)
            text = np.concatenate([part.data for part, _, _ in _parts(docs)])
            size = last - first + length

            # Documents are in order of their ids, so the first of equal pieces speaks for all.
            copy = (lead != np.arange(len(lead))) & (size == size[lead])
            copy[copy] = _same_text(text, first[copy], first[lead[copy]], size[copy])
            later = copy & (ids[owners] > ids[owners[lead]])
            gone = [_stretches(first[later], last[later], length)]
            copies = np.flatnonzero(copy & ~later)
            copies = np.stack([first[copies], first[lead[copies]], last[copies] - first[copies] + 1]).astype(np.int32)

            wanted = tasks.astype(np.uint64) << np.uint64(32) | keys
            at = np.minimum(np.searchsorted(shared, wanted), max(len(shared) - 1, 0))
            own = ~copy & (shared[at] == wanted if len(shared) else False)
            apart = own.copy()
            apart[own] = common[at[own]]
            own &= ~apart

            # Strings of common anchors; those that an earlier document of the slice has stay here.
            count = (last - first + 1)[apart]
            starts = np.repeat(first[apart] - (np.cumsum(count) - count), count) + np.arange(count.sum())
            holder = np.repeat(owners[apart], count)
            equal = _first_of_each(text, starts, length)
            later = ids[holder] > ids[holder[equal]]
            gone.append(_stretches(starts[later], starts[later], length))
            starts, holder = starts[~later], holder[~later]
            for stretches, pairs in zip(gone, (copies.tobytes(), b"")):
                if stretches or pairs:
                    settled = {"task": n + number, "_slice": number, "text": stretches, "sizes": b"", "ids": b"", "starts": pairs}
                    for name, value in settled.items():
                        out[name].append(value)

            tasks = np.append(tasks[own], _dealt(text, starts, length, n))
            order = np.argsort(tasks, kind="stable")
            sizes = np.append((last - first)[own] + length, np.full(len(starts), length))[order]
            tasks, owners, first = tasks[order], np.append(owners[own], holder)[order], np.append(first[own], starts)[order]
            to, begin = np.unique(tasks, return_index=True)
            for task, a, b in zip(to, begin, [*begin[1:], len(tasks)]):
                size = sizes[a:b]
                places = np.repeat(first[a:b] - (np.cumsum(size) - size), size) + np.arange(size.sum())
                out["task"].append(int(task))
                out["_slice"].append(number)
                out["text"].append(pa.compress(text[places].tobytes(), "zstd", asbytes=True))
                out["sizes"].append(size.astype(np.int32).tobytes())
                out["ids"].append(pa.compress(ids[owners[a:b]].tobytes(), "zstd", asbytes=True))
                out["starts"].append(first[a:b].astype(np.int32).tobytes())
        kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 4]
        return pa.table({name: pa.array(values, kind) for (name, values), kind in zip(out.items(), kinds)})

    return run


def _judge(length: int, n_tasks: int):
    """Stretches of each slice's bytes that strings from earlier documents cover.

    What a slice settled itself has a task number of its own and passes unchanged:
    such stretches, and for pieces of text that another one of the document speaks for,
    the first start of both and their number of strings.
    """

    def run(sent: pa.Table) -> pa.Table:
        if sent.column("task")[0].as_py() >= n_tasks:
            return sent.select(["_slice", "text", "starts"]).rename_columns(["_slice", "stretches", "copies"])
        rows = sent.to_pylist()
        sizes = [np.frombuffer(row["sizes"], np.int32).astype(np.int64) for row in rows]
        data = np.frombuffer(b"".join(pa.decompress(row["text"], int(size.sum()), "zstd", asbytes=True) for row, size in zip(rows, sizes)), np.uint8)
        ids = np.concatenate([np.frombuffer(pa.decompress(row["ids"], 8 * len(size), "zstd", asbytes=True), np.int64) for row, size in zip(rows, sizes)])
        begins = np.concatenate([np.frombuffer(row["starts"], np.int32) for row in rows]).astype(np.int64)
        owner = np.repeat(np.arange(len(rows)), [len(size) for size in sizes])
        size = np.concatenate(sizes)
        n = size - length + 1  # strings in each piece of text
        piece = np.repeat(np.arange(len(size)), n)
        offset = np.arange(len(piece)) - np.repeat(np.cumsum(n) - n, n)
        starts = (np.cumsum(size) - size)[piece] + offset
        members, classes = equal_strings(data, starts, length)
        covered = np.zeros(len(starts), bool)
        if len(members):
            least = np.full(classes.max() + 1, np.iinfo(np.int64).max)
            own = ids[piece[members]]
            np.minimum.at(least, classes, own)
            covered[members] = own > least[classes]
        at = np.flatnonzero(covered)
        new = np.ones(len(at), bool)
        new[1:] = (at[1:] != at[:-1] + 1) | (piece[at[1:]] != piece[at[:-1]])
        first = at[new]
        last = at[np.append(np.flatnonzero(new)[1:] - 1, len(at) - 1)] if len(at) else at
        low = (begins[piece[first]] + offset[first]).astype(np.int32)
        high = (begins[piece[last]] + offset[last] + length).astype(np.int32)
        cut = np.searchsorted(owner[piece[first]], np.arange(len(rows) + 1))
        stretches = [np.stack([low[a:b], high[a:b]]).tobytes() for a, b in zip(cut[:-1], cut[1:])]
        return pa.table({"_slice": sent.column("_slice"), "stretches": pa.array(stretches, pa.binary()), "copies": pa.array([b""] * len(rows), pa.binary())})

    return run


def _remove(schema: pa.Schema, length: int, characters: bool):
    def run(docs: pa.Table, covered: pa.Table) -> pa.Table:
        if not len(docs):
            return schema.empty_table()
        docs = _ordered(docs)
        parts = [part for part, _, _ in _parts(docs)]
        text = np.concatenate([part.data for part in parts])
        starts = np.append(0, np.cumsum(np.concatenate([part.lengths for part in parts])))
        depth = np.zeros(len(text) + 1, np.int32)
        for blob in covered.column("stretches").to_pylist():
            low, high = np.frombuffer(blob, np.int32).reshape(2, -1)
            np.add.at(depth, low, 1)
            np.add.at(depth, high - length + 1, -1)
        repeats = np.cumsum(depth[:-1]) > 0  # places where a string from an earlier document starts
        for blob in covered.column("copies").to_pylist():
            own, equal, count = np.frombuffer(blob, np.int32).reshape(3, -1).astype(np.int64)
            offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            repeats[np.repeat(own, count) + offset] = repeats[np.repeat(equal, count) + offset]
        count = np.append(0, np.cumsum(repeats, dtype=np.int32))
        gone = count[1:] > count[np.maximum(np.arange(1, len(count)) - length, 0)]
        if characters and len(text):
            first = (text & 0xC0) != 0x80
            gone = np.logical_or.reduceat(gone, np.flatnonzero(first))[np.cumsum(first, dtype=np.int32) - 1]
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        inner = starts[:-1][np.diff(starts) > 0]
        begins[inner] = gone[inner]
        removed, spans = (np.append(0, np.cumsum(marked, dtype=np.int32)) for marked in (gone, begins))
        left = text[~gone].tobytes()
        kept_at = starts - removed[starts]
        added = {
            "n_bytes": np.diff(starts), "n_removed": np.diff(removed[starts]), "n_spans": np.diff(spans[starts]),
            "kept": pa.array([left[a:b] for a, b in zip(kept_at[:-1], kept_at[1:])], pa.binary()),
        }
        for name, values in added.items():
            docs = docs.append_column(name, values if name == "kept" else pa.array(values, pa.int64()))
        return docs.select(schema.names).cast(schema)

    return run


def remove_repeats(
    docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text", characters: bool = False
) -> DataFrame:
    """All columns of ``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` (runs
    removed) and ``kept`` (the bytes that stay).  Columns of those names are replaced.

    With ``characters``, a character that a cut splits goes whole.
    """
    added = ("n_bytes", "n_removed", "n_spans", "kept")
    docs = docs.drop(*added)
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n, tasks = math.ceil(total / SLICE) or 1, math.ceil(total / COMPARED) or 1
    order = F.xxhash64(F.col(id_col), F.col(text_col))
    helped = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("_id"), order.alias("_order"),
        F.coalesce(F.col(text_col), F.lit("")).alias("_text"), F.pmod(order, F.lit(n)).alias("_slice"),
        F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != text_col]).alias("_others"),
    )
    # A bucketed table: what a slice learns is joined to its texts without moving them again.
    table = f"passages_{uuid.uuid4().hex}"
    buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 100_000)
    helped.repartition(buckets, "_slice").write.bucketBy(buckets, "_slice").option("compression", "zstd").option(
        "path", fresh_folder(spark, "passages")
    ).saveAsTable(table)
    texts = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # forgets the name; the files stay, and the plan knows them
    needed = texts.select("_id", "_order", "_text", "_slice")

    asked = needed.groupBy("_slice").applyInArrow(_ask(length, tasks), "task long, _slice long, keys binary")
    answers = asked.groupBy("task").applyInArrow(_answer(MANY), "task long, _slice long, keys binary, common binary")
    sent = needed.groupBy("_slice").cogroup(answers.groupBy("_slice")).applyInArrow(
        _send(length, tasks), "task long, _slice long, text binary, sizes binary, ids binary, starts binary"
    )
    covered = sent.groupBy("task").applyInArrow(_judge(length, tasks), "_slice long, stretches binary, copies binary")
    schema = StructType(list(texts.drop("_id", "_order", "_slice").schema.fields))
    for name in added:
        schema = schema.add(name, BinaryType() if name == "kept" else LongType())
    result = texts.groupBy("_slice").cogroup(covered.groupBy("_slice")).applyInArrow(
        _remove(to_arrow_schema(schema), length, characters), schema
    )
    given = [(F.col("_text") if name == text_col else F.col("_others")[name]).alias(name) for name in docs.columns]
    return result.select(*given, *added)

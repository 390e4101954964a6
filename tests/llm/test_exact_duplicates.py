"""The digest index against a plain grouping, over several calls.  All texts are made up."""

from __future__ import annotations

import hashlib
import re

from routegraph.llm.digests import DigestIndex

ROWS = [(7, "a  b"), (3, "a\tb"), (9, "a b "), (4, None), (5, ""), (6, " \n"), (8, "é x"), (8, "é x"), (None, "a b"), (1, "x" * 200_000)]


def _digest(text):
    return hashlib.sha256(re.sub("[\x20\x09-\x0d]+", " ", text or "").encode()).hexdigest()


def test_one_of_equal_texts_stays(spark):
    docs = spark.createDataFrame([(*row, "clash") for row in ROWS + [(20 + i, "often") for i in range(50)]], "doc_id long, text string, digest string")
    found = [tuple(r) for r in DigestIndex.fresh(spark).add(docs).collect()]
    assert len(found) == docs.count()
    groups = {}
    for row in docs.collect():
        groups.setdefault(_digest(row.text), []).append(row.doc_id)
    for digest, ids in groups.items():
        least = min(i for i in ids if i is not None)
        own = [r for r in found if r[4] == digest]
        assert sorted(r[0] or 0 for r in own) == sorted(i or 0 for i in ids)
        assert {r[1:3] for r in own} == {(least, len(ids))}
        assert [r[0] for r in own if r[3]] == [least]


def test_later_texts_are_set_against_the_index(spark):
    index = DigestIndex.fresh(spark)
    docs = "doc_id long, text string"
    assert index.add(spark.createDataFrame([], docs)).count() == 0
    index.add(spark.createDataFrame([(5, "one"), (6, "two")], docs))
    later = index.add(spark.createDataFrame([(1, "one"), (2, "three"), (3, "three")], docs)).select("doc_id", "keep_id", "group_size", "kept")
    assert sorted(map(tuple, later.collect())) == [(1, 5, 1, False), (2, 2, 2, True), (3, 2, 2, False)]
    assert sorted(r.keep_id for r in spark.table(index.name).collect()) == [2, 5, 6]

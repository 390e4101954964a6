"""Grouping of spellings against comparing all words.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from routegraph.llm import spellings


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _texts():
    rng = random.Random(8)
    words = ["".join(rng.choices("aabé", k=rng.randint(1, 9))) for _ in range(150)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(150)], k=200)) for _ in range(30)]
    return texts + ["AAbÉ, aabÉ×1aabÉ日aab", "z" * 3000 + " " + "z" * 3001, None, "", "12 345", texts[0], texts[0]]


@pytest.mark.parametrize("group", [50_000, 10])
def test_spellings_equal_comparing_all(spark, monkeypatch, group):
    monkeypatch.setattr(spellings, "GROUP", group)
    texts = _texts()
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= 1 and len(w) >= 2}
    near = {w: sorted((v for v in counts if v != w and _near(v, w)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: near[w][0] if near[w] and counts[near[w][0]] >= 3 * counts[w] else None for w in counts}

    def root(word):
        return root(form[word]) if form[word] else word

    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(3)
    found = spellings.group_spellings(docs, min_length=2, min_count=1, ratio=3)
    assert {tuple(r) for r in found.collect()} == {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_small_indexes_find_the_same(monkeypatch):
    words = sorted({"abcd" + "".join(random.Random(i).choices("xyz", k=4 + i % 2)) for i in range(200)})
    columns = {"size": [8] * len(words), "side": [0] * len(words), "half": ["abcd"] * len(words), "part": [0] * len(words)}
    table = pa.table({**columns, "word": words, "n": range(len(words)), "asks": [True] * len(words)})
    whole = spellings._nearest(table).to_pylist()
    monkeypatch.setattr(spellings, "BLOCK", 7)
    assert spellings._nearest(table).to_pylist() == whole and len(whole) > 50


def test_no_texts_have_no_words(spark):
    assert spellings.group_spellings(spark.createDataFrame([], "text string")).count() == 0
    assert spellings.group_spellings(spark.createDataFrame([(None,)], "text string")).count() == 0

"""Phrase mining against counting all phrases.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from routegraph.llm import phrases

DOCS = "phrase long, text string, lang string"


def _texts():
    rng = random.Random(5)
    words = ["the", "The", "red", "fox", "é", "ran", "x-y", "home", "\x0b", "a"]
    texts = [" ".join(rng.choices(words, [9, 3, 3, 3, 1, 1, 1, 1, 1, 1], k=rng.randint(0, 60))) for _ in range(80)]
    return texts + ["red fox ran home. " * 9, "one long text " * 20_000, None, "", " ,; ", "lone", texts[0], texts[0]]


def _brute_force(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    expected = set()
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in found.items():
            for part in {p[i : i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}:
                longer[part] = max(longer[part], a)
        scored = []
        for p, a in found.items():
            if 100 * longer[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            expected.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return expected


@pytest.mark.parametrize("shards, slots", [(3, 2**23), (2, 4)])  # with four slots nearly all phrases share one
def test_collocations_equal_counting_all(spark, shards, slots):
    rows = [(i, text, (None, "en", "fr")[i % 3]) for i, text in enumerate(_texts())]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    found = phrases.collocations(docs, least=6, top=40, shards=shards, slots=slots)
    assert {tuple(r) for r in found.collect()} == _brute_force(rows, 6, 40)


def test_no_texts_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([(1, None, None)], DOCS)).count() == 0
    assert phrases.collocations(spark.createDataFrame([], DOCS)).count() == 0

"""Operators on texts, pages and vectors: brute force, round trips and odd rows.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
from pathlib import Path

import numpy as np
import pytest
import sentencepiece

from routegraph.llm import language, licenses, mixing, neardup, passages, pieces, quality, vectors
from routegraph.llm.components import components

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ter", "un") for b in ("", "ra", "so", "vel") for c in ("n", "st", "e", "")]
DOCS = "doc_id long, text string, source string, lang string, size string, id long"


def _texts(n=60, seed=3):
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(5, 90))) for _ in range(n)]
    for i in range(0, n, 5):
        words = texts[i].split()
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
        texts.append("Start. " + texts[i][10:200] + " end")
    return texts + [None, "", " \n", "a", "two words", texts[0], texts[1], "é" * 70 + "ü", "x" * 300, "日本 語\0 tail"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 4}" if i % 9 else None, "en", "clash", 7) for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, (None, "ka lo mi ter un", None, None, None, None), rows[2]], DOCS)


@pytest.fixture(scope="module")
def model():
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_equal_the_library(spark, docs, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = pieces.encode_texts(docs, model)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in encoded.collect():
        assert row.ids == [*library.encode(texts[row.doc_id]), library.eos_id()]
    assert {r.doc_id: r.text for r in pieces.decode_ids(encoded, model).collect()} == texts
    assert pieces.round_trip(docs.limit(0), model).count() == 0


def test_pieces_of_random_texts_and_ids(model):
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceCoder(model)
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices("aethn s.\n▁01é漢", k=rng.randint(0, 40)))
        assert own.encode(text) == library.encode(text)
        ids = [rng.randrange(32000) if rng.random() < 0.5 else rng.randrange(3, 259) for _ in range(6)]
        assert own.decode(ids) == library.decode(ids)


def _vectors(n=150, d=9):
    rng = np.random.default_rng(4)
    rows = rng.standard_normal((n, d))
    rows[20:40] = rows[3] + rng.standard_normal((20, d)) * 0.15
    rows[41] = rows[40] * 3
    return rows


ODD_VECTORS = [(900, None), (901, [1.0, None]), (902, [math.nan, 1.0]), (903, [math.inf]), (None, [1.0, 2.0]), (904, [0.0, 0.0])]


@pytest.fixture(scope="module")
def embeddings(spark):
    rows = [(i, v.tolist()) for i, v in enumerate(_vectors())]
    return spark.createDataFrame([*rows, rows[5], *ODD_VECTORS], "vec_id long, embedding array<double>")


def test_top_scores_equal_brute_force(spark, embeddings, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 40)
    whole = np.vstack([np.floor(_vectors() * 64), np.zeros(9)]).astype(int)
    ids = [*range(150), 904]
    expected = []
    for q in (i for i, own in enumerate(ids) if own % 20 == 0):
        scores = sorted((-int(whole[q] @ whole[i]), own) for i, own in enumerate(ids) if i != q)[:7]
        expected += [(ids[q], rank, own, -score) for rank, (score, own) in enumerate(scores, 1)]
    assert sorted(tuple(r) for r in vectors.top_scores(embeddings, k=7).collect()) == sorted(expected)
    assert vectors.top_scores(embeddings.limit(0)).count() == 0


def test_top_scores_find_blocks_in_other_partitions(spark, embeddings, monkeypatch):
    whole = sorted(tuple(r) for r in vectors.top_scores(embeddings).collect())
    monkeypatch.setattr(vectors, "BLOCK", 20)
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 3)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert sorted(tuple(r) for r in vectors.top_scores(embeddings).collect()) == whole and len(whole) == 8 * 20
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_linked_vectors_equal_brute_force(spark, embeddings, monkeypatch):
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 40)
    unit = _vectors() / np.linalg.norm(_vectors(), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    found = {r.vec_id: r for r in vectors.link_vectors(embeddings).collect()}
    assert [found[i].n_links for i in range(150)] == (near.sum(axis=1) - 1).tolist()
    assert found[30].component_id == 3 and found[41].component_id == 40 and not found[41].kept
    assert all(found[i].kept and found[i].n_links == 0 for i in range(900, 905))
    assert vectors.link_vectors(embeddings.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 400)], "a long, b long").repartition(7)
    found = {r.id: r.component for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(201)}, 400: 400, 500: 400}


def _shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def test_near_duplicates_equal_brute_force(spark, docs, monkeypatch):
    monkeypatch.setattr(neardup, "CHUNK", 3)
    rows = [(r.doc_id, _shingles(r.text, 4)) for r in docs.where("doc_id is not null").distinct().collect()]
    component = {i: i for i, _ in rows}
    links = [(i, j) for i, a in rows for j, b in rows if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    for _ in rows:
        for i, j in links:
            component[i] = component[j] = min(component[i], component[j])
    found = {r.doc_id: r for r in neardup.near_duplicates(docs, width=4).collect()}
    assert {i: found[i].component_id for i, _ in rows} == component
    assert {i: found[i].n_shingles for i, _ in rows} == {i: len(s) for i, s in rows}
    assert found[None].kept and found[None].component_id is None
    assert neardup.near_duplicates(docs.limit(0)).count() == 0


def _check_removed_passages(docs):
    rows = docs.where("doc_id is not null").distinct().collect()
    first = {}
    for row in sorted(rows, key=lambda r: r.doc_id):
        data = (row.text or "").encode()
        for i in range(len(data) - 49):
            first.setdefault(data[i : i + 50], row.doc_id)
    found = {r.doc_id: r for r in passages.remove_repeats(docs).collect()}
    for row in rows:
        data, gone = (row.text or "").encode(), set()
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < row.doc_id:
                gone.update(range(i, i + 50))
        assert found[row.doc_id].kept == bytes(b for i, b in enumerate(data) if i not in gone)
        assert found[row.doc_id].n_removed == len(gone)
        assert found[row.doc_id].n_spans == sum(i - 1 not in gone for i in gone)
    return found


def test_removed_passages_equal_brute_force(spark, docs):
    found = _check_removed_passages(docs)
    assert found[0].source == docs.where("doc_id = 0").first().source
    assert passages.remove_repeats(docs.limit(0)).count() == 0


def test_a_common_passage_does_not_meet_in_one_task(spark, monkeypatch):
    rng = random.Random(5)
    passage = "".join(rng.choices("abcdefgh", k=70)) + "z" * 60
    texts = ["".join([*rng.choices("ijklmnop", k=400), passage, *rng.choices("ijklmnop", k=500)]) for _ in range(1000)]
    texts[7:7] = ["z" * 300, passage * 3, "z" * 200 + passage]
    judge = passages._judge

    def bounded(*args):
        def run(sent):
            assert sum(np.frombuffer(size, np.int32).sum() for size in sent.column("sizes").to_pylist()) < 60_000
            return judge(*args)(sent)

        return run

    monkeypatch.setattr(passages, "_judge", bounded)
    for name, value in (("SLICE", 6000), ("COMPARED", 6000), ("MANY", 64)):
        monkeypatch.setattr(passages, name, value)
    _check_removed_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def test_mix_meets_its_targets(spark, docs):
    rows = mixing.mix_sources(docs.where("doc_id is not null").distinct()).collect()
    taken, target = {}, {}
    for row in rows:
        assert row.taken <= 3 * row.size and (row.size or not row.taken)
        taken[row.sources[0]] = taken.get(row.sources[0], 0) + row.taken
        target[row.sources[0]] = row.target
    assert all(abs(taken[s] - target[s]) <= 45 for s in taken)
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_long_documents_do_not_keep_a_source_from_its_target(spark):
    """Made-up texts: a few very long ones among short ones, also twice the same."""
    sizes = [3000, 2000, 900] + [70, 40, 40, 13, 7, 5, 3, 2, 1, 1] * 8
    rows = [(i, "w " * size, source) for source in "abc" for i, size in enumerate(sizes)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in "abc":
        own = [r for r in mixed if r.sources == [source]]
        assert len(own) == len(sizes) and abs(sum(r.taken for r in own) - own[0].target) <= 1


def test_shares_and_flow():
    assert mixing.capped_shares([100, 10, 100], [1, 2, 3], 3) == pytest.approx([45, 30, 135])
    # The shared pattern serves the second source, which has little of its own.
    assert mixing.route([100, 10, 60], [[0], [1], [0, 1]], [100, 70], 3) == [100, 10, 60]
    assert mixing.route([10], [[0]], [100], 3) == [30]


def test_licenses(spark):
    texts = [
        licenses._MIT.upper().replace(",", " ,"), "Copyright (c) 2020 Someone\n\n" + licenses._MIT, "Some text\n  licensed under the APACHE Licence, version 2.0\nmore",
        "Copyright 2020 Someone", None, "", "nothing known",
    ]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(0, texts[0]), (None, texts[0])], "doc_id long, text string")
    found = sorted(((r.doc_id, r.license, r.notices) for r in licenses.scan_licenses(docs).collect()), key=str)
    expected = [(0, "MIT", []), (0, "MIT", []), (1, "MIT", []), (2, None, ["Apache-2.0"]), *((i, None, []) for i in range(3, 7)), (None, "MIT", [])]
    assert found == sorted(expected, key=str)
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_text_after_a_copyright_statement_stays(spark):
    mit = " ".join(licenses._MIT.split())
    texts = [
        "Copyright (c) 2020 Jane Doe. Released under the MIT License.", f"Copyright 2019-2021 J. Doe, Foo Inc. All rights reserved. {mit}",
        f"© 2020 Jane Doe {mit}", f"Copyright (c) 2020 Foo, Inc. <https://foo.org/>\n{mit}", "Copyright (c) 2020 Jane Doe. All rights reserved.",
    ]
    found = {r.doc_id: r.license for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[i] for i in range(5)] == ["MIT", "MIT", "MIT", "MIT", None]


def test_standard_licenses_and_wrapped_notices(spark):
    folder = Path(licenses.__file__).with_name("known_licenses")
    names = ["Apache-2.0", "BSD-3-Clause", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0"]
    notice = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# More text."""
    texts = [*((folder / f"{name}.txt").read_text() for name in names), notice, "Some text.\nThis project is licensed under the BSD 3-Clause License."]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[i].license for i in range(7)] == [*names, None, None]
    assert (found[5].notices, found[6].notices) == (["GPL-3.0-or-later"], ["BSD-3-Clause"])


def test_language_and_quality_on_held_out_texts(spark):
    rng = random.Random(9)
    kinds = {"xa": ["olta", "brin", "sedo", "ulka"], "xb": ["mifen", "tarro", "quix", "wemp"]}
    rows = [(i, " ".join(rng.choices(kinds[k], k=20)), k, int(k == "xa")) for i in range(120) for k in [rng.choice(["xa", "xb"])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    odd = spark.createDataFrame([(900, None, None, None), (901, "12 %", None, None), (902, "", None, None), (903, "z", None, None)], docs.schema)
    learned = language.fit_languages(docs.where("doc_id < 80"))
    found = {r.doc_id: r for r in language.identify_languages(docs.union(odd), learned).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang, _ in rows if i >= 80)
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3 and found[903].lang_pred in kinds
    far = docs.where("doc_id >= 80").union(spark.createDataFrame([(904, "gypsy hobby jazzy foggy", None, None)], docs.schema))
    near = {r.doc_id: r.lang_pred for r in language.identify_languages(far, learned, farthest=0.6).collect()}
    assert near.pop(904) == "und" and all(near[i] == found[i].lang_pred for i in near)
    scorer = quality.fit_quality(docs, docs.where("doc_id < 80"))
    scores = {r.doc_id: r.score for r in quality.score_quality(docs.union(odd), scorer).collect()}
    assert all((scores[i] >= 0.5) == good for i, _, _, good in rows if i >= 80)
    assert all(0 <= score <= 1 for score in scores.values())
    assert {r.score for r in quality.score_quality(odd, quality.fit_quality(docs.limit(0), docs.limit(0))).collect()} == {0.5}
    assert {r.lang_pred for r in language.identify_languages(docs, language.fit_languages(docs.limit(0))).collect()} == {"und"}

"""The stages from raw documents to token ids, on a few made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, score double, times int, others string, `_id` long"
OTHERS = ("kept", 0.25, 7, "others", 9)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeéo", k=rng.randint(2, 8))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(40)]
    shared = "ä" * 3 + " ".join(rng.choices(words, k=30)) + "�"
    texts += [texts[0], texts[1] + " more", texts[20] + shared, texts[21] + " own words " + shared, None, "", " \n", " ".join(rng.choices(words, k=30_000))]
    rows = [(i, text, None if i % 7 else "en", None if i % 5 else f"s{i % 2}", 1, *OTHERS) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], COLUMNS)


@pytest.fixture(scope="module")
def base(spark, docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 10 > 0), 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def _others_unchanged(found):
    return {tuple(row[5:]) for row in found} <= {OTHERS}


@pytest.mark.parametrize("name, stage", pipeline.STAGES[:-1])
def test_stages_keep_all_columns(spark, docs, base, name, stage):
    found = stage(spark, docs, base)
    assert found.columns == docs.columns
    assert _others_unchanged(found.collect())
    assert stage(spark, docs.limit(0), base).count() == 0


def test_copies_go(spark, docs, base):
    left = sorted(r.doc_id for r in pipeline.keep_one_of_each(spark, docs, base).collect())
    assert left == sorted([*(i for i in range(48) if i not in (40, 41)), 3])


def test_cut_passages_leave_whole_characters(spark, docs, base):
    given = {r.doc_id: r.text or "" for r in docs.collect()}
    found = {r.doc_id: r for r in pipeline.cut_passages(spark, docs, base).collect()}
    assert found[43].text.strip("ä") == " own words " and found[42].text == given[42][len(given[20]) :]
    assert found[40].text == "" and found[44].text == "" and found[47].text == given[47]
    assert all(r.n_chars == len(r.text) for r in found.values())


def test_mix_repeats_documents(spark, docs, base):
    found = pipeline.mix(spark, docs, base).collect()
    assert found and all(r.text and r.text.strip() for r in found)
    assert max(sum(r.doc_id == i for r in found) for i in range(48) if i != 3) <= 3


def test_whole_run_encodes_what_is_left(spark, base):
    found = pipeline.run(spark, base).collect()
    assert found and all(r.n_tokens == len(r.ids) for r in found)

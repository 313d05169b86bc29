"""Every stage of the corpus pipeline on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, found string, mix_path int"
STOCK = {"en": "the of and water house with people over many river", "de": "der und das nicht wasser haus mit vielen über fluss"}


def _prose(seed, lang, words=40):
    return " ".join(random.Random(seed).choices(STOCK[lang].split(), k=words))


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, len(t or ""), 1, "x", 2) for i, t, lang, source in rows], SCHEMA)


def _texts(df):
    return sorted((r.text or "") for r in df.collect())


@pytest.mark.parametrize("name, stage", pipeline.STAGES[:-1])
def test_stages_keep_the_columns_and_take_empty_tables(spark, name, stage):
    docs = _docs(spark, [(1, _prose(1, "en"), "en", "a"), (2, _prose(2, "de"), "de", None)])
    assert stage(spark, docs, "").columns == docs.columns
    assert stage(spark, docs.limit(0), "").count() == 0


def test_language_stage_drops_texts_without_letters_only(spark):
    rows = [(i, _prose(i, lang), lang, "a") for i, lang in enumerate(["en", "de"] * 20)]
    odd = [(None, _prose(99, "de"), None, None), (1, _prose(98, "en"), "de", "a"), (5, None, "en", "a"), (6, "12 34", "en", "a")]
    kept = pipeline.keep_known_language(spark, _docs(spark, rows + odd), "").collect()
    assert len(kept) == len(rows) + 2
    assert {r.text: r.lang for r in kept}[_prose(99, "de")] == "de"


@pytest.mark.parametrize("stage", [pipeline.drop_exact_duplicates, pipeline.drop_near_duplicates])
def test_duplicate_stages_lose_no_text(spark, stage):
    texts = [_prose(i, "en") for i in range(4)]
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[2]), (7, texts[0]), (None, texts[3]), (3, texts[3]), (4, "")]
    docs = _docs(spark, [(i, t, "en", "a") for i, t in rows])
    assert _texts(stage(spark, docs, "")) == sorted([*texts, ""])


def test_near_duplicate_stage_keeps_one_of_each_group(spark):
    words = [f"word{i}" for i in range(100)]
    copies = [" ".join([*words[:99], f"end{i}"]) for i in range(5)]
    kept = _texts(pipeline.drop_near_duplicates(spark, _docs(spark, [(9, t, "en", "a") for t in [*copies, "alone"]]), ""))
    assert len(kept) == 2 and "alone" in kept


def test_mixing_stage_uses_every_document(spark):
    rows = [(i % 3 or None, _prose(i, "en"), "en", "big" if i < 25 else "small") for i in range(30)]
    mixed = pipeline.mix_sources(spark, _docs(spark, rows), "")
    assert set(_texts(mixed)) == {t for _, t, _, _ in rows}


def test_packing_stage_places_all_tokens(spark):
    packed = pipeline.pack_sequences(spark, _docs(spark, [(None, None, None, None), (1, "a b", "en", "a"), (1, "c " * 3000, "en", "a")]), "")
    assert packed.where("length > 2048 or offset + length > 2048").count() == 0 and packed.count() >= 4

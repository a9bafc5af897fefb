"""Stages of the corpus pipeline on small made-up rows."""

import random

import pytest

from corpus_pipeline import STAGES, keep_known_languages, keep_one_of_each, mix_to_weights

SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture
def unlabelled(spark):
    """Documents of which none has a language."""
    texts = ["Stones in the river.", "12 34", None, "Letters from the harbour."]
    return spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], SCHEMA)


def test_texts_stay_when_no_language_can_be_learned(spark, unlabelled):
    kept = keep_known_languages(spark, unlabelled, "")
    assert sorted(x.doc_id for x in kept.collect()) == [0, 3]


def prose(seed, n=60):
    r = random.Random(seed)
    return " ".join(r.choice("stone river winter garden paper".split()) + str(r.randrange(50)) for _ in range(n))


@pytest.fixture
def clashing(spark):
    """Different texts under one id or none; one of them is a copy of another document but for its last word."""
    texts = [(1, prose(1)), (5, prose(1) + " end"), (5, prose(2)), (5, prose(3)), (None, prose(4)), (None, prose(5))]
    return spark.createDataFrame([(i, t, "en", "s") for i, t in [*texts, texts[3], texts[5]]], SCHEMA)


def test_null_and_repeated_ids_lose_no_document(spark, clashing):
    kept = keep_one_of_each(spark, clashing, "")
    assert sorted(x.text for x in kept.collect()) == sorted(prose(i) for i in range(1, 6))
    # One source may take each word up to one and a half times, so every document is taken at least once.
    assert {x.text for x in mix_to_weights(spark, kept, "").collect()} == {prose(i) for i in range(1, 6)}


def test_every_stage_takes_null_ids(spark, clashing):
    for _, stage in STAGES:
        clashing = stage(spark, clashing, "")
    assert {x.doc_id for x in clashing.collect()} == {1, 5, None}

"""Language codes on small texts of made-up words."""

import random

import numpy as np
import pytest

from bizlens.llm import language

SYLLABLES = {"aa": ["ka", "ri", "to"], "bb": ["sch", "ung", "ei"], "cc": ["ión", "lla", "que"], "dd": ["ère", "oux", "è"], "ee": ["ży", "ów", "ł"]}


def words(lang: str, count: int, rng: random.Random) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    return [(i, words(lang, rng.randrange(2, 40), rng), lang, "taken", 0.5) for i, lang in enumerate(list(SYLLABLES) * 30)]


SCHEMA = "doc_id long, text string, lang string, lang_pred string, score double"


@pytest.mark.parametrize("count", range(2, 20))
def test_codewords_differ_in_half_of_the_bits(count):
    codes = language.codewords(count)
    apart = (codes[:, None] != codes).sum(axis=2)
    assert (apart[~np.eye(count, dtype=bool)] == (codes.shape[1] + 1) // 2).all()


def test_unseen_texts_get_their_language(spark, rows):
    model = language.train_languages(spark.createDataFrame(rows, SCHEMA))
    rng = random.Random(4)
    unseen = [(i, words(lang, 5, rng), lang, "x", 0.0) for i, lang in enumerate(list(SYLLABLES) * 10)]
    got = {r["id"]: r for r in language.identify_languages(spark.createDataFrame(unseen, SCHEMA), model).collect()}
    assert [got[i]["lang_pred"] for i, *_ in unseen] == [r[2] for r in unseen]
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_a_wrong_bit_is_corrected(spark, rows):
    model = language.train_languages(spark.createDataFrame(rows, SCHEMA))
    texts = language.pa.array([r[1] for r in rows])
    for bit in range(model.weights.shape[1]):
        weights = model.weights.copy()
        weights[:, bit] *= -1
        broken = language.LanguageModel(model.languages, model.codes, weights, model.worth)
        assert (broken.decode(texts)[0] == model.decode(texts)[0]).mean() > 0.95


def test_a_mixed_text_is_flagged(spark, rows):
    model = language.train_languages(spark.createDataFrame([r for r in rows if r[2] in ("aa", "bb")], SCHEMA))
    place, _, doubtful = model.decode(language.pa.array(["karito torika " * 5, "karito torika schungei ungeisch " * 5]))
    assert model.languages[place[0]] == "aa" and doubtful.tolist() == [False, True]


def test_odd_texts_and_repeats(spark, rows):
    model = language.train_languages(spark.createDataFrame(rows + [(900, None, "aa", "", 0.0), (901, "karito", None, "", 0.0)], SCHEMA))
    odd = [(1, None, "aa", "", 0.0), (2, "", None, "", 0.0), (3, "12 !? 34", "bb", "", 0.0), (4, "karito " * 200_000, "aa", "", 0.0),
           (4, "karito " * 200_000, "aa", "", 0.0), (None, "Ка", "aa", "", 0.0)]
    got = sorted((r["id"] or 0, r["lang_pred"]) for r in language.identify_languages(spark.createDataFrame(odd, SCHEMA), model).collect())
    assert got[1:] == [(1, "und"), (2, "und"), (3, "und"), (4, "aa"), (4, "aa")] and got[0][1] in model.languages


def test_nothing_or_one_language_learned(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    none = language.train_languages(docs.where("false"))
    assert {r["lang_pred"] for r in language.identify_languages(docs, none).collect()} == {"und"}
    one = language.train_languages(docs.where("lang = 'cc'"))
    assert {r["lang_pred"] for r in language.identify_languages(docs, one).collect()} == {"cc"}
    assert language.identify_languages(docs.where("false"), one).count() == 0


def test_held_out_documents_are_recognized(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    got = language.document_languages(spark, sf001).join(docs, "doc_id").where("held_out and lang is not null and lang_pred <> 'und'")
    right = [r["lang"] == r["lang_pred"] for r in got.collect()]
    assert len(right) > 150 and np.mean(right) >= 0.98

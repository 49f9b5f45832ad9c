"""Language mixtures on languages that the test makes up from syllables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sensorlake.llm import languages
from sensorlake.llm.jobs import document_languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "ren"], "bb": ["schü", "er", "ung", "ach", "tz"], "cc": ["ци", "на", "ро", "вет"]}
SCHEMA = "doc_id long, text string, lang string, of int"


def prose(draw: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    draw = random.Random(1)
    rows = [(i, prose(draw, lang, 60), lang, 0) for i, lang in enumerate(["aa", "bb", "cc"] * 30)]
    rows += [(900, None, "dd", 0), (901, "text without a language", None, 0)]
    return languages.fit_languages(spark.createDataFrame(rows, SCHEMA).repartition(3))


def found(spark, model, texts):
    docs = spark.createDataFrame([(i, t, "zz", 0) for i, t in enumerate(texts)], SCHEMA).repartition(2)
    return {r.doc_id: [(x.lang, x.share) for x in r.languages] for r in languages.identify_languages(docs, model).collect()}


def test_single_and_mixed_texts(spark, model):
    assert model.names == ["aa", "bb", "cc"]  # a language without any text isn't learned
    draw = random.Random(2)
    texts = [prose(draw, lang, 40) for lang in model.names]
    texts += [prose(draw, "aa", 150) + ".\n" + prose(draw, "cc", 50), prose(draw, "bb", 30_000), texts[0].upper() + " 12!"]
    got = found(spark, model, texts)
    assert [[lang for lang, _ in got[i]] for i in range(6)] == [["aa"], ["bb"], ["cc"], ["aa", "cc"], ["bb"], ["aa"]]
    letters = [sum(map(str.isalpha, part)) for part in texts[3].split("\n")]
    assert got[3][0][1] == pytest.approx(letters[0] / sum(letters), abs=0.05)
    assert all(0 < share <= 1 for rows in got.values() for _, share in rows)


def test_texts_without_letters(spark, model):
    got = found(spark, model, [None, "", " \n", "12 + 3 = 15 !", "ka", "日本"])
    assert [got[i] for i in range(4)] == [[]] * 4
    assert got[4][0][0] == "aa" and got[4][0][1] < 0.7 and got[5][0][1] < 0.7
    assert found(spark, languages.LanguageModel([], model.likelihoods[:0]), ["ka"]) == {0: []}
    empty = spark.createDataFrame([], SCHEMA)
    assert languages.fit_languages(empty).names == [] and languages.identify_languages(empty, model).count() == 0


def test_held_out_documents_are_recognised(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text")
    rows = document_languages(spark, sf001).join(docs, "doc_id").filter("held_out")
    right, n = rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right >= 0.97

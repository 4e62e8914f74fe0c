import random

import pytest
from pyspark.sql import functions as F

from plotwise.llm import languages


@pytest.fixture(scope="module")
def model(spark, tables_mid):
    docs = spark.read.parquet(f"{tables_mid}/documents.parquet")
    return languages.fit_language_model(docs.where("doc_id % 4 != 2"))


def test_held_out_documents_get_their_language(spark, tables_mid, model):
    docs = spark.read.parquet(f"{tables_mid}/documents.parquet").where("doc_id % 4 = 2 and n_chars > 40")
    right = docs.select((languages.language_of(model, F.col("text"))["lang"] == F.col("lang")).cast("int").alias("right"))
    assert right.agg(F.avg("right")).first()[0] > 0.97


def test_a_text_in_two_languages_is_a_mixture(spark, tables_mid, model):
    docs = spark.read.parquet(f"{tables_mid}/documents.parquet").where("n_chars > 1500").select("lang", "text").collect()
    texts = {r.lang: r.text[:1500] for r in docs}
    assert set(languages.infer_mixture(model, texts["en"])) == {"en"}
    both = languages.infer_mixture(model, texts["en"] + " " + texts["de"])
    assert set(both) == {"en", "de"} and min(both.values()) > 0.3
    assert sum(both.values()) == pytest.approx(1)


def test_odd_texts(odd_docs, no_docs, model):
    found = {r.doc_id: r.l for r in odd_docs.select("doc_id", languages.language_of(model, F.col("text")).alias("l")).collect()}
    assert {i: found[i].lang for i in (100, 101, 102, 104)} == dict.fromkeys((100, 101, 102, 104), "und")
    assert found[103].lang in model.names and found[105].score > 0
    kept = languages.keep_known_languages(odd_docs, model)
    assert kept.columns == odd_docs.columns and not {100, 101, 102, 104} & {r.doc_id for r in kept.collect()}
    assert languages.keep_known_languages(no_docs, model).count() == 0


def test_without_labels_nothing_is_determined(odd_docs, no_docs):
    model = languages.fit_language_model(no_docs)
    assert {r.l.lang for r in odd_docs.select(languages.language_of(model, F.col("text")).alias("l")).collect()} == {"und"}


def test_trigrams_cover_the_whole_text():
    text = "".join(random.Random(2).choices("abc ", k=500_000))
    assert languages.trigrams(text)[1].sum() == sum(c != " " for c in text)

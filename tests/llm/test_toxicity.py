import pytest
from pyspark.sql import functions as F

from plotwise.llm import toxicity
from plotwise.llm.toxicity import Lexicon, density, fold, matches

LEXICON = Lexicon({" idiot ": 5.0, " mor": 4.0}, (" morning ", " no idiot "))


def weights(text):
    folded = fold(text)
    return [w for _, _, w in matches(LEXICON.automaton(), folded)]


def test_disguised_terms_are_found_and_exceptions_are_not():
    assert weights("You IDIOT, you 1d10t!") == [5.0, 5.0]
    assert weights("іdіоt, idi​ot") == [5.0, 5.0]  # Cyrillic letters; a hidden space
    assert weights("good morning, no idiot here; idiots") == []
    assert weights("a moron this morning") == [4.0]
    assert Lexicon().automaton() is not None and matches(Lexicon().automaton(), fold("x")) == []


def test_longer_texts_need_more():
    short, long = fold("what an idiot"), fold("what an idiot " + "word " * 5000)
    found = matches(LEXICON.automaton(), short)
    assert density(found, short) > 3 * density(matches(LEXICON.automaton(), long), long) > 0


@pytest.fixture(scope="module")
def labelled(spark, tables_mid):
    return [spark.read.parquet(f"{tables_mid}/../sf0.1/{t}.parquet") for t in ("documents", "labels")]


@pytest.fixture(scope="module")
def learned(labelled):
    docs, labels = labelled
    return toxicity.fit_lexicon(docs.withColumn("toxic", F.lit("another column")), labels.where("doc_id % 4 != 2"))


def test_held_out_documents(labelled, learned):
    docs, labels = labelled
    held = docs.join(labels.where("doc_id % 4 = 2 and toxic is not null"), "doc_id")
    rows = held.select("toxic", toxicity.toxicity_of(learned, F.col("text")).alias("score")).collect()
    bad, good = [r.score for r in rows if r.toxic], [r.score for r in rows if not r.toxic]
    better = sum((b > g) + (b == g) / 2 for b in bad for g in good) / (len(bad) * len(good))
    assert better > 0.95  # the labels call a few texts toxic that hold no such word
    assert sum(b >= 0.3 for b in bad) > 0.9 * len(bad) and sum(g >= 0.3 for g in good) < 0.01 * len(good)


def test_ordinary_sentences_are_not_toxic(spark, learned):
    sentences = [
        "More people discussed the world trade figures this morning.",
        "The path along the river is closed until the trail has been repaired.",
        "Clouds, storms and scattered rain moved over the distant mountains.",
        "Workers lost their jobs when the closest factory moved abroad.",
        "Morgen wird die Strasse wegen der Arbeiten am Dach des Rathauses gesperrt.",
        "Die Verhandlungen dauern laut der Zeitung noch mindestens eine Woche.",
        "Le maire a présenté les travaux de la nouvelle école aux habitants.",
        "Nous avons discuté du prix du pain et du temps qu'il fera demain.",
        "El alcalde presentó el nuevo puente y habló con los vecinos del pueblo.",
        "Los trabajadores discutieron el tráfico y el estado de la carretera.",
    ]
    scored = spark.createDataFrame([(s,) for s in sentences], "text string").select("text", toxicity.toxicity_of(learned, F.col("text")).alias("score"))
    assert [r.text for r in scored.collect() if r.score >= 0.3] == []


def test_a_beginning_is_learned_only_from_many_words(learned):
    assert " worthless " in learned.terms
    assert not any(" worthless ".startswith(t) for t in learned.terms if not t.endswith(" "))


def test_words_of_copied_texts_are_not_learned(spark):
    words = [f"{a}{b}" for a in "bcdfghkl" for b in ("ano", "eni", "uso", "ira", "oma")]
    texts = [(" ".join(words[i % 7 :: 3]) + f" grumpf {words[i % 40]} " + words[i * 7 % 40], 1) for i in range(40)]
    texts += [("a text with qwertz in it and grumpf too", 1)] * 30 + [(" ".join(words[i % 5 :: 2]), 0) for i in range(200)]
    docs = spark.createDataFrame([(i, t, y) for i, (t, y) in enumerate(texts)], "doc_id bigint, text string, toxic int")
    lexicon = toxicity.fit_lexicon(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    assert any(" grumpf ".startswith(term) for term in lexicon.terms)
    assert not any(" qwertz ".startswith(term) for term in lexicon.terms)


def test_odd_rows_and_no_labels(spark, odd_docs, no_docs):
    none = spark.createDataFrame([(1, None), (100, 1), (5, 0)], "doc_id bigint, toxic int")
    for labels in (none, none.limit(0)):
        lexicon = toxicity.fit_lexicon(odd_docs, labels)
        scores = {r.doc_id: r.s for r in odd_docs.select("doc_id", toxicity.toxicity_of(lexicon, F.col("text")).alias("s")).collect()}
        assert all(0 <= s <= 1 for s in scores.values()) and scores[100] == pytest.approx(scores[101])
    assert no_docs.select(toxicity.toxicity_of(LEXICON, F.col("text"))).count() == 0

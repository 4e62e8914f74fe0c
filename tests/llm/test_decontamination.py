import re

import pytest

from plotwise.llm import decontamination


def words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def items(spark, odd_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    long = texts[105].split()
    rows = [("b2", " ".join(long[100:140])), ("b10", texts[103]), ("b3", "Ab; aB"), ("b4", None), ("b5", "..."), ("b6", " ".join(long[500:509]) + " zzz")]
    rows += [("b7", ", ".join(texts[8].upper().split()[:12])), ("b7", "a second item of that name"), rows[0]]
    return spark.createDataFrame([*rows, (None, "no id here")], "item_id string, text string")


def test_report_matches_a_scan_of_every_place(spark, odd_docs, items):
    docs = odd_docs.unionByName(odd_docs.limit(1).selectExpr("200L doc_id", "'xx ab ab AB, ab' text", *odd_docs.columns[2:]))
    expected = []
    for doc in docs.collect():
        mine, hit, ids = words(doc.text), set(), set()
        places = {}
        for i, word in enumerate(mine):
            places.setdefault(word, []).append(i)
        for item in items.collect():
            run = words(item.text)
            size = min(10, len(run))
            for k in range(len(run) - size + 1 if run else 0):
                for i in places.get(run[k], []):
                    if mine[i : i + size] == run[k : k + size]:
                        hit.update(range(i, i + size))
                        ids.add(item.item_id)
        expected.append((doc.doc_id, len(mine), len(hit), sorted(i for i in ids if i)))
    found = decontamination.leak_report(docs, items).collect()
    assert sorted((r.id, r.n_words, r.n_hit, r["items"]) for r in found) == sorted(expected)
    assert sum(n > 0 for _, _, n, _ in expected) >= 4
    kept = decontamination.drop_leaks(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, _, n, _ in expected if not n)


def test_a_changed_word_does_not_hide_a_passage(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    texts = [item.replace("six", "6 and"), item, "one two three", "nothing of that kind at all"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = spark.createDataFrame([("a", item)], "item_id string, text string")
    report = {r.id: (r["items"], r.similar_items) for r in decontamination.leak_report(docs, items).collect()}
    assert report == {0: ([], ["a"]), 1: (["a"], ["a"]), 2: ([], []), 3: ([], [])}
    index = decontamination.PhraseIndex(docs, items)
    assert [r.doc for r in index.exact().collect()] == [1]
    assert sorted(r.doc for r in index.nearby().collect()) == [0, 1]


def test_empty_tables(odd_docs, no_docs, items):
    assert decontamination.leak_report(no_docs, items).count() == 0
    report = decontamination.leak_report(odd_docs, items.limit(0))
    assert report.count() == odd_docs.count() and report.where("n_hit > 0").count() == 0

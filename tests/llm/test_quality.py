import pytest

from plotwise.llm import quality


def slow_measurements(text):
    text = text or ""
    words = [w.decode("utf-8", "replace") for w in text.encode().split()]
    windows = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i : i + 8]), []).append(i)
    covered = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


@pytest.fixture(scope="module")
def docs(spark, odd_docs):
    part = "one two three four five six seven eight nine ten"
    texts = [f"{part} x {part}", "a b " * 40, f"{part}\n" * 5, "$$$ *** a# b| <c>\n\n \n$$$", part, "same words " * 30_000, f"{part} {part[4:]}", "long" * 30 + " w" * 25]
    return odd_docs.unionByName(spark.createDataFrame([(300 + i, t, "en", "s", 1, "x", "y") for i, t in enumerate(texts)], odd_docs.schema))


def test_measurements_match_a_plain_count(docs):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = sorted((r.id, *(r[n] for n in names)) for r in quality.rule_ledger(docs).collect())
    assert found == sorted((r.doc_id, *slow_measurements(r.text)) for r in docs.collect())


def test_policies_and_ablations_follow_from_the_bits(docs):
    ledger = quality.rule_ledger(docs).withColumn("kept", quality.passes("1"))
    rows = ledger.collect()
    failed = [{rule for bit, rule in enumerate(quality.RULES) if r.failed >> bit & 1} for r in rows]
    assert [r.kept for r in rows] == [not f & set(quality.POLICIES["1"]) for f in failed]
    assert {r.rule: (r.failing, r.only_this) for r in quality.ablations(ledger, "1").collect()} == {
        rule: (sum(rule in f for f in failed), sum(f == {rule} for f in failed)) for rule in quality.POLICIES["1"]
    }


def test_empty_table(no_docs):
    assert quality.rule_ledger(no_docs).count() == 0

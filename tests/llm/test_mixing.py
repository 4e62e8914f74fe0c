import pytest

from plotwise.llm import mixing


def slow_targets(sizes, weights=(1, 2, 3), most=3):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, set(order), float(sum(sizes.values()))
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > most * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in free}
        for s in over:
            target[s] = most * sizes[s]
        left -= sum(most * sizes[s] for s in over)
        free -= over
    return target


def test_targets_and_what_is_taken(spark):
    rows = [(i, ["a", "b", "B", "é", None, "z", "a10"][min(6, i % 11)], (i * 37) % 90) for i in range(6000)]
    rows += [(9000, "tiny", 5), (9001, "none", 0), (9002, "huge", 40_000), (9003, "c", None)]
    rows = [(i, s, n or 0) for i, s, n in rows]
    found = mixing.mix_sources(spark.createDataFrame(rows, "id bigint, source string, size bigint")).collect()
    assert len(found) == len(rows)
    source, totals, taken = {i: s for i, s, _ in rows}, {}, {}
    for i, s, n in rows:
        totals[s] = totals.get(s, 0) + n
    expected = slow_targets(totals)
    for r in found:
        s = source[r.id]
        assert r.source_size == totals[s] and r.target == pytest.approx(expected[s]) and 0 <= r.copies <= 3
        taken[s] = taken.get(s, 0) + r.copies * r["size"]
    largest = {s: max(n for _, of, n in rows if of == s) for s in totals}
    assert all(expected[s] - largest[s] - 1e-6 <= taken[s] <= expected[s] + 1e-6 for s in totals)


def test_reruns_agree_and_documents_repeat(odd_docs, no_docs):
    mixed = mixing.mix_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix_documents(odd_docs).collect()))
    assert mixing.mix_documents(no_docs).count() == 0


def test_word_count(odd_docs):
    for r in odd_docs.select("text", mixing.word_count(odd_docs.text).alias("n")).collect():
        assert r.n == len((r.text or "").encode().split())


def test_every_document_is_as_likely_as_its_source_asks(spark):
    rows = [(i, "ab"[i % 2], 10) for i in range(20_000)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "id bigint, source string, size bigint")).collect()
    first_half = [r.copies for r in found if r.id % 2 == 0 and r.id < 10_000]
    assert sum(first_half) / len(first_half) == pytest.approx(2 / 3, abs=0.03)
    assert {r.copies for r in found if r.id % 2} == {1, 2}


def test_longer_documents_are_likelier_and_rows_without_an_id_take_part(spark):
    rows = [(i, "ab"[i % 2], [5, 500][i // 2 % 2]) for i in range(20_000)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "id bigint, source string, size bigint")).collect()
    share = lambda size: sum(r.copies for r in found if r.id % 2 == 0 and r["size"] == size) / 5000
    assert share(500) > share(5) + 0.1
    docs = spark.createDataFrame([(None, f"text number {i}", "s") for i in range(50)], "doc_id bigint, text string, source string")
    assert mixing.mix_documents(docs).distinct().count() == 50

import random

import numpy as np
import pytest

from plotwise.llm import repeated_passages


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(11)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(3000)]
    return lambda n: " ".join(rng.choices(words, k=n))


def test_planted_passages_are_found_and_nothing_else(spark, prose):
    planted = [prose(55) for _ in range(30)]
    texts = [f"{prose(i % 90)} {planted[i % 30]} {prose(i % 70)}" for i in range(60)] + [prose(200) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = repeated_passages.repeated_passages(docs).collect()
    assert {r.doc for r in rows} == set(range(60))
    for r in rows:
        passage = planted[r.doc % 30].encode()
        at = texts[r.doc].encode().index(passage)
        assert at - 200 <= r["first"] and r["last"] <= at + len(passage) + 200
        assert (r.removable > 0) == (r.doc >= 30) and r.doc % 30 in r.first_docs


def test_short_pieces_from_several_documents_make_no_passage(spark, prose):
    words = prose(200).split()
    pieces = [" ".join(words[i : i + 12]) for i in range(0, 188, 4)]
    texts = [" ".join(words)] + [f"{prose(30)} {piece} {prose(30)}" for piece in pieces]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert repeated_passages.repeated_passages(docs).collect() == []


def test_stretches_cover_all_chunks_of_a_longer_one():
    begin, end = repeated_passages.stretches(np.cumsum([0, 10, 5, 3, 0, 20, 16, 2]), 14)
    assert list(zip(begin.tolist(), end.tolist())) == [(0, 2), (0, 3), (0, 4), (1, 5), (2, 5), (3, 5), (4, 5), (5, 6), (5, 7)]


def test_words_of_overlapping_stretches_count_once(spark, prose):
    text = prose(300)
    docs = spark.createDataFrame([(1, text), (2, text), (2, text)], "doc_id bigint, text string")
    rows = repeated_passages.repeated_passages(docs).orderBy("doc").collect()
    assert [(r.doc, r["first"], r.words, r.removable, r.first_docs) for r in rows] == [(1, 0, 300, 0, [1]), (2, 0, 300, 300, [1])]


def test_cuts_depend_on_nearby_bytes_only(prose):
    text = prose(3000).encode()
    cuts = set(repeated_passages.chunk_ends(np.frombuffer(text, np.uint8)).tolist())
    shifted = repeated_passages.chunk_ends(np.frombuffer(b"inserted " + text, np.uint8)) - 9
    assert {c for c in cuts if c > 100} == {c for c in shifted.tolist() if c > 100}
    assert 20 < len(text) / len(cuts) < 45


def test_chunks_cover_every_text(odd_docs):
    rows = repeated_passages.chunks_of(odd_docs.dropDuplicates(["doc_id"])).orderBy("doc", "place").collect()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    for doc, text in texts.items():
        own = [r for r in rows if r.doc == doc]
        words = (text or "").encode().split()
        assert sum(r.words for r in own) == len(words)
        assert [r["first"] for r in own] == [0, *(r["last"] for r in own)][: len(own)]


def test_odd_rows(odd_docs, no_docs):
    found = {r.doc for r in repeated_passages.repeated_passages(odd_docs).collect()}
    assert not found & {100, 101, 102}
    assert repeated_passages.repeated_passages(no_docs).count() == 0

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from plotwise.llm import token_files
from plotwise.llm.queries import tokenizer_path

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizers")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return lambda name: str(tmp_path_factory.mktemp("tokens") / name)


def test_files_hold_what_the_tokenizer_gives_for_whole_texts(spark, odd_docs, folder):
    token_files.write_token_files(odd_docs, path := folder("odd"), tokenizer_path(), shard_tokens=5000)
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    plain = Tokenizer.from_file(tokenizer_path())
    expected, start = [], 0
    for row in sorted(odd_docs.select("doc_id", "text").collect()):
        ids = [*plain.encode(row.text or "", add_special_tokens=False).ids, 1]
        expected.append((row.doc_id, start, ids))
        start += len(ids)
    assert [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in found] == expected


def test_an_empty_table_gives_no_tokens(spark, no_docs, folder):
    token_files.write_token_files(no_docs, path := folder("none"), tokenizer_path())
    assert token_files.read_token_files(spark, path).count() == 0


@pytest.mark.parametrize("text", ["Don't I'll WE'VE x's", "<|endoftext|>. a<|startoftext|>b", "é É, ﬁn ǅ İstanbul ΟΔΟΣ.", "a b c\x0bd\x85e", "1,2.3 x., ... ,, a.b", "﻿漢字 かな. \U0001f468‍\U0001f469"])
def test_word_by_word_ids_are_those_of_the_whole_text(text):
    import pyarrow as pa

    with open(tokenizer_path(), encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    ids, counts = encoder.encode(pa.array([text, None, text + "\n" + text]))
    whole = [Tokenizer.from_file(tokenizer_path()).encode(t, add_special_tokens=False).ids for t in (text, "", text + "\n" + text)]
    assert ids.tolist() == sum(whole, []) and counts.tolist() == [len(w) for w in whole]


def test_words_are_encoded_once_while_they_are_remembered(monkeypatch):
    import pyarrow as pa

    with open(tokenizer_path(), encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    asked, (pattern, ids_of) = [], encoder.groups[0]
    encoder.groups[0] = (pattern, lambda words: asked.extend(words) or ids_of(words))
    first = encoder.encode(pa.array(["one two", "two three"]))
    again = encoder.encode(pa.array(["three four", "one two"]))
    assert sorted(asked) == ["four", "one", "three", "two"]
    monkeypatch.setattr(token_files, "MOST_WORDS", 3)
    afresh = encoder.encode(pa.array(["one two", "two three"]))
    assert [x.tolist() for x in afresh] == [x.tolist() for x in first]
    assert again[0].tolist()[-again[1][1]:] == first[0].tolist()[: first[1][0]]


def test_a_wavelet_matrix_answers_without_decoding():
    rng = random.Random(1)
    ids = np.array([int(rng.paretovariate(0.6)) % 3000 for _ in range(3000)], dtype=np.uint32)
    matrix = token_files.WaveletMatrix.build(ids, 12)
    assert (matrix.decode() == ids).all()
    for i in (0, 1, 511, 512, 513, 2999, *rng.sample(range(3000), 50)):
        assert matrix.access(i) == ids[i]
    for token in (1, 2, 77, 2999, int(ids[-1])):
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places)
        assert matrix.count(token, 100, 1700) == ((places >= 100) & (places < 1700)).sum()
        assert [matrix.find(token, n) for n in range(min(5, len(places)))] == places[:5].tolist()
        assert matrix.find(token, len(places)) == -1
    assert token_files.WaveletMatrix.build(ids[:0], 12).decode().tolist() == []

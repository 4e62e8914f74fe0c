"""Toxicity of texts by a weighted lexicon.

The lexicon holds words and beginnings of words that labelled toxic texts use
far more often than others, each weighted by its log-odds. Texts are folded
first, so that look-alike letters and digits don't hide a word, and all terms
are found in one pass by an Aho-Corasick automaton. A match inside an exception
phrase doesn't count. The sum of weights is divided by the log of the text's
length and turned into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotwise.llm.tasks import sample_by_hash, ship_with_tasks

# Look-alikes of Latin letters: Greek and Cyrillic letters, then digits.
_LIKE = dict(zip("αβεικνορτυχаеикмнорстухіјѕԁ" + "0134578", "abeikvoptuxaeukmhopctyxijsd" + "oieastb"))
_FOLD = str.maketrans(_LIKE | dict.fromkeys("­​‌‍⁠﻿"))  # and what doesn't show at all
_SIGNS = re.compile(r"(?<=\w)[$@](?=\w)")
_GAPS = re.compile(r"[\W_]+")


def fold(text: str) -> str:
    """Lower-cased words of `text` with look-alikes replaced, one space before,
    between and after them."""
    text = text.lower()
    if "$" in text or "@" in text:
        text = _SIGNS.sub(lambda m: "s" if m[0] == "$" else "a", text)
    return f" {_GAPS.sub(' ', text.translate(_FOLD)).strip()} "


# A term has to be in so many toxic texts, each time among other words.
LEAST_TEXTS = 4
# A beginning stands for words that were never seen, harmless ones included. So it has to
# be this long, and so many different words of toxic texts must have it.
SHORTEST_BEGINNING = 4
LEAST_WORDS = 8


@dataclass(frozen=True)
class Lexicon:
    """`terms` are folded: ` word ` for a whole word, ` beg` for a beginning.
    `exceptions` are folded phrases in which a term is harmless. `slope` and
    `offset` turn the normalised weight into a probability."""

    terms: dict[str, float] = field(default_factory=dict)
    exceptions: tuple[str, ...] = ()
    slope: float = 1.0
    offset: float = -3.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        for term, weight in self.terms.items():
            found.add_word(term, (len(term), weight))
        if len(found):
            found.make_automaton()
        return found


def matches(automaton: ahocorasick.Automaton, folded: str) -> list[tuple[int, int, float]]:
    """Start, end and weight of every term in a folded text that no exception
    phrase covers."""
    if not len(automaton):
        return []
    hits = [(end + 1 - size, end + 1, weight) for end, (size, weight) in automaton.iter(folded)]
    spared = [(a, b) for a, b, weight in hits if weight is None]
    return [(a, b, w) for a, b, w in hits if w is not None and not any(x <= a and b <= y for x, y in spared)]


def density(found: list[tuple[int, int, float]], folded: str) -> float:
    return sum(w for _, _, w in found) / np.log2(2 + folded.count(" "))


def _odds(a: pd.Series, b: pd.Series, all_a: int, all_b: int) -> pd.Series:
    return np.log((a + 0.5) / (all_a + 1)) - np.log((b + 0.5) / (all_b + 1))


def _count_by_label(rows: DataFrame, terms_of: Callable[[str, ahocorasick.Automaton], set[str]], known: Lexicon, least: int) -> pd.DataFrame:
    """In how many toxic and other texts each term stands that `terms_of` finds in
    a folded text."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, automaton = {0: Counter(), 1: Counter()}, known.automaton()
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[toxic].update(terms_of(fold(text), automaton))
        terms = list(seen[0] | seen[1])
        yield pd.DataFrame({"term": pd.Series(terms, dtype=str), "toxic": [seen[1][t] for t in terms], "other": [seen[0][t] for t in terms]})

    counts = rows.mapInPandas(count, "term string, toxic bigint, other bigint").groupBy("term")
    return counts.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where(f"toxic + other >= {least}").toArrow().to_pandas()


def _words_and_beginnings(folded: str, automaton: ahocorasick.Automaton) -> set[str]:
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in range(SHORTEST_BEGINNING, min(9, len(w)))}


def _surroundings(folded: str, automaton: ahocorasick.Automaton) -> set[str]:
    """For each term found: the term, a tab, and the word it is in together with
    the word before or after."""
    phrases = set()
    for start, end, _ in matches(automaton, folded):
        stop = folded.index(" ", max(start + 1, end - 1))
        before, after = folded.rfind(" ", 0, start), folded.find(" ", stop + 1)
        phrases |= {f"{folded[start:end]}\t{folded[a : b + 1]}" for a, b in ((before, stop), (start, after)) if a >= 0 and b >= 0}
    return phrases


def fit_lexicon(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                sample_rows: int = 20_000, least_odds: float = 3.0) -> Lexicon:
    """Learn terms, exceptions and the probability scale from about `sample_rows`
    labelled documents, chosen by a hash of their id (all if there are fewer).

    `labels` has `id_col` and `label_col` (1 toxic, 0 not); null labels and texts
    are left out. Without toxic examples the lexicon is empty.
    """
    known = labels.select(F.col(id_col).alias("labelled"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1)")
    chosen = sample_by_hash(known, sample_rows, "labelled")  # so few rows that every task can have them
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(chosen), texts.id == chosen.labelled).select("text", "toxic").dropna().checkpoint()
    totals = dict(rows.groupBy("toxic").count().collect())
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    if not toxic:
        return Lexicon()

    counts = _count_by_label(rows, _words_and_beginnings, Lexicon(), least=2)
    counts["weight"] = _odds(counts.toxic, counts.other, toxic, other)
    strong = counts[(counts.weight >= least_odds) & (counts.toxic >= LEAST_TEXTS)]
    used = counts.term[counts.term.str.endswith(" ") & (counts.weight >= least_odds)]
    sharing = Counter(word[:n] for word in used for n in range(SHORTEST_BEGINNING + 1, len(word) - 1))
    strong = {t: w for t, w in zip(strong.term, strong.weight) if t.endswith(" ") or sharing[t] >= LEAST_WORDS}

    # A word that only copies of one text have stands among the same words each
    # time; a term has to be found in different surroundings.
    around = _count_by_label(rows, _surroundings, Lexicon(strong), least=1)
    around[["term", "phrase"]] = around["term"].str.split("\t", n=1, expand=True) if len(around) else ""
    varied = around[around.toxic > 0].groupby("term").size()
    kept: dict[str, float] = {}
    for term in sorted(varied.index[varied >= LEAST_TEXTS], key=lambda t: (len(t), t)):
        if not any(term[:n] in kept for n in range(SHORTEST_BEGINNING + 1, len(term))):  # a kept beginning finds it already
            kept[term] = strong[term]
    harmless = around[(around.other >= 3) & (_odds(around.other, around.toxic, other, toxic) >= least_odds)]
    lexicon = Lexicon(kept, tuple(sorted(set(harmless.phrase))))
    slope, offset = _fit_scale(rows.select(density_of(lexicon, F.col("text")).alias("x"), "toxic").toArrow().to_pandas())
    return Lexicon(lexicon.terms, lexicon.exceptions, slope, offset)


def _fit_scale(rows: pd.DataFrame) -> tuple[float, float]:
    """Logistic regression of the label on the normalised weight, lightly
    regularised, by Newton's method."""
    x = np.column_stack([rows.x.to_numpy(float), np.ones(len(rows))])
    y, w = rows.toxic.to_numpy(float), np.array([0.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), x.T @ (p - y) + w)
    return float(w[0]), float(w[1])


def density_of(lexicon: Lexicon, text: Column) -> Column:
    """Weight of the lexicon's terms in each whole text, normalised by length; 0
    for null."""

    @F.pandas_udf("double")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for texts in batches:
            folded = [fold(t or "") for t in texts]
            yield pd.Series([density(matches(automaton, f), f) for f in folded], dtype="float64")

    return measure(text)


def toxicity_of(lexicon: Lexicon, text: Column) -> Column:
    """Probability that a text is toxic, between 0 and 1. Null and empty texts get
    that of a text without any term."""
    return 1 / (1 + F.exp(-(F.lit(lexicon.slope) * density_of(lexicon, text) + F.lit(lexicon.offset))))


ship_with_tasks(__name__)

"""Languages of texts, as mixtures.

A text is taken as a mixture of the known languages: its letter trigrams are
drawn from each language in unknown proportions, which expectation-maximisation
estimates. Languages are added, likeliest first, as long as the likelihood
gains more than the penalty for another language. The text's language is the
largest share of the chosen mixture.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotwise.llm.tasks import sample_by_hash, ship_with_tasks

CELLS = 1 << 16
UNDETERMINED = "und"

# Bytes of lower-cased UTF-8 text: ASCII other than letters counts as a gap.
_LETTERS = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], dtype=np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """`chances[cell, k]`: how likely language `names[k]` is to produce a trigram
    of that hash cell."""

    names: list[str]
    chances: np.ndarray


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hash cells of the letter trigrams of a whole text, and their counts.
    Word starts and ends are part of trigrams; gaps between words are not."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), dtype=np.uint8)
    b = _LETTERS[raw]
    first, mid, last = b[:-2], b[1:-1], b[2:]
    codes = (first * np.uint32(65_536) + mid * np.uint32(256) + last)[mid != 32]
    return np.unique((codes * np.uint32(2_654_435_761)) >> np.uint32(16), return_counts=True)


def fit_language_model(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", sample_rows: int = 40_000) -> LanguageModel:
    """Trigram chances of each language in `label_col`, from about `sample_rows`
    labelled rows chosen by a hash of their text. Null texts and labels are left
    out; without any labelled row the model knows no language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                cells, n = trigrams(text)
                totals.setdefault(label, np.zeros(CELLS, dtype=np.int64))[cells] += n
        for label, n in totals.items():
            cells = np.flatnonzero(n)
            yield pd.DataFrame({"label": label, "cell": cells.astype(np.int32), "n": n[cells]})

    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).dropna()
    counts = (
        sample_by_hash(rows, sample_rows, "text")
        .mapInPandas(count, "label string, cell int, n bigint")
        .groupBy("label", "cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()  # at most 65,536 rows a language
        .to_pandas()
    )
    names = sorted(counts["label"].unique())
    totals = np.full((CELLS, len(names)), 0.1)
    for k, name in enumerate(names):
        own = counts[counts["label"] == name]
        totals[own["cell"].to_numpy(), k] += own["n"].to_numpy()
    return LanguageModel(names, (totals / totals.sum(axis=0)).astype(np.float32) if names else totals)


def _mixture(chances: np.ndarray, counts: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Shares of the languages (columns of `chances`) and the log-likelihood."""
    shares = np.full(chances.shape[1], 1 / chances.shape[1])
    for _ in range(rounds if len(shares) > 1 else 0):
        weighted = chances * shares
        shares = (counts / weighted.sum(axis=1)) @ weighted
        shares /= shares.sum()
    return shares, float(counts @ np.log(chances @ shares))


def infer_mixture(model: LanguageModel, text: str) -> dict[str, float]:
    """Languages of `text` and their shares, which add up to 1. Empty if it has
    no letter or the model knows no language."""
    if not model.names or not has_letter(text):
        return {}
    cells, counts = trigrams(text)
    chances, counts = model.chances[cells].astype(np.float64), counts.astype(np.float64)
    order = np.argsort(-_mixture(chances, counts)[0], kind="stable")
    # Trigrams overlap, so three of them count as one independent observation.
    penalty = 1.5 * np.log(1 + counts.sum() / 3)
    chosen, (shares, fit) = order[:1], _mixture(chances[:, order[:1]], counts)
    for k in range(2, len(order) + 1):
        more_shares, more_fit = _mixture(chances[:, order[:k]], counts)
        if (more_fit - fit) / 3 <= penalty:
            break
        chosen, shares, fit = order[:k], more_shares, more_fit
    return {model.names[i]: float(s) for i, s in zip(chosen, shares)}


def language_of(model: LanguageModel, text: Column) -> Column:
    """A struct of each text's `lang` (the largest share of its mixture), that
    share as `score`, and the whole `mixture`. A text that is null or has no
    letter is `und` with score 0. Whole texts are read, whatever their length."""

    @F.pandas_udf("lang string, score double, mixture map<string,double>")
    def infer(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            mixture = infer_mixture(model, text) if text else {}
            lang = max(mixture, key=mixture.get, default=UNDETERMINED)
            rows.append((lang, min(1.0, mixture.get(lang, 0.0)), mixture))
        return pd.DataFrame(rows, columns=["lang", "score", "mixture"])

    return infer(text)


def keep_known_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """`docs` without the rows whose language can't be told. Texts in several known
    languages stay. All columns are kept."""
    return docs.where(language_of(model, F.col(text_col))["lang"] != UNDETERMINED)


ship_with_tasks(__name__)

"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule, so a policy (a set of rules, under a version) is a
bit mask: new policies and the effect of leaving out a rule follow from the
stored bits without reading any text again. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, however often `use` has it."""
    return F.transform(F.array(value), use)[0]


def _covered(starts: Column) -> Column:
    """Places covered by windows that begin at the ascending places `starts`."""
    steps = F.transform(starts, lambda at, i: F.when(i == 0, WINDOW).otherwise(F.least(F.lit(WINDOW), at - F.get(starts, i - 1))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words which the text has twice or more."""
    windows = F.size(words) - WINDOW + 1

    def repeated(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twins(rows: Column) -> Column:
            same = F.filter(rows, lambda row, k: F.get(rows, k - 1)["h"].eqNullSafe(row["h"]) | F.get(rows, k + 1)["h"].eqNullSafe(row["h"]))
            return _let(F.sort_array(F.transform(same, lambda row: row["i"])), _covered)

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(ordered, twins))

    def of(hashed: Column) -> Column:
        return _let(F.transform(F.sequence(F.lit(1), windows), lambda i: F.xxhash64(F.slice(hashed, i, WINDOW))), repeated)

    return F.when(windows < 2, 0).otherwise(_let(F.transform(words, lambda w: F.xxhash64(w)), of))


def measurements(text: Column) -> dict[str, Column]:
    """What the rules look at, for a whole text; null counts as no text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    in_words = F.filter(F.split(text, _SPACE), lambda word: word != "")
    counted = {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.array_join("words", "")),
        "n_symbols": F.char_length(F.regexp_replace(text, "[^#*$%&|<>]+", "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_lines": F.size("lines"),
        "n_repeat_words": _repeated_words(F.col("words")),
    }
    return {"words": in_words, "lines": lines} | {name: value.cast("bigint") for name, value in counted.items()}


# Each rule is a condition on the measurements that a bad text meets. A rule's
# place is its bit in the ledger, so rules are only ever added at the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 2 and 10 * n_dup_lines > 3 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
}
# The rules that each version of the policy applies.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "1": ("few_words", "repeated_passages", "many_symbols", "repeated_lines", "short_words", "long_words"),
}


def mask_of(rules: tuple[str, ...]) -> int:
    """The ledger bits of some rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id`, the measurements, and `failed`, the bits of the rules that each
    document fails. One row per row of `docs`, whatever its id; a text that is
    null, empty or blank fails `few_words` only."""
    found = measurements(F.col("text"))
    arrays = {name: found.pop(name) for name in ("words", "lines")}
    measured = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .select("id", "text", *(value.alias(name) for name, value in arrays.items()))
        .select("id", *(value.alias(name) for name, value in found.items()))
    )
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(0) for bit, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed.cast("bigint"))


def passes(version: str, failed: Column | None = None) -> Column:
    """Whether a document passes a version of the policy, from its ledger bits."""
    failed = F.col("failed") if failed is None else failed
    return failed.bitwiseAND(F.lit(mask_of(POLICIES[version]))) == 0


def ablations(ledger: DataFrame, version: str) -> DataFrame:
    """`rule, failing, only_this`: for each rule of a policy, the documents that
    fail it, and those that the policy would keep if it lacked the rule."""
    mask = mask_of(POLICIES[version])
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(mask_of((rule,))).alias("bit")) for rule in POLICIES[version])))
    return (
        patterns.select("bits", "n", rules.alias("one"))
        .groupBy("one.rule")
        .agg(
            F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("one.bit")) != 0, F.col("n"))), F.lit(0)).alias("failing"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("one.bit"), F.col("n"))), F.lit(0)).alias("only_this"),
        )
    )

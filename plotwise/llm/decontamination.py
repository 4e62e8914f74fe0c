"""Passages of a benchmark inside a corpus, by a positional inverted index.

The index has a posting (term, document, position) for every place of the corpus
where a term of the benchmark begins, and is stored. A term is three words in a
row (all words of an item that has fewer), as single words would put a large
part of any corpus into the index. Each run of benchmark words that counts as a
leak is looked up by its rarest term: a posting of that term says where in a
document the run would have to begin. The other terms' postings are then
intersected at their own offsets from there, so that a phrase is found only if
all its words stand in order. Everything is DataFrame expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plotwise.sources.tables import new_run_dir, write_snapshot

# What separates words: ASCII other than letters and digits.
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MATCH = ["item", "item_key", "doc", "shift_of_item", "n", "size"]
TERM_WORDS = 3


def words_of(text: Column) -> Column:
    """Words of a text: runs of ASCII letters and digits and of anything beyond
    ASCII, with A-Z as a-z. Null has none."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    lowered = F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return F.filter(F.split(F.coalesce(lowered, F.lit("")), _GAPS), lambda word: word != "")


def _terms_at(words: Column, size: Column | int) -> Column:
    """For each place of `words` where `size` words begin, their hash."""
    hashed = F.transform(words, lambda word: F.xxhash64(word))
    starts = F.sequence(F.lit(1), F.size(words) - size + 1)
    terms = F.transform(F.array(hashed), lambda known: F.transform(starts, lambda i: F.xxhash64(F.slice(known, i, size))))[0]
    return F.when(F.size(words) >= size, terms).otherwise(F.array().cast("array<bigint>"))


class PhraseIndex:
    """Positional postings of `docs` for the terms of `items`.

    `items` without a word are never found. Items that share an id are looked up
    separately and reported under that id. Rows of `docs` that share an id are
    taken as copies of one text; rows without an id have no postings.
    """

    def __init__(self, docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text") -> None:
        folder = new_run_dir(docs.sparkSession, "phrase_index")
        item = F.col(item_id_col).cast("string")
        phrases = (
            items.select(item.alias("item"), F.xxhash64(item, F.col(item_text_col)).alias("item_key"), words_of(F.col(item_text_col)).alias("words"))
            .where(F.size("words") > 0)
            .distinct()
            .withColumn("size", F.least(F.size("words"), F.lit(TERM_WORDS)))
            .select("item", "item_key", "size", F.size("words").alias("n"), F.posexplode(_terms_at(F.col("words"), F.col("size"))).alias("at", "term"))
        )
        self.phrases = write_snapshot(phrases, f"{folder}/phrases")
        wanted = write_snapshot(self.phrases.select("size", "term").distinct(), f"{folder}/terms")
        sizes = sorted(r["size"] for r in wanted.select("size").distinct().collect())  # three at most
        texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), words_of(F.col(text_col)).alias("words"))
        postings = docs.sparkSession.createDataFrame([], "term bigint, doc bigint, pos int")
        for size in sizes:
            begun = texts.select("doc", F.posexplode(_terms_at(F.col("words"), size)).alias("pos", "term"))
            postings = postings.unionByName(begun.join(wanted.where(F.col("size") == size).select("term"), "term"))
        self.postings = write_snapshot(postings, f"{folder}/postings")

    def _anchors(self, window: int) -> DataFrame:
        """For each run of `window` words of an item (an item of fewer is one run),
        its rarest term; runs with a term that the corpus lacks are left out. Runs
        that share an anchor are one row, `low` to `high` their first and last term."""
        known = self.postings.groupBy("term").agg(F.count("doc").alias("found"))
        run = Window.partitionBy("item_key").orderBy("at").rowsBetween(0, max(0, window - TERM_WORDS))
        return (
            self.phrases.join(known, "term", "left")
            .withColumn("rarest", F.min(F.struct(F.coalesce("found", F.lit(0)).alias("found"), "at", "term")).over(run))
            .withColumn("last", F.col("at") + F.least(F.col("n"), F.lit(window)) - F.col("size"))
            .where((F.col("last") + F.col("size") <= F.col("n")) & (F.col("rarest.found") > 0))
            .groupBy("item", "item_key", F.col("rarest.at").alias("anchor"), F.col("rarest.term").alias("term"))
            .agg(F.min("at").alias("low"), F.max("last").alias("high"))
        )

    def _matches(self, anchors: DataFrame, slack: int) -> DataFrame:
        """`item, item_key, doc, shift_of_item, n, size, at, pos`: terms `low` to `high`
        of an item found in a document up to `slack` places from where an anchor
        puts them."""
        starts = self.postings.join(anchors, "term").select(
            "item", "item_key", "doc", (F.col("pos") - F.col("anchor")).alias("shift_of_item"), "low", "high"
        )
        starts = write_snapshot(starts, new_run_dir(self.postings.sparkSession, "phrase_starts"))
        near = self.postings.join(starts.select("doc").distinct(), "doc", "left_semi")
        expected = (
            starts.join(self.phrases.drop("item"), "item_key")
            .where("at between low and high")
            .select(*_MATCH, "at", "term", F.explode(F.sequence(F.lit(-slack), F.lit(slack))).alias("off"))
            .withColumn("pos", F.col("shift_of_item") + F.col("at") + F.col("off"))
            .distinct()
        )
        return expected.join(near, ["doc", "pos", "term"]).select(*_MATCH, "at", "pos")

    def exact(self, window: int = 10) -> DataFrame:
        """`doc, item, first, last`: the places in documents that hold at least
        `window` consecutive words of an item, or all of a shorter item. `window`
        is three or more."""
        in_order = Window.partitionBy(*_MATCH).orderBy("at")
        return (
            self._matches(self._anchors(window), 0)
            .distinct()
            .withColumn("run", F.col("at") - F.row_number().over(in_order))
            .groupBy(*_MATCH, "run")
            .agg(F.min("pos").alias("first"), (F.max("pos") + F.col("size") - 1).alias("last"))
            .where(F.col("last") - F.col("first") + 1 >= F.least(F.col("n"), F.lit(window)))
            .select("doc", "item", "first", "last")
            .distinct()
        )

    def nearby(self, window: int = 10, slack: int = 2, least_share: float = 0.6) -> DataFrame:
        """`doc, item, first, last, share`: places that have at least `least_share` of
        the terms of `window` words of an item near each other, each within `slack`
        places of its own, so that a few changed, added or missing words don't hide
        a passage. Every stretch of `window / 2` words has an anchor, so one is left
        when others changed."""
        reach = F.lit(window - 1)
        anchors = self._anchors(max(TERM_WORDS, window // 2)).withColumns({"low": F.col("anchor") - reach, "high": F.col("anchor") + reach})
        terms = F.least(F.col("n"), F.lit(window)) - F.col("size") + 1
        return (
            self._matches(anchors, slack)
            .groupBy(*_MATCH)
            .agg(F.size(F.collect_set("at")).alias("found"), F.min("pos").alias("first"), (F.max("pos") + F.col("size") - 1).alias("last"))
            .withColumn("share", F.least(F.lit(1.0), F.col("found") / terms))
            .where(F.col("share") >= least_share)
            .groupBy("doc", "item")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("share").alias("share"))
        )


def leak_report(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id, n_words, n_hit, items, similar_items` for every row of `docs`: its words, how
    many of them lie in a passage of the benchmark, the ids of those items in order, and
    the ids of items of which it has a passage at least in a slightly changed form.

    No words, no id, or an empty benchmark mean no hits; an empty table gives no
    rows.
    """
    index, folder = PhraseIndex(docs, items, id_col, text_col), new_run_dir(docs.sparkSession, "phrase_matches")
    spans = write_snapshot(index.exact(window), f"{folder}/spans")
    near = write_snapshot(index.nearby(window).select("doc", "item"), f"{folder}/near").unionByName(spans.select("doc", "item"))
    hit = spans.select("doc", F.explode(F.sequence("first", "last")).alias("pos")).distinct().groupBy("doc").agg(F.count("pos").alias("n_hit"))
    named = spans.groupBy("doc").agg(F.sort_array(F.collect_set("item")).alias("items"))
    counted = docs.select(F.col(id_col).alias("id"), F.size(words_of(F.col(text_col))).cast("bigint").alias("n_words"))
    similar = near.groupBy("doc").agg(F.sort_array(F.collect_set("item")).alias("similar_items"))
    found = similar.join(hit.join(named, "doc"), "doc", "left")
    listed = lambda name: F.coalesce(name, F.array().cast("array<string>")).alias(name)
    return counted.join(found, counted.id == found.doc, "left").select(
        "id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"), listed("items"), listed("similar_items")
    )


def drop_leaks(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without those that hold a passage of the benchmark; all columns are
    kept, and so are rows without an id."""
    leaks = PhraseIndex(docs, items, id_col, text_col).exact(window).select("doc").distinct()
    leaks = write_snapshot(leaks, f"{new_run_dir(docs.sparkSession, 'phrase_matches')}/docs")
    return docs.join(leaks, docs[id_col] == leaks.doc, "left_anti")

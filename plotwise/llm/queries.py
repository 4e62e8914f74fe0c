"""The operators applied to the stored tables with production settings.

Every function takes a session and the folder with the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotwise.llm import decontamination, languages, licenses, mixing, near_duplicates, quality, repeated_passages, similar_sets, site_lines, token_files, toxicity
from plotwise.sources.tables import new_run_dir, read_table

TOKENIZER = "word_bpe_49k.json"


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def tokenizer_path() -> str:
    """The tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode the corpus into token files, read them back, and list where each
    document's tokens lie, with a checksum."""
    path = f"{new_run_dir(spark, 'token_files')}/shards"
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_path())
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words repeat passages of the benchmark
    and which items those are, as a digest of their ids. Items that it has in a
    slightly changed form are listed too."""
    report = decontamination.leak_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return report.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "similar_items",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's main language, by a model that learns from the labelled
    documents that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = languages.fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), languages.language_of(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.mixture")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    docs = read_table(spark, tables_dir, "documents")
    sizes = docs.select(F.col("doc_id").alias("id"), "source", mixing.word_count(F.col("text")).alias("size"))
    mix = mixing.mix_sources(sizes)
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being toxic, by a lexicon learned from the
    labelled documents that aren't held out."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    lexicon = toxicity.fit_lexicon(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity_of(lexicon, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements, failed rules, and the current policy's verdict."""
    ledger = quality.rule_ledger(read_table(spark, tables_dir, "documents"))
    base = quality.passes("base")
    return ledger.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~base).alias("base_failed"), (base & quality.passes("1")).alias("kept"), "failed",
    )


def pages_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored web page's text without the lines that its host repeats."""
    return site_lines.drop_boilerplate(read_table(spark, tables_dir, "pages")).withColumnRenamed("page", "page_id")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the corpus, with its family."""
    docs = read_table(spark, tables_dir, "documents")
    return licenses.find_licenses(docs, licenses.fit_license_model(docs)).withColumnRenamed("doc", "doc_id")


def passages_in_several_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with passages that repeat elsewhere: where they lie, how many
    words they have, and how many can go because another place has them first."""
    found = repeated_passages.repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.groupBy(F.col("doc").alias("doc_id")).agg(
        F.sum("words").alias("repeated_words"),
        F.sum("removable").alias("removable_words"),
        F.sort_array(F.collect_list(F.struct("first", "last", "words", "removable", "first_docs"))).alias("passages"),
    )


def documents_with_similar_shingles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of word shingles and the group of documents that share
    most of theirs."""
    return similar_sets.similar_documents(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")

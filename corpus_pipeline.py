"""From raw documents to token files, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; what it
returns is written and read again as the next stage's `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotwise.llm import decontamination, languages, mixing, near_duplicates, queries, token_files
from plotwise.sources.tables import new_run_dir, read_table, write_snapshot


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told, by a model that learns from the
    labelled ones among them."""
    model = languages.fit_language_model(docs.where(~queries.held_out(F.col("doc_id"))))
    return languages.keep_known_languages(docs, model)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the proportions of the training mix, repeated where it takes
    them more than once."""
    return mixing.mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token files' contents: each document's place and token ids."""
    path = f"{new_run_dir(spark, 'token_files')}/shards"
    token_files.write_token_files(docs, path, queries.tokenizer_path())
    return token_files.read_token_files(spark, path)


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_snapshot(stage(spark, docs, tables_dir), f"{folder}/{number}")
    return docs

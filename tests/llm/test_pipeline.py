import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from plotwise.sources.tables import read_table

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizers")


def test_stages_keep_clean_documents_and_end_in_tokens(spark, tables_small, monkeypatch):
    kept, names = [read_table(spark, tables_small, "documents")], dict(corpus_pipeline.STAGES)

    def seen(stage):
        def run(spark, docs, tables):
            kept.append(docs)
            return stage(spark, docs, tables)

        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, seen(stage)) for name, stage in names.items()])
    tokens = corpus_pipeline.run(spark, tables_small)
    whole, *inputs = kept
    assert all(docs.columns == whole.columns for docs in inputs)
    ids = [{r.doc_id for r in docs.select("doc_id").collect()} for docs in inputs]
    assert all(later <= earlier for earlier, later in zip(ids, ids[1:])) and len(ids[-1]) > len(ids[0]) / 2
    letters = {r.doc_id for r in whole.where(F.col("text").rlike(r"\p{L}")).collect()}
    assert ids[1] == letters  # only texts without letters have no language
    assert tokens.count() == inputs[-1].count()

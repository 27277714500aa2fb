"""The stages of the corpus pipeline on the smallest tables and on odd rows."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir
from tidemark.llm.tables import read_table


def test_stages_keep_columns_and_clean_documents(spark):
    folder = data_dir("odd")
    docs = read_table(spark, folder, "documents")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "shard", "slot"]
    sizes = [r["count"] for r in result.groupBy("shard").count().collect()]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) > docs.count() / 2


def test_stages_accept_an_empty_table(spark):
    folder = data_dir("sf0.001")
    docs = read_table(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_filters_judge_rows_that_share_or_lack_an_id(spark):
    folder = data_dir("sf0.001")
    item = read_table(spark, folder, "benchmark").first()["text"]
    clean, other = (" ".join(f"{word}{i * i}" for i in range(80)) for word in ("ka", "lo"))
    schema = "doc_id long, text string"

    def left(stage, *rows):
        docs = spark.createDataFrame(list(rows), schema)
        return sorted((tuple(row) for row in stage(spark, docs, folder).collect()), key=str)

    assert left(corpus_pipeline.drop_repetitive, (None, "a a a"), (1, "a a a"), (1, clean)) == [(1, clean)]
    assert left(corpus_pipeline.drop_benchmark_leaks, (None, item), (1, item), (1, clean)) == [(1, clean)]
    assert left(corpus_pipeline.drop_near_duplicates, (None, clean), (2, clean), (1, clean), (1, clean), (None, other),
                (None, other)) == [(1, clean), (None, other)]


def test_sharding_keeps_every_row_as_it_is(spark):
    rows = [(1, "same", "a"), (1, "same", "b"), (1, "same", "b"), (None, "", None), (2, None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    placed = corpus_pipeline.assign_shards(spark, docs, data_dir("sf0.001"))
    assert sorted(map(tuple, placed.select(*docs.columns).collect()), key=str) == sorted(rows, key=str)

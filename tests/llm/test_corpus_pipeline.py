"""End-to-end pipeline tests on a labelled corpus with injected duplicates and edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import make_df
from tillhouse.llm.queries import read_table
from tillhouse.operators.frames import stage


def test_each_stage_processes_previous_stage_output(spark, dataset):
    docs, labels = (
        read_table(spark, dataset, name) for name in ("documents", "labels")
    )
    labels_by_id = {row.doc_id: row for row in labels.collect()}
    clean = docs.join(labels, "doc_id").filter(
        "quality = 1 AND toxic = 0 AND length(text) > 2000"
    )
    original = clean.orderBy("doc_id").first()
    extra_texts = [original.text, f"{original.text} More.", *EDGE_CASE_TEXTS]
    extra_rows = [
        {"doc_id": 10**6 + n, "text": text} for n, text in enumerate(extra_texts)
    ]
    extra_rows += [extra_rows[0], {"text": original.text}]
    df = with_conflicting_columns(
        docs.union(make_df(spark, docs.schema, extra_rows)),
        "toxicity",
        "quality",
        "copy",
    )

    columns, ids_by_stage = df.columns, {}
    for name, transform in corpus_pipeline.STAGES:
        assert df.columns == columns
        df = stage(transform(spark, df, dataset))
        ids_by_stage[name] = [doc_id for (doc_id,) in df.select("doc_id").collect()]

    def get_retention_rate(stage_name: str, quality: int, toxic: int) -> float:
        matching_ids = {
            n
            for n, row in labels_by_id.items()
            if (row.quality, row.toxic) == (quality, toxic)
        }
        return len(matching_ids.intersection(ids_by_stage[stage_name])) / len(
            matching_ids
        )

    assert (
        get_retention_rate("toxicity", 1, 1) < 0.25
        and get_retention_rate("quality", 0, 0) < 0.05
    )
    assert get_retention_rate("quality", 1, 0) > 0.98
    duplicate_ids = {original.doc_id, 10**6, 10**6 + 1}
    assert (
        duplicate_ids <= set(ids_by_stage["quality"]) <= set(ids_by_stage["toxicity"])
    )
    assert duplicate_ids & set(ids_by_stage["near_duplicates"]) == {original.doc_id}
    assert set(ids_by_stage["mixing"]) < set(ids_by_stage["near_duplicates"])
    assert len(ids_by_stage["mixing"]) == pytest.approx(
        len(ids_by_stage["near_duplicates"]), rel=0.2
    )
    assert sorted(ids_by_stage["tokenization"]) == sorted(ids_by_stage["mixing"])
    assert df.agg(F.every("round_trips"), F.min("n_tokens") > 0).first() == (True, True)


def test_empty_corpus_returns_empty_result(spark, dataset, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, dataset, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in result.columns and result.collect() == []

"""Tests for Poisson resampling against the inverse CDF and the target source proportions."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.mixing import mix_sources


@pytest.fixture
def docs(spark):
    sources = ["web"] * 4000 + ["books"] * 400 + ["rare"] * 2 + ["spam"] * 100
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, "0123456789", name) for n, name in enumerate(sources)],
    )


def poisson_quantile(probability: float, rate: float) -> int:
    pmf = (math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)


@pytest.mark.usefixtures("either_path")
def test_copy_counts_match_poisson_inverse_cdf_at_low_and_high_rates(docs):
    mixed_df = mix_sources(
        docs, {"web": 1, "books": 3, "rare": 4, "absent": 9}, epochs=2, seed=7
    )
    rates = {"web": 9004 / 8 / 4000, "books": 9004 * 3 / 8 / 400, "rare": 9004 / 2 / 2}
    hashes_df = docs.selectExpr("doc_id", "source", "xxhash64(7, doc_id, text)")
    expected = [
        (doc_id, copy)
        for doc_id, source, row_hash in sorted(
            hashes_df.where("source != 'spam'").collect()
        )
        for copy in range(poisson_quantile(row_hash % 2**64 / 2**64, rates[source]))
    ]
    assert collect_sorted_rows(mixed_df, "doc_id", "copy") == expected
    source_counts = dict(mixed_df.groupBy("source").count().collect())
    assert source_counts == pytest.approx(
        {"web": 1125, "books": 3376, "rare": 4502}, rel=0.08
    )


def test_global_shuffle_order_depends_only_on_seed(docs, configure, capsys):
    baseline = mix_sources(docs).collect()
    configure("spark.sql.shuffle.partitions", 3)
    repartitioned_df = mix_sources(docs.repartition(5))
    assert repartitioned_df.collect() == baseline
    assert [row.shuffle_key for row in baseline] == sorted(
        row.shuffle_key for row in baseline
    )
    head_counts, tail_counts = (
        Counter(row.source for row in rows)
        for rows in (baseline[:1000], baseline[-1000:])
    )
    assert head_counts["books"] == pytest.approx(tail_counts["books"], rel=0.3)
    assert mix_sources(docs, seed=1).collect() != baseline
    repartitioned_df.explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)


def test_source_mix_query_weights_sources_by_sqrt_of_size(spark, data_root):
    dataset = str(data_root / "sf0.1")
    docs_df = queries.read_table(spark, dataset, "documents")
    input_sizes, output_sizes = (
        dict(df.groupBy("source").agg(F.sum(F.length("text"))).collect())
        for df in (docs_df, queries.source_mix(spark, dataset))
    )
    scale = sum(input_sizes.values()) / sum(map(math.sqrt, input_sizes.values()))
    assert output_sizes == pytest.approx(
        {name: scale * n**0.5 for name, n in input_sizes.items()}, rel=0.35
    )
    assert sum(output_sizes.values()) == pytest.approx(
        sum(input_sizes.values()), rel=0.06
    )


def test_handles_edge_case_rows_and_weights(spark):
    rows = [(None, "x" * 100_000, None), (1, None, None), (2, "", "silent")]
    rows += [(3, "same", "web")] * 2
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows), "copy")
    mixed_rows = mix_sources(docs_df, exponent=1, epochs=20).collect()
    assert_conflicting_columns_preserved(mixed_rows)
    assert {row.doc_id for row in mixed_rows} == {None, 1, 3}
    assert set(Counter(row.copy for row in mixed_rows if row.doc_id == 3).values()) == {
        2
    }
    assert (
        mix_sources(docs_df.limit(0)).collect()
        == mix_sources(docs_df, {"web": 0}).collect()
        == []
    )
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(docs_df, {"web": -1})

"""Tests for the quality and toxicity classifiers, using held-out accuracy. Insults are synthetic."""

from __future__ import annotations

import gc
import random
import zlib
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_column, connect_duckdb, make_df, collect_sorted_rows
from tillhouse.llm import queries, random_indexing, toxicity
from tillhouse.llm.network import TwoLayerNetwork, best_temperature
from tillhouse.llm.quality import QUALITY_THRESHOLD, train_quality_model
from tillhouse.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity_model
from tillhouse.llm.training import sample_deduplicated_texts, sigmoid
from tillhouse.llm.words import TokenizedTexts

LABELS_SCHEMA = "doc_id bigint, label int"
INSULTS = ("blorgwit", "snarfhead", "crudmonger")

QUERIES = [
    (queries.quality_scores, "quality", (5, 0), QUALITY_THRESHOLD),
    (queries.toxicity_scores, "toxic", (3, 1), TOXICITY_THRESHOLD),
]
TRAINERS = [(train_quality_model, "quality"), (train_toxicity_model, "toxicity")]


@pytest.fixture(scope="module")
def insulting_corpus(spark):
    rng = random.Random(0)
    label_values = [int(n % 4 == 0) for n in range(240)]
    texts = [
        " ".join([generate_text(n, 60), *rng.choices(INSULTS, k=2 * label)])
        for n, label in enumerate(label_values)
    ]
    return documents(spark, texts), make_df(
        spark, LABELS_SCHEMA, enumerate(label_values)
    )


@pytest.mark.parametrize(("query", "label", "fold", "threshold"), QUERIES)
def test_held_out_documents_are_classified_accurately(
    spark, data_root, query, label, fold, threshold
):
    dataset = str(data_root / "sf0.1")
    scored = query(spark, dataset).toArrow().to_pandas()
    assert scored.doc_id.is_unique and scored.score.between(0, 1).all()
    assert ((scored.score >= threshold) == scored.predicted).all()
    in_fold = [
        zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1]
        for doc_id in scored.doc_id
    ]
    assert scored.held_out.tolist() == in_fold

    labels = connect_duckdb(dataset).sql("FROM labels").to_arrow_table().to_pandas()
    held_out = scored[scored.held_out].merge(labels)
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() >= 0.93
    assert held_out.score.mean() == pytest.approx(held_out[label].mean(), abs=0.02)


@pytest.mark.parametrize(("query", "label"), [case[:2] for case in QUERIES])
def test_scores_ignore_held_out_labels_and_metadata(
    spark, data_root, tmp_path, query, label
):
    dataset = str(data_root / "sf0.001")
    before = query(spark, dataset)
    labels = queries.read_table(spark, dataset, "labels").join(
        before.drop("score"), "doc_id"
    )
    flipped = labels.withColumn(label, F.expr(f"if(held_out, 1 - {label}, {label})"))
    flipped.write.parquet(str(tmp_path / "labels.parquet"))
    texts = queries.read_table(spark, dataset, "documents").select("doc_id", "text")
    texts.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    after = query(spark, str(tmp_path))
    expected = collect_column(before, "score", "doc_id")
    assert collect_column(after, "score", "doc_id") == pytest.approx(expected, abs=0.01)


@pytest.mark.parametrize(("train", "score"), TRAINERS)
def test_edge_case_rows_are_scored(spark, insulting_corpus, train, score):
    docs, labels = insulting_corpus
    edge_case_docs = documents(spark, EDGE_CASE_TEXTS)
    null_labels = make_df(spark, LABELS_SCHEMA, [(None, 1), (7, None)])
    model = train(docs.union(edge_case_docs), labels.union(null_labels), "label")
    rows = (
        model.score(
            with_conflicting_columns(edge_case_docs.union(edge_case_docs), score)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert_conflicting_columns_preserved(rows)
    scores = [row[score] for row in rows]
    assert scores[::2] == pytest.approx(scores[1::2]) and scores[:6] == [0] * 6
    assert all(0 <= value <= 1 for value in scores)
    assert model.score(edge_case_docs.limit(0)).collect() == []


@pytest.mark.parametrize(("train", "score"), TRAINERS)
@pytest.mark.parametrize(("count", "prior"), [(0, 0.5), (2, 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(
    spark, train, score, count, prior
):
    labels = make_df(spark, LABELS_SCHEMA, [(n, 1) for n in range(count)])
    model = train(
        documents(spark, [f"text {n}" for n in range(count)]), labels, "label"
    )
    scored_df = model.score(documents(spark, ["a", generate_text(0, 50)]))
    assert collect_column(scored_df, score, "doc_id") == pytest.approx([prior] * 2)


def test_unseen_misspelled_insults_are_detected_at_any_position(
    spark, insulting_corpus
):
    model = train_toxicity_model(*insulting_corpus, "label")
    clean = generate_text(1000, 40)
    texts = [f"{clean} BLORGWITT, snarfhed", f"crudm0nger! {clean} blorgwits", clean]
    texts += [
        generate_text(1001, 30_000) + " snarfhead" * 1000,
        generate_text(1001, 30_000),
    ]
    scores = collect_column(model.score(documents(spark, texts)), "toxicity", "doc_id")
    assert [score >= TOXICITY_THRESHOLD for score in scores] == [
        True,
        True,
        False,
        True,
        False,
    ]


def test_training_sample_is_bounded_and_deduplicated(spark):
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, [(n % 50, f"text {n}", None) for n in range(100)]
    )
    labels = make_df(spark, LABELS_SCHEMA, [(n // 2, n % 2) for n in range(100)])
    samples = [
        sample_deduplicated_texts(docs.repartition(n), labels, "label", 10)
        for n in (1, 5)
    ]
    assert collect_sorted_rows(samples[0]) == collect_sorted_rows(samples[1])
    assert collect_sorted_rows(samples[0], "label") == [(1,)] * 10


def test_toxic_near_duplicates_do_not_bias_benign_words(spark, insulting_corpus):
    docs, labels = insulting_corpus
    benign_text = f"quokka marmalade {generate_text(2000, 80)}"
    duplicates = [
        (1000 + n, f"{benign_text} snarfhead blorgwit {n}", None) for n in range(120)
    ]
    duplicate_labels = make_df(
        spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id, *_ in duplicates]
    )
    docs = docs.union(make_df(spark, DOCUMENTS_SCHEMA, duplicates))
    model = train_toxicity_model(docs, labels.union(duplicate_labels), "label")
    assert model.score(documents(spark, [benign_text])).first().toxicity < 0.1


def test_near_duplicates_of_long_toxic_text_do_not_mask_insults(spark):
    # Synthetic data: a third of the rows are copies of one 1,500-word text, each with 1% changed.
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(1465)]
    insults = vocabulary[:15]
    benign_words = vocabulary[15:]
    label_values = [int(n % 4 == 0) for n in range(600)]
    texts = [
        generate_text(n, 60) + f" {insults[n % 15]}" * 2 * label
        for n, label in enumerate(label_values)
    ]
    for _ in range(300):
        words = benign_words + insults[:1] * 50
        for index in rng.sample(range(len(words)), 15):
            words[index] = f"edit{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    labels = make_df(spark, LABELS_SCHEMA, enumerate(label_values + [1] * 300))
    model = train_toxicity_model(documents(spark, texts), labels, "label")

    toxic = [generate_text(3000 + n, 60) + f" {insults[n % 15]}" * 2 for n in range(30)]
    clean = [" ".join(benign_words), *(generate_text(4000 + n, 60) for n in range(29))]
    scores = collect_column(
        model.score(documents(spark, toxic + clean)), "toxicity", "doc_id"
    )
    assert [score >= TOXICITY_THRESHOLD for score in scores] == [True] * 30 + [
        False
    ] * 30
    assert scores[30] < 0.1


def test_learns_insult_from_only_two_documents(spark, insulting_corpus):
    # The insult is synthetic.
    texts = [f"{generate_text(5000 + n, 60)} zyxqwomp zyxqwomp" for n in range(3)]
    rare_insult_docs = make_df(
        spark, DOCUMENTS_SCHEMA, [(1000 + n, texts[n], None) for n in range(2)]
    )
    docs, labels = insulting_corpus
    labels = labels.union(make_df(spark, LABELS_SCHEMA, [(1000, 1), (1001, 1)]))
    model = train_toxicity_model(docs.union(rare_insult_docs), labels, "label")
    unseen_docs = documents(spark, [texts[2], generate_text(5002, 60)])
    toxic_score, clean_score = collect_column(
        model.score(unseen_docs), "toxicity", "doc_id"
    )
    assert toxic_score >= TOXICITY_THRESHOLD and clean_score < 0.1


def test_distributed_training_matches_local_training(
    spark, insulting_corpus, monkeypatch
):
    def train_and_score() -> list[float]:
        model = train_toxicity_model(*insulting_corpus, "label")
        return collect_column(model.score(insulting_corpus[0]), "toxicity", "doc_id")

    monkeypatch.setattr(toxicity, "_STEPS", 4)
    expected = train_and_score()
    monkeypatch.setattr(toxicity, "_LOCAL_BAG_BYTES", 0)
    monkeypatch.setattr(toxicity, "_TEXT_BYTES_PER_TASK", 30_000)
    assert (
        train_and_score() == pytest.approx(expected, abs=1e-6)
        and np.ptp(expected) > 0.1
    )


def test_similar_contexts_give_similar_word_vectors_regardless_of_partitioning(
    spark, monkeypatch
):
    texts = [f"the {pet} sleeps here" for pet in ("cat", "dog")] + [
        "prices rose sharply today"
    ]
    docs = documents(spark, [*texts, *(generate_text(n, 200) for n in range(20))])
    monkeypatch.setattr(random_indexing, "_TASKS_PER_SUM", 2)
    vectors, repartitioned = (
        random_indexing.learn_word_vectors(docs.repartition(n)) for n in (1, 5)
    )
    np.testing.assert_array_equal(vectors.table, repartitioned.table)
    cat, dog, rose = vectors.pool(TokenizedTexts(pa.array(["cat", "dog", "rose"])))[
        :, :32
    ]
    assert cat @ dog > 0.99 and abs(cat @ rose) < 0.6

    words = TokenizedTexts(pa.array([generate_text(1, 500), "", generate_text(2, 300)]))
    unbatched = vectors.pool(words)
    monkeypatch.setattr(random_indexing, "_WORDS_AT_ONCE", 64)
    np.testing.assert_allclose(vectors.pool(words), unbatched, atol=1e-3)


def test_network_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (inputs.prod(axis=1) > 0).astype(int)
    network = TwoLayerNetwork(inputs[:2000], labels[:2000])
    assert ((network.probabilities(inputs[2000:]) > 0.5) == labels[2000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < sigmoid(logits)
    assert best_temperature(3 * logits, labels) == pytest.approx(3, rel=0.08)


def test_subword_bags_are_released_between_training_steps(spark):
    def count_live_bags():
        gc.collect()
        return sum(type(obj) is toxicity.SubwordBags for obj in gc.get_objects())

    sample = make_df(
        spark,
        "text string, label int",
        [(generate_text(n, 30), n % 2) for n in range(12)],
    )
    embeddings = np.random.default_rng(0).random(2**toxicity.BUCKET_BITS)
    model = toxicity.ToxicityModel(embeddings, 1.0, 0.0)
    initial_count = count_live_bags()
    expected = toxicity._compute_loss_and_gradient(
        [toxicity._build_labelled_bags(sample.collect())], model
    )
    with toxicity._open_loss_function(sample.repartition(3)) as loss_fn:
        for _ in range(2):
            np.testing.assert_allclose(loss_fn(model), expected, atol=1e-12)
            assert count_live_bags() == initial_count

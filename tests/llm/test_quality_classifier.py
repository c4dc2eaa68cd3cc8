"""Test the quality classifier on held-out text after training without labelled negatives."""

import math
import random
from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from auditframe.llm.pu_learning import non_negative_risk
from auditframe.llm.quality_classifier import fit_quality_model, score_quality
from auditframe.llm.text_features import METRIC_NAMES, SparseRows, extract_text_features
from tests.llm.corpus import (
    documents,
    make_prose,
    windows,
    with_conflicting_columns,
    words,
)
from tests.support import create_df, sort_rows, rows_of


def make_low_quality_text(seed: int) -> str:
    """Generate synthetic prose and corrupt it in one of four ways."""
    tokens = words(make_prose(seed, 60 + seed % 90))
    return [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        "$$$ ".join(tokens),
        " ".join(tokens[:5] * 20),
    ][seed % 4]


def ids(spark, values):
    return create_df(spark, "doc_id bigint", [(value,) for value in values])


@pytest.mark.parametrize("good", [850, 400])
def test_estimates_prior_and_predicts_held_out_labels(spark, good):
    rows = [
        (n, make_prose(n, 60 + n % 90) if n < good else make_low_quality_text(n))
        for n in range(1000)
    ]
    docs = documents(spark, rows)
    model = fit_quality_model(docs, ids(spark, range(0, good, 3)))
    assert model.prior == pytest.approx(good / 1000, abs=0.03)
    held_out = rows_of(
        score_quality(docs.filter("doc_id % 3 > 0"), model), "doc_id", "score"
    )
    assert sum((score >= 0.5) == (n < good) for n, score in held_out) >= 0.98 * len(
        held_out
    )


def test_model_fit_on_small_sample_is_independent_of_partitioning(spark):
    rows = [
        (n, make_prose(n, 80) if n < 700 else make_low_quality_text(n))
        for n in range(1000)
    ]
    docs = documents(spark, rows)
    trusted_ids = ids(spark, range(400))
    model, repartitioned_model = (
        fit_quality_model(
            corpus, trusted_ids, prior=0.7, sample_rows=150, max_features=500
        )
        for corpus in (docs, docs.repartition(5))
    )
    assert model == repartitioned_model and len(model.weights) == 500
    scores = rows_of(score_quality(docs, model), "doc_id", "score")
    assert fmean((score >= 0.5) == (n < 700) for n, score in scores) >= 0.98


@pytest.mark.parametrize("prior, is_held_at_zero", [(0.3, False), (0.95, True)])
def test_risk_and_gradient_match_reference(prior, is_held_at_zero):
    rng = random.Random(1)
    rows = [{n: rng.random() for n in rng.sample(range(1, 6), 3)} for _ in range(30)]
    positives = [row | {0: 3.0} for row in rows[:10]]
    unlabelled = rows[10:]

    def compute_risks(intercept: float, *weights: float) -> tuple[float, float]:
        def loss(row: dict, label: int) -> float:
            margin = intercept + sum(weights[n] * value for n, value in row.items())
            return 1 / (1 + math.exp(label * margin))

        negative_losses = [
            fmean(loss(row, -1) for row in subset) for subset in (unlabelled, positives)
        ]
        negative_risk = max(negative_losses[0] - prior * negative_losses[1], 0)
        return prior * fmean(loss(row, 1) for row in positives), negative_risk

    params = np.array([-0.2, 1.0, 0.5, -0.7, 0.1, -0.3, 0.4])
    numerical_gradient = [
        (sum(compute_risks(*params + h)) - sum(compute_risks(*params - h))) / 2e-6
        for h in np.eye(7) * 1e-6
    ]
    columns, values = zip(
        *(cell for row in positives + unlabelled for cell in row.items())
    )
    features = SparseRows(*map(np.array, (columns, values, [4] * 10 + [3] * 20)))
    risk, gradient, intercept_gradient = non_negative_risk(
        features, np.arange(30) < 10, prior, params[1:], params[0]
    )
    assert [risk, intercept_gradient, *gradient] == pytest.approx(
        [sum(compute_risks(*params)), *numerical_gradient], abs=1e-8
    )
    assert (compute_risks(*params)[1] == 0) == is_held_at_zero


def test_features_count_terms_and_word_shapes_per_text():
    text = "Élan, élan! ÉLAN 42\nno no no"
    terms = "élan élan élan 42 no no no".split()
    shapes = "Aa, a! A 0 a a a".split()
    counts = Counter(
        ngram
        for tokens in (terms, shapes)
        for n in (1, 2)
        for ngram in windows(tokens, n)
    )
    features = extract_text_features(pa.array([text]))
    assert sorted(features.values[len(METRIC_NAMES) :] ** 2 * 7) == pytest.approx(
        sorted(counts.values())
    )
    batched_features = extract_text_features(
        pa.array(["before", "", text, "after"])
    ).take(np.array([2]))
    assert all(map(np.array_equal, features, batched_features))


def test_edge_case_rows_are_scored_and_blank_texts_score_zero(
    spark, odd_docs, odd_rows
):
    docs = with_conflicting_columns(odd_docs, "score", "trusted", "positive")
    model = fit_quality_model(docs, ids(spark, [1, 6, 7, 13, 13, None, 999]))
    scores = rows_of(score_quality(docs, model), "doc_id", "score")
    assert all(0 <= score <= 1 for _, score in scores)
    expected = sort_rows((doc_id, bool(words(text))) for doc_id, text in odd_rows)
    assert [(doc_id, score > 0) for doc_id, score in scores] == expected


def test_non_blank_texts_score_one_half_without_training_examples(spark, no_docs):
    docs = documents(spark, [(1, "some words"), (2, "")])
    model = fit_quality_model(docs, ids(spark, [2]))
    assert rows_of(score_quality(docs, model), "doc_id", "score") == [
        (1, 0.5),
        (2, 0.0),
    ]
    assert fit_quality_model(no_docs, ids(spark, [])) == model
    assert score_quality(no_docs, model).collect() == []

"""Test whitening against a NumPy reference computed on all vectors, including duplicates."""

import numpy as np
import pytest

from auditframe.llm.whitening import Whitener, Whitening, whitening_report
from tests.llm.corpus import preserves_conflicting_columns, with_conflicting_columns
from tests.support import create_df, rows_of

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def make_correlated_vectors(count: int, dimensions: int = 6) -> np.ndarray:
    rng = np.random.default_rng(1)
    mixing_matrix = rng.normal(size=(dimensions, dimensions))
    return rng.normal(size=(count, dimensions)) @ mixing_matrix


def whiten_with_svd(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return whitened rows and explained variance ratios without computing a covariance matrix."""
    u, s, _ = np.linalg.svd(vectors - vectors.mean(axis=0), full_matrices=False)
    return u * np.sqrt(len(vectors)), s**2 / (s**2).sum()


def assert_allclose_up_to_sign(actual: np.ndarray, expected: np.ndarray) -> None:
    expected = expected[:, : actual.shape[1]]
    np.testing.assert_allclose(
        actual, expected * np.sign((actual * expected).sum(0)), atol=1e-6
    )


@pytest.mark.parametrize("count_copies", [True, False])
def test_duplicate_weighting_matches_svd_with_large_offset(spark, count_copies):
    distinct = make_correlated_vectors(200) + 1e7
    vectors = np.vstack([distinct, distinct[:20], np.tile(distinct[0], (110, 1))])
    df = create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    whitener = Whitener(df, count_copies=count_copies)
    model = whitener.fit(4)
    whitened_df, error = whitener.apply(model)

    actual = np.array(
        [vector for _, vector in rows_of(whitened_df, "vec_id", "whitened")]
    )
    expected, variance_ratios = whiten_with_svd(vectors if count_copies else distinct)
    assert actual.shape == (330, 4) and model.weight == len(expected) and error < 1e-9
    assert_allclose_up_to_sign(actual[: len(expected)], expected)
    np.testing.assert_allclose(
        model.variances / model.total_variance, variance_ratios[:4]
    )
    assert (actual[220:] == actual[0]).all()


def test_nulls_invalid_vectors_and_drops_zero_variance_components(spark):
    valid = [(1, [0.0, 1.0, 5.0]), (1, [-0.0, 1.0, 5.0]), (None, [2.0, 3.0, 5.0])] * 2
    nan, inf = float("nan"), float("inf")
    invalid = [
        None,
        [],
        [1.0],
        [0.0, 1.0, None, 5.0],
        [1.0, None, 2.0],
        [nan, 1.0, 2.0],
        [-inf] * 3,
    ]
    df = create_df(
        spark,
        VECTORS_SCHEMA,
        valid + [(9, vector) for vector in [*invalid, [1.0] * 100_000]],
    )
    whitener = Whitener(
        with_conflicting_columns(df, "whitened", "vector", "weight", "high", "_high_0")
    )
    whitened_df, error = whitener.apply(whitener.fit())
    actual = rows_of(whitened_df, "vec_id", "whitened")
    assert actual[6:] == [(9, None)] * 8 and error < 1e-12
    np.testing.assert_allclose(
        [row[1] for row in actual[:6]], [[2**0.5]] * 2 + [[-(0.5**0.5)]] * 4
    )
    assert preserves_conflicting_columns(
        whitened_df, "vector", "weight", "high", "_high_0"
    )


def test_identity_error_detects_drift_in_new_data(spark):
    def make_whitener(vectors: np.ndarray) -> Whitener:
        return Whitener(create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist())))

    model = make_whitener(make_correlated_vectors(50)).fit()
    assert make_whitener(2 * make_correlated_vectors(50)).apply(model)[
        1
    ] == pytest.approx(3)
    with pytest.raises(ValueError, match="6 dimensions, not 2"):
        make_whitener(make_correlated_vectors(5, 2)).apply(model)


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    vectors = make_correlated_vectors(60) + 1e7
    model_path = str(tmp_path / "model")
    model = Whitener(
        create_df(spark, VECTORS_SCHEMA, enumerate(vectors[:50].tolist()))
    ).fit(3)
    model.save(spark, model_path)
    new_whitener = Whitener(
        create_df(spark, VECTORS_SCHEMA, enumerate(vectors[50:].tolist()))
    )
    with pytest.raises(FileExistsError):
        new_whitener.fit().save(spark, model_path)

    loaded = Whitening.load(spark, model_path)
    assert all(map(np.array_equal, loaded, model))
    actual = [
        vector
        for _, vector in rows_of(new_whitener.apply(loaded)[0], "vec_id", "whitened")
    ]
    np.testing.assert_allclose(actual, model.transform(vectors[50:]), atol=1e-12)


@pytest.mark.parametrize("dimensions", [0, 2])
def test_model_without_components_round_trips(spark, tmp_path, dimensions):
    model = Whitening(
        0, np.zeros(dimensions), np.zeros((dimensions, 0)), np.zeros(0), 0.0
    )
    model.save(spark, str(tmp_path))
    assert all(map(np.array_equal, Whitening.load(spark, str(tmp_path)), model))


def test_report_deviations_are_exact_or_null_on_overflow(spark):
    vectors = [[0, 1], [0, 0], [1_000_000_001, 1], [-1_100_000_000, 7]]
    df = create_df(spark, "vec_id bigint, embedding array<int>", enumerate(vectors))
    sums = [sum(column) for column in zip(*vectors)]
    exact = [sum((4 * x - s) ** 2 for x, s in zip(vector, sums)) for vector in vectors]
    assert max(exact[:2]) < 2**63 < min(exact[2:])
    assert rows_of(
        whitening_report(df, 1), "vec_id", "component", "n", "deviation"
    ) == [(n, 1, 4, deviation) for n, deviation in enumerate([*exact[:2], None, None])]


@pytest.mark.parametrize("vectors", [[], [None], [[0.1, 0.7]] * 3])
def test_zero_variance_input_has_no_components(spark, vectors):
    whitener = Whitener(create_df(spark, VECTORS_SCHEMA, enumerate(vectors)))
    whitened_df, error = whitener.apply(whitener.fit())
    assert (
        rows_of(whitened_df, "whitened") == [(vector and [],) for vector in vectors]
        and error == 0
    )

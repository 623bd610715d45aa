"""Check whitening against a dense SVD, and its covariance against exact rational arithmetic."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from forecourt.llm import queries
from forecourt.llm.whitening import MAX_DIMENSIONS, Whitening, polarised_covariance
from forecourt.runtime import create_local_dataframe
from tests.llm.embeddings import (
    write_data_dir,
    make_dataframe,
    get_valid_points,
    read_sample_rows,
    make_invalid_rows,
)


def assert_matches_brute_force(results, input_rows):
    points = get_valid_points(input_rows)
    unique_points = np.array(sorted({tuple(point) for _, point in points}), object)
    n = len(unique_points)
    sums = unique_points.sum(axis=0)
    _, singular_values, axes = np.linalg.svd(
        (n * unique_points - sums).astype(float) / n, full_matrices=False
    )
    variances = singular_values**2 / n
    deltas = [(vec_id, n * np.array(point, object) - sums) for vec_id, point in points]
    assert Counter(row[:4] for row in results) == Counter(
        (vec_id, component, n, delta @ delta)
        for vec_id, delta in deltas
        for component in (1, 2, 3, 4)
    )

    whitened = {
        (vec_id, delta @ delta): axes[:4]
        @ delta.astype(float)
        / n
        / np.sqrt(variances[:4])
        for vec_id, delta in deltas
    }
    for i in range(4):
        component_rows = [row for row in results if row.component == i + 1]
        actual, expected = np.array(
            [
                (row.whitened, whitened[row.vec_id, row.deviation][i])
                for row in component_rows
            ]
        ).T
        assert actual == pytest.approx(np.sign(actual @ expected) * expected, abs=1e-9)
        assert [row.explained for row in component_rows] == pytest.approx(
            [variances[i] / variances.sum()] * len(component_rows), rel=1e-12
        )
    (error,) = {row.identity_error for row in results}
    assert 0 < error < 1e-12


def test_matches_brute_force_on_sample_data(spark, tiny_dir):
    assert_matches_brute_force(
        queries.whitened_embeddings(spark, tiny_dir).collect(),
        read_sample_rows(tiny_dir),
    )


def test_fit_deduplicates_vectors_and_preserves_precision_at_large_offset(
    spark, tmp_path
):
    vectors = (
        np.random.default_rng(0).normal(size=(120, 6)) @ np.triu(np.ones((6, 6))) + 1e12
    )
    rows = list(enumerate(vectors.tolist()))
    duplicates = [(vec_id, rows[0][1]) for vec_id in range(1000, 1060)]
    rows += [
        *duplicates,
        *make_invalid_rows(6),
        rows[1],
        (None, rows[2][1]),
        (3, rows[4][1]),
    ]
    assert_matches_brute_force(
        queries.whitened_embeddings(spark, write_data_dir(tmp_path, rows)).collect(),
        rows,
    )


@pytest.mark.parametrize("magnitude", [3, 10**9, 2**62])
def test_covariance_equals_correctly_rounded_exact_value(spark, magnitude):
    rng = np.random.default_rng(1)
    points = np.column_stack(
        [rng.integers(-magnitude, magnitude, (50, 2)), rng.integers(0, 3, 50)]
    ).astype(object)
    sums = points.sum(axis=0).tolist()
    points_df = create_local_dataframe(
        spark, "point array<long>", [points.tolist()]
    ).repartition(4)
    centred = points - np.array([Fraction(total, 50) for total in sums])
    assert (
        polarised_covariance(points_df, 50, sums)
        == (centred.T @ centred / 50).astype(float)
    ).all()


def test_whitens_held_out_rows_and_preserves_other_columns(spark):
    rng = np.random.default_rng(2)
    mixing_matrix = rng.normal(size=(5, 5))
    training, held_out = (
        list(enumerate((rng.normal(size=(3000, 5)) @ mixing_matrix).tolist()))
        for _ in range(2)
    )
    whitened = (
        Whitening.fit(make_dataframe(spark, training))
        .apply(make_dataframe(spark, held_out))
        .collect()
    )
    assert np.cov([row.whitened for row in whitened], rowvar=False) == pytest.approx(
        np.eye(5), abs=0.15
    )
    assert {(row["point"], row["n"], row["a.b"]) for row in whitened} == {
        ("mine", "mine", "mine")
    }


def test_handles_tied_variances_short_vectors_and_zero_variance_component(spark):
    rows = [
        (1, [1.0]),
        (2, [-1.0, 0.0]),
        (3, [0.0, 1.0, 0.0]),
        (4, [0.0, -1.0]),
        (5, []),
        (6, [1.0, 0.0, 0.0]),
    ]
    whitening = Whitening.fit(make_dataframe(spark, rows), scale=1)
    assert (whitening.n, whitening.explained()) == (
        5,
        [0.5, 0.5, 0.0],
    ) and whitening.identity_error < 1e-12
    by_id = {
        row.vec_id: row
        for row in whitening.apply(make_dataframe(spark, rows)).collect()
    }
    assert by_id[1].whitened == by_id[6].whitened and by_id[5].whitened == [0, 0, None]
    assert [by_id[vec_id].deviation for vec_id in (1, 5)] == [25, 0]


def test_single_vector_has_zero_variance(spark, tmp_path):
    results = queries.whitened_embeddings(
        spark, write_data_dir(tmp_path, [(1, [0.5, 0.25])])
    ).collect()
    assert sorted(map(tuple, results)) == [
        (1, component, 1, 0, None, None, 0.0) for component in (1, 2)
    ]


def test_deviation_is_null_on_long_overflow(spark):
    df = make_dataframe(spark, [(1, [1e15]), (2, [-1e15])])
    results = Whitening.fit(df).apply(df).collect()
    assert sorted((row.whitened, row.deviation) for row in results) == [
        ([-1.0], None),
        ([1.0], None),
    ]


def test_fit_rejects_vectors_exceeding_max_dimensions(spark):
    with pytest.raises(ValueError, match="at most"):
        Whitening.fit(make_dataframe(spark, [(1, [1.0] * (MAX_DIMENSIONS + 1))]))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        queries.whitened_embeddings(spark, write_data_dir(tmp_path, [])).collect() == []
    )

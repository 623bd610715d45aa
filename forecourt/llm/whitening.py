"""PCA whitening of embeddings, using the polarisation identity to compute an exact covariance.

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2

Only sums of squares are aggregated: one per centred dimension and one per pairwise sum of dimensions. Values
are integers centred on the floored mean, and the squares are summed without rounding or overflow. This
avoids catastrophic cancellation, so ``eigh`` receives the exact matrix, rounded only once.
Each task emits one total per pair of dimensions, regardless of how many vectors it reads.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm import buffers
from forecourt.llm.frames import large_literal, unpack_columns, workspace
from forecourt.llm.vectors import quantise_vectors

# The covariance matrix is decomposed on the driver, which limits the number of dimensions.
MAX_DIMENSIONS = 4096
BLOCK_ENTRIES = 1 << 18

_DIGIT_BITS = 62
_WIDE_DECIMAL_TYPE = "decimal(38, 0)"


class Whitening(NamedTuple):
    """A whitening transform fitted on ``n`` distinct points with per-dimension totals ``sums``.

    The columns of ``axes`` are the principal components, which explain ``variances`` out of ``total_variance``.
    ``identity_error`` is the maximum absolute difference between the whitened training covariance and the identity.
    """

    scale: int
    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @classmethod
    def fit(
        cls, vectors_df: DataFrame, components: int | None = None, scale: int = 256
    ) -> Whitening:
        """Fit the top ``components`` principal components (all by default) of ``floor(embedding * scale)``.

        Points are deduplicated, so duplicates add no weight. Vectors that are null or have a null or non-finite
        element are skipped, and shorter vectors are zero-padded. Each component's largest-magnitude element is
        positive. Components with tied variances use an arbitrary orthogonal basis, shared by all rows. Other
        columns are ignored, and empty input produces no components.
        """
        with workspace(vectors_df.sparkSession) as tables:
            distinct_df = quantise_vectors(
                vectors_df.select("embedding"), scale
            ).select(_trim_trailing_zeros(F.col("point")), F.size("point"))
            distinct_df = (
                distinct_df.toDF("point", "length")
                .groupBy("point")
                .agg(F.max("length").alias("length"))
            )
            points_df, metrics = tables.measure(
                distinct_df, n=F.count("*"), dimensions=F.max("length")
            )
            n = metrics["n"]
            dimensions = metrics["dimensions"] or 0
            if dimensions > MAX_DIMENSIONS:
                raise ValueError(
                    f"Vectors may have at most {MAX_DIMENSIONS} entries, not {dimensions}."
                )
            if not dimensions:
                return cls(scale, n, [], np.zeros((0, 0)), np.zeros(0), 0.0)
            sums = _column_sums(points_df, dimensions)
            covariance = polarised_covariance(points_df, n, sums)
            axes, variances = _principal_axes(covariance)
            model = cls(
                scale,
                n,
                sums,
                axes[:, :components],
                variances[:components],
                float(np.trace(covariance)),
            )
            return model._replace(identity_error=model._identity_error(points_df))

    def apply(self, vectors_df: DataFrame) -> DataFrame:
        """Return the rows with valid vectors, adding ``whitened`` (one value per component) and ``deviation``.

        Zero-variance components yield null. ``deviation`` is the exact squared norm of ``n`` times the centred
        point, or null if it overflows a long. Both overwrite input columns with the same names. Elements
        beyond the fitted dimensions are ignored.
        """

        @F.arrow_udf("array<double>")
        def whiten(points: pa.Array) -> pa.Array:
            values = pa.array(
                self._project(_to_matrix(points, len(self.sums))).ravel(),
                from_pandas=True,
            )
            return buffers.to_list_array(
                values, np.arange(len(points) + 1) * len(self.variances)
            )

        def centre_and_scale(mean_divmod: Column, dimension: Column) -> Column:
            value = F.coalesce(F.get("point", dimension), F.lit(0))
            return F.try_subtract(
                F.try_multiply(F.try_subtract(value, mean_divmod[0]), F.lit(self.n)),
                mean_divmod[1],
            )

        scaled_diffs = F.transform(
            large_literal(
                [divmod(total, self.n) for total in self.sums], "array<array<long>>"
            ),
            centre_and_scale,
        )
        zero = F.lit(0).cast("long")
        deviation = F.aggregate(
            scaled_diffs, zero, lambda acc, x: F.try_add(acc, F.try_multiply(x, x))
        )
        return unpack_columns(
            quantise_vectors(vectors_df, self.scale),
            whitened=whiten("point"),
            deviation=deviation,
        )

    def explained(self) -> list[float | None]:
        """Return each component's explained variance ratio, which is ``None`` if the total variance is zero."""
        return [
            variance / self.total_variance if self.total_variance else None
            for variance in self.variances.tolist()
        ]

    def _project(self, points: np.ndarray) -> np.ndarray:
        floored_mean, remainders = (
            np.array([divmod(total, self.n) for total in self.sums], float)
            .reshape(-1, 2)
            .T
        )
        stddevs = np.sqrt(np.where(self.variances > 0, self.variances, np.nan))
        return (points - floored_mean - remainders / self.n) @ self.axes / stddevs

    def _identity_error(self, points_df: DataFrame) -> float:
        """Compute ``identity_error`` directly from the whitened points. A leading column of ones gives their means."""
        has_variance = self.variances > 0
        matrix_size = int(has_variance.sum()) + 1

        def compute_partial_gram(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            gram = np.zeros((matrix_size, matrix_size))
            for block in _blocks(batches, len(self.sums)):
                whitened = np.column_stack(
                    [np.ones(len(block)), self._project(block)[:, has_variance]]
                )
                gram += whitened.T @ whitened
            yield pa.record_batch({"cell": np.arange(gram.size), "total": gram.ravel()})

        gram_table = (
            points_df.mapInArrow(compute_partial_gram, "cell long, total double")
            .groupBy("cell")
            .agg(F.sum("total"))
            .toArrow()
        )
        moments = (
            gram_table.sort_by("cell")
            .column(1)
            .to_numpy()
            .reshape(matrix_size, matrix_size)
            / self.n
        )
        covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
        return float(np.abs(covariance - np.eye(matrix_size - 1)).max(initial=0))


def polarised_covariance(points_df: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """Compute the population covariance of ``point``, given the row count ``n`` and per-dimension ``sums``."""
    dimensions = len(sums)
    floored_mean = np.array([total // n for total in sums])

    def compute_partial_square_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(dimensions * (dimensions + 1) // 2, object)
        for block in _blocks(batches, dimensions):
            totals += _sum_squares(block, floored_mean)
        for shift in range(0, int(totals.max()).bit_length(), _DIGIT_BITS):
            digits = ((totals >> shift) % (1 << _DIGIT_BITS)).astype(np.int64)
            yield pa.record_batch(
                {
                    "pair": np.arange(len(totals)),
                    "shift": [shift] * len(totals),
                    "digit": digits,
                }
            )

    partial_sums_df = points_df.select("point").mapInArrow(
        compute_partial_square_sums, "pair long, shift long, digit long"
    )
    digit_sums = (
        partial_sums_df.groupBy("pair", "shift")
        .agg(F.sum(F.col("digit").cast(_WIDE_DECIMAL_TYPE)))
        .toArrow()
    )
    i, j = np.triu_indices(dimensions)
    square_sums = np.zeros(len(i), object)
    for pair, shift, digit in zip(
        *(column.to_pylist() for column in digit_sums.columns)
    ):
        square_sums[pair] += int(digit) << shift

    # The centred values sum to the remainders of the sums, giving an exact correction for flooring the mean.
    remainders = np.array([total % n for total in sums], object)
    scaled_variances = (
        n * square_sums
        - np.where(i == j, remainders[i], remainders[i] + remainders[j]) ** 2
    )
    diagonal = scaled_variances[i == j]
    scaled_covariances = np.where(
        i == j, 2 * scaled_variances, scaled_variances - diagonal[i] - diagonal[j]
    )
    covariance = np.empty((dimensions, dimensions))
    covariance[i, j] = covariance[j, i] = scaled_covariances / (2 * n * n)
    return covariance


def _sum_squares(block: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Return a block's sums of squares for each centred dimension and pairwise sum, in upper-triangular order."""
    fits_int64 = (
        len(block) * (2 * np.abs(block - centre.astype(float)).max()) ** 2 < 2**62
    )
    centred = np.ascontiguousarray(
        (
            block - centre
            if fits_int64
            else block.astype(object) - centre.astype(object)
        ).T
    )
    square_sums = []
    for dimension, values in enumerate(centred):
        pair_sums = centred[dimension:] + values
        pair_sums[0] = values
        square_sums.append(np.einsum("ij,ij->i", pair_sums, pair_sums))
    return np.concatenate(square_sums).astype(object)


def _trim_trailing_zeros(point: Column) -> Column:
    """Strip trailing zeros so that points differing only in zero padding compare equal."""
    trimmed_length = F.array_max(F.transform(point, lambda x, i: F.when(x != 0, i + 1)))
    ends_in_zero = F.try_element_at(point, F.lit(-1)) == 0
    return F.when(
        ends_in_zero, F.slice(point, 1, F.coalesce(trimmed_length, F.lit(0)))
    ).otherwise(point)


def _column_sums(points_df: DataFrame, dimensions: int) -> list[int]:
    exploded_df = points_df.select(F.posexplode("point").alias("dimension", "entry"))
    sums = dict(
        exploded_df.groupBy("dimension")
        .agg(F.sum(F.col("entry").cast(_WIDE_DECIMAL_TYPE)))
        .collect()
    )
    return [int(sums.get(dimension, 0)) for dimension in range(dimensions)]


def _principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit eigenvectors and their eigenvalues, largest first. Eigenvalues within rounding error are zeroed."""
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1], axes[:, ::-1]
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(axes))])
    return axes * signs, np.where(
        variances > variances[0] * len(axes) * np.finfo(float).eps, variances, 0.0
    )


def _blocks(batches: Iterable[pa.RecordBatch], dimensions: int) -> Iterator[np.ndarray]:
    rows_per_block = BLOCK_ENTRIES // dimensions
    for batch in batches:
        for start in range(0, len(batch), rows_per_block):
            yield _to_matrix(batch["point"].slice(start, rows_per_block), dimensions)


def _to_matrix(points: pa.Array, dimensions: int) -> np.ndarray:
    """Build a matrix with one row per point, truncated or zero-padded to ``dimensions``."""
    values, offsets = buffers.flatten_lists(points)
    if (np.diff(offsets) == dimensions).all():
        return values.reshape(len(points), dimensions)
    rows = buffers.offsets_to_parent_indices(offsets)
    columns = np.arange(len(values)) - offsets[rows]
    matrix = np.zeros((len(points), dimensions), np.int64)
    in_bounds = columns < dimensions
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix

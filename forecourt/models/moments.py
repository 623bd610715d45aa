"""Feature cross products: the sufficient statistics for the linear models and price prediction intervals."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.models.datasets import Dataset


def cross_products(
    data: Dataset, fold_col: Column | None = None, n_folds: int = 1
) -> np.ndarray:
    """Sum ``v w'`` over the rows of each fold, where ``v`` is ``[*features, 1, target]``.

    ``w`` is ``v`` without the one-hot indicators of the first categorical feature. Those are mutually
    exclusive and each one's square equals its product with 1, so their columns are redundant. Omitting
    them keeps the result size linear in that feature's cardinality.

    One-hot columns are never materialized. Spark aggregates the products of the few other terms by fold and
    level, and the same sums fill the indicator rows of the matrix, so one pass supports any number of fits.
    """
    layout = data.layout
    terms = [
        *(f"double({name})" for name in layout.numerics),
        "1D",
        f"double({data.target})",
    ]
    left, right = np.triu_indices(len(terms))
    sums = F.expr(
        f"array({', '.join(f'sum({terms[i]} * {terms[j]})' for i, j in zip(left, right))})"
    )
    aggregated_df = (
        layout.encode(data.rows)
        .groupBy(
            (F.lit(0) if fold_col is None else fold_col).alias("_fold"),
            F.array(*layout.positions()).alias("positions"),
        )
        .agg(sums.alias("sums"))
    )

    size = layout.width + 2
    n_numeric = len(layout.numerics)
    n_omitted = len(layout.vocabularies[0].levels)
    products = np.zeros((n_folds, size, size - n_omitted))
    block = np.empty((len(terms), len(terms)))
    for fold_idx, positions, totals in aggregated_df.collect():
        block[left, right] = block[right, left] = totals
        # An active indicator has the same products as the constant 1.
        active_positions = [position for position in positions if position is not None]
        block_idx = np.array([*range(len(terms)), *[n_numeric] * len(active_positions)])
        row_idx = np.array([*range(n_numeric), size - 2, size - 1, *active_positions])
        has_column = (row_idx < n_numeric) | (row_idx >= n_numeric + n_omitted)
        col_idx = np.where(row_idx < n_numeric, row_idx, row_idx - n_omitted)[
            has_column
        ]
        products[fold_idx][np.ix_(row_idx, col_idx)] += block[
            np.ix_(block_idx, block_idx[has_column])
        ]
    return products

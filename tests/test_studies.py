"""Tests for model studies on the sample tables: output rows and accuracy on held-out adverts."""

import math

import numpy as np
import pandas as pd
import pytest

from forecourt.models import logistic
from tests.support import (
    assert_same_rows,
    select_columns,
    run_jobs,
    run_named_query,
    build_value_design_matrix,
)

OTHER_JOBS = """
    omv_model_comparison omv_model value_model interval_coverage interval_stats sale_model boosted_classifier
    kernel_classifier roc_auc holdout_split stratified_split approx_spec_medians approx_brand_quartiles
""".split()


@pytest.fixture(scope="module")
def design(sample_dir):
    design_df = pd.DataFrame(run_named_query(sample_dir, "design_matrix"))
    return design_df, build_value_design_matrix(design_df, design_df["model"])


def _r_squared(actual, predicted):
    return 1 - np.mean((actual - predicted) ** 2) / np.var(actual)


def _assert_frame_matches(df, expected, *columns):
    normalized_df = df[list(columns)].astype(object).where(df.notna(), None)
    assert_same_rows(
        normalized_df.to_dict("records"), select_columns(expected, *columns)
    )


def test_baseline_and_log_target_are_configurable(spark, tiny_dir):
    baseline = max(row["model"] for row in run_named_query(tiny_dir, "design_matrix"))
    options = {
        "design_matrix": {"baseline": baseline},
        "value_model": {"log_target": True},
    }
    design_df, predictions_df = (
        pd.DataFrame(job.result())
        for job in run_jobs(spark, options, tiny_dir, **options).values()
    )
    assert set(design_df[design_df["model_position"].isna()]["model"]) == {baseline}
    assert _r_squared(predictions_df["ln_value"], predictions_df["predicted"]) > 0.6


def _is_within_rank_error(estimate, values, quantile):
    values = np.sort(values.dropna())
    if len(values) == 0:
        return np.isnan(estimate)
    min_rank = max(1, math.floor((quantile - 0.01) * len(values)))
    max_rank = min(len(values), math.ceil((quantile + 0.01) * len(values)) + 1)
    return values[min_rank - 1] <= estimate <= values[max_rank - 1]

"""Test the operators on small inputs: thresholds, ties, and edge cases not covered by the sample tables."""

import random
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.operators import (
    cleaning,
    correlation,
    dealers,
    distributions,
    eligibility,
    market,
    quantiles,
    requests,
    valuation,
)
from forecourt.operators.joins import materialize_lookup, exclude_existing_rows
from forecourt.operators.ordering import with_position
from forecourt.sources import schemas
from tests.support import assert_same_rows, make_dataframe, select_columns, collect_rows


@pytest.fixture
def many_slices(set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)


def _make_value_counts(spark, values_by_group):
    rows = [(group, x) for group, values in values_by_group.items() for x in values]
    return quantiles.value_counts(
        make_dataframe(spark, "name string, x double", rows), ["name"]
    )


def test_positions_are_contiguous_across_partitions(spark, many_slices):
    rows = [
        (group, key)
        for group, size in (("hot", 2_000), (None, 5), ("one", 1))
        for key in range(size)
    ]
    random.Random(1).shuffle(rows)
    numbered = collect_rows(
        with_position(
            make_dataframe(spark, "name string, key int", rows),
            "place",
            ["key"],
            ["name"],
        )
    )
    assert len(numbered) == len(rows)
    assert all(row["place"] == row["key"] for row in numbered)


def test_exact_quantiles_match_numpy_across_partitions(spark, many_slices):
    rng = np.random.default_rng(2)
    values = {
        "hot": [7.0] * 1_000 + rng.normal(7, 3, 2_000).tolist(),
        "pair": [1.0, 2.0],
        None: [-4.0],
    }
    result_df = quantiles.exact_quantiles(
        _make_value_counts(spark, values | {"void": [None]}),
        ["name"],
        quantiles.QUARTILES,
    )
    columns = ("lowest", "q1", "median", "q3", "highest")
    expected = [
        {
            "name": name,
            "n_rows": len(xs),
            **dict(zip(columns, np.quantile(xs, [0, 0.25, 0.5, 0.75, 1]).tolist())),
        }
        for name, xs in values.items()
    ]
    assert_same_rows(result_df, expected)


def test_histogram_handles_constant_and_nearly_constant_values(spark):
    bins = collect_rows(
        distributions.compute_histogram(
            _make_value_counts(spark, {"flat": [3.0] * 5, "spike": [0.0] * 15 + [8.0]}),
            ["name"],
        )
    )
    assert sorted(
        (row["name"], row["bin_lower"], row["bin_upper"], row["n_rows"]) for row in bins
    ) == [
        ("flat", 3, 3, 5),
        *(("spike", 2 * i, 2 * i + 2, n) for i, n in enumerate([15, 0, 0, 1])),
    ]


def test_kde_integrates_to_one_and_skips_constant_groups(spark):
    counts_df = _make_value_counts(
        spark, {"flat": [3.0] * 5, "single": [1.0], "two": [0.0, 0.0, 10.0]}
    )
    curve = sorted(
        collect_rows(distributions.compute_gaussian_kde(counts_df, ["name"])),
        key=lambda row: row["x"],
    )
    assert {row["name"] for row in curve} == {"two"}
    assert np.trapezoid(
        [row["density"] for row in curve], [row["x"] for row in curve]
    ) == pytest.approx(1, abs=0.01)


def test_correlation_is_pairwise_and_null_for_constant_column(spark):
    rows = [
        (1.0, 2.0, 0.1, None),
        (2.0, 4.0, 0.1, None),
        (3.0, None, 0.1, None),
        (None, 9.0, 5.0, None),
    ] * 7
    df = make_dataframe(spark, "a double, b double, c double, d double", rows)
    by_pair = {
        row["var_a"] + row["var_b"]: row
        for row in collect_rows(correlation.compute_correlations(df, df.columns))
    }
    assert (by_pair["ba"]["n_rows"], by_pair["ba"]["correlation"]) == (
        14,
        pytest.approx(1),
    )
    assert (by_pair["ca"]["n_rows"], by_pair["ca"]["correlation"]) == (21, None)
    assert (by_pair["da"]["n_rows"], by_pair["da"]["correlation"]) == (0, None)


def test_competitor_count_handles_arbitrary_price_bounds(spark, many_slices):
    rng = random.Random(3)
    prices = [50.0] * 300 + [float(rng.randrange(100)) for _ in range(600)] + [49.5]
    bands = [(i, rng.randrange(-5, 105), rng.randrange(-5, 105)) for i in range(200)]
    bands += [(-1, 50, 50), (-2, None, 70), (-3, 10, None)]
    cars = [
        {"availability": "Available", "price": price} for price in [*prices, None]
    ] + [{"availability": "SOLD", "price": 50}]
    bands_df = make_dataframe(
        spark, "request_id long, price_lower long, price_upper long", bands
    )
    result_df = market.with_competition(
        bands_df, make_dataframe(spark, schemas.CARS, cars)
    )
    expected = {
        request_id: (
            0
            if None in bounds
            else sum(bounds[0] <= price <= bounds[1] for price in prices)
        )
        for request_id, *bounds in bands
    }
    assert {
        row["request_id"]: row["price_comp"] for row in collect_rows(result_df)
    } == expected


def test_frequent_model_requires_eleven_adverts(spark):
    cars = [{"model": "ten"}] * 10 + [{"model": "eleven"}] * 11 + [{"model": None}] * 20
    expected = [{"model": "eleven", "adverts": 11, "has_sold": False}]
    assert_same_rows(
        eligibility.frequent_models(make_dataframe(spark, schemas.CARS, cars)), expected
    )


def test_top_dealer_requires_eleven_sales_averaging_at_most_seven_days(spark):
    sales = (
        [("edge", 7)] * 11
        + [("few", 1)] * 10
        + [(None, 1)] * 11
        + [("slow", 8)] * 11
        + [("undated", None)] * 11
    )
    df = make_dataframe(spark, "company string, days_to_sell int", sales)
    assert {
        row["company"]
        for row in collect_rows(dealers.with_top_dealer(df))
        if row["is_top_dealer"]
    } == {"edge"}
    assert not any(
        row["is_top_dealer"]
        for row in collect_rows(dealers.with_top_dealer(df, judged_on=df.limit(10)))
    )


def test_category_flags_split_only_on_comma_space(spark):
    categories = ["A,  b,, c, ", "COE Car,Premium Ad Car", "coe CAR, İ x", ","]
    flagged = collect_rows(
        valuation.with_category_flags(
            make_dataframe(spark, "category string", zip(categories))
        )
    )
    expected = [
        sorted(
            {
                "is_" + token.lower().replace(" ", "_")
                for token in text.split(", ")
                if token
            }
        )
        for text in categories
    ]
    assert [row["flags"] for row in flagged] == expected
    assert [row["is_coe_car"] for row in flagged] == [0, 0, 1, 0]


@pytest.mark.parametrize(
    ("halve_all", "expected"),
    [(False, [20_000, 40_000, 7]), (True, [20_000, 20_000, 7])],
)
def test_fill_coe_halves_only_five_year_renewals_unless_halve_all(
    spark, halve_all, expected
):
    cars = [(0, "k", True, None), (1, "k", False, None), (2, "k", True, 7)]
    cars_df = make_dataframe(
        spark, "id int, coe_my_cat string, has_5yr_coe boolean, coe double", cars
    )
    premiums_df = make_dataframe(
        spark, "coe_my_cat string, value double", [("k", 40_000)]
    )
    assert [
        row["coe"]
        for row in collect_rows(
            valuation.fill_coe(cars_df, premiums_df, halve_all).orderBy("id")
        )
    ] == expected


def test_coe_terms_for_previously_renewed_car(spark):
    car = {
        "list_title": "X (COE till 03/2028)",
        "reg_date": date(2008, 3, 5),
        "date_posted": date(2019, 2, 5),
    }
    (row,) = collect_rows(
        valuation.with_coe_terms(
            make_dataframe(spark, schemas.CARS, [car | {"engine_cap": 2000}])
        )
    )
    assert (
        row["coe_expiry_date"],
        row["month_to_coe_expiry"],
        row["coe_my_cat"],
    ) == (date(2028, 3, 1), 109, "Mar-2018-CAT_B")


@pytest.mark.parametrize(
    ("known", "expected"),
    [
        ([(0, 0, 0.0), (0, 10, 100.0), (1, 0, 0.0), (1, 10, 10.0)], [-50.0, -5.0]),
        ([(0, 0, 0.0), (0, 10, 100.0), (1, 10, 10.0)], [-50.0, -27.5]),
        ([(0, 10, 100.0), (1, 10, 10.0)], [None, None]),
    ],
)
def test_mileage_imputation_uses_group_regression_with_pooled_fallback(
    spark, known, expected
):
    rows = [*known, (0, -5, None), (1, -5, None)]
    imputed_df = cleaning.fill_mileage(
        make_dataframe(
            spark, "is_low_mileage_car int, veh_age_mths int, mileage double", rows
        )
    )
    assert [row["mileage"] for row in collect_rows(imputed_df)] == pytest.approx(
        [*(row[2] for row in known), *expected]
    )


@pytest.mark.parametrize(("day_count_years", "months_left"), [(False, 15), (True, 14)])
def test_derived_request_fields_match_worked_example(
    spark, day_count_years, months_left
):
    form = dict.fromkeys(requests.REQUIRED_FIELDS, "1") | {
        "reg_month": "5",
        "omv": "26000",
        "coe": "35000",
    }
    forms = [
        form
        | {
            "request_id": year,
            "requested_at": datetime(2019, 3, 31, 20, tzinfo=UTC),
            "reg_year": str(year),
        }
        for year in (2010, 2012)
    ]
    model_lookup = materialize_lookup(make_dataframe(spark, "model string", [("1",)]))
    validated_df = requests.validate_quote_forms(
        make_dataframe(spark, schemas.QUOTE_REQUESTS, forms), model_lookup
    )
    older, newer = collect_rows(
        requests.with_derived_fields(validated_df, day_count_years).orderBy(
            "request_id"
        )
    )
    assert older["month_to_coe_expiry"] == months_left
    assert_same_rows(
        select_columns([newer], *requests.DERIVED_FIELDS),
        [
            dict(
                zip(
                    requests.DERIVED_FIELDS,
                    (81, 39, 0, 28_400.0, 11_375.0, 18_460.0, 29_835.0, 29_835),
                )
            )
        ],
    )


def test_exclude_existing_rows_uses_null_safe_equality(spark):
    existing_df = make_dataframe(spark, "a string, b double", [("x", None), ("y", 1.0)])
    incoming_df = make_dataframe(
        spark, "a string, b double", [("x", None), ("y", None), ("y", None)]
    )
    assert_same_rows(
        exclude_existing_rows(existing_df, incoming_df), [{"a": "y", "b": None}]
    )


def test_approx_quantiles_stay_within_rank_error(spark):
    ranks_df = spark.range(1, 200_001, numPartitions=8).select(
        F.col("id").cast("double").alias("x")
    )
    (row,) = collect_rows(
        ranks_df.agg(quantiles.approx_quantile("x", [0.25, 0.5, 0.75]).alias("found"))
    )
    assert row["found"] == pytest.approx(
        [50_000, 100_000, 150_000], abs=200_000 * quantiles.RANK_ERROR
    )

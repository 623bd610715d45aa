"""Test reports on two small synthetic datasets against hand-calculated results.

The data covers both sides of every threshold and every tie, so changing any of them fails a test.
"""

from datetime import date

import pytest

from tests.odd_tables import make_listing
from tests.support import assert_same_rows, select_columns, run_jobs, write_tables

CAR_DEFAULTS = {
    "list_title": "A car",
    "availability": "SOLD",
    "type_of_veh": "Sedan",
    "manufactured": 2015,
    "reg_date": date(2015, 1, 15),
    "date_posted": date(2019, 1, 15),
    "days_to_sell": 7,
    "price": 50_000,
    "dereg_value": 30_000,
    "arf": 20_000,
    "coe": 40_000,
    "omv": 20_000,
    "engine_cap": 1600,
    "power": 100,
    "curb_weight": 1200,
    "mileage": 50_000,
}


def make_car(list_id, model, brand, **overrides):
    return (
        CAR_DEFAULTS | {"list_id": list_id, "model": model, "brand": brand} | overrides
    )


# Model A just meets the minimum row count and has one row for each exclusion rule.
QUALITY_RULE_TABLES = {
    "cars": [
        make_car(
            "kept",
            "A",
            "Ava",
            dereg_value=None,
            power=None,
            curb_weight=None,
            fuel_type="Diesel (Euro 5)",
        ),
        *[
            make_car(
                "barely",
                "A",
                "Ava",
                manufactured=2001,
                price=6,
                dereg_value=5,
                power=40,
                availability="Available",
            )
        ]
        * 2,
        make_car("too_old", "A", "Ava", manufactured=2000, power=9_000),
        make_car("no_price", "A", "Ava", price=5),
        make_car("no_reg_date", "A", "Ava", reg_date=None),
        make_car("off_peak", "A", "Ava", opc_scheme="OPC"),
        make_car("no_arf", "A", "Unsound", arf=None),
        make_car(
            "no_dereg_value", "A", "Ava", dereg_value=None, coe=None, curb_weight=1600
        ),
        make_car(
            "no_value",
            "A",
            None,
            price=30_000,
            power=None,
            curb_weight=None,
            type_of_veh="Van",
        ),
        make_car(
            "incomplete",
            "A",
            "AVA",
            power=None,
            no_of_owners=3,
            fuel_type="Diesel-Electric",
        ),
        *[make_car("rare_model", "Rare", "Rara")] * 10,
        *(
            make_car("never_sold", "B", brand, availability="Sold")
            for brand in ["Toyota", "TOYOTA", *["Una"] * 9]
        ),
        make_car("no_model", None, "Nulla"),
    ]
}

# Q1 is 100 and Q3 is 120, so 70 and 150 fall exactly on the 1.5 * IQR outlier bounds.
OMVS = [69, 70, 100, 100, 110, 110, 110, 120, 120, 150, 151]
DAYS_TO_SELL = [6, 8, *[7] * 9]
MARKET_TABLES = {
    "cars": [
        *(
            make_car(
                f"m{i}",
                "M",
                "Bea",
                omv=omv,
                engine_cap=1490 + omv,
                days_to_sell=DAYS_TO_SELL[i],
            )
            for i, omv in enumerate(OMVS)
        ),
        make_car("private", "M", None, omv=None, days_to_sell=None),
        *(
            make_car(
                "twice", "M", "Abe", omv=None, price=price, availability="Available"
            )
            for price in (40_000, 60_000)
        ),
        *(
            make_car("wide", "Wide", "W", power=power, availability="Available")
            for power in (89, 100, 111)
        ),
        make_car("wide", "Wide", "W", power=None),
        *(
            make_car("edge", "Edge", "E", power=power, availability="available")
            for power in (90, 100, 110)
        ),
    ],
    "listings": [
        *(make_listing(f"m{i}", "renamed") for i in range(11)),
        *[make_listing("m0", "busy")] * 11,
        *[make_listing("twice", "unknown")] * 2,
        make_listing("carless", "nameless"),
    ],
    "dealers": [
        *(
            {"dealer_id": "renamed", "company": company}
            for company in ("Old", "Old", "New", None)
        ),
        {"dealer_id": "busy", "company": "Zed"},
        *[{"dealer_id": "nameless"}] * 2,
    ],
    "salespeople": [
        {"salesperson_name": name, "person_id": "1", "dealer_id": "busy"}
        for name in ("Lo", "Lo", " Lo")
    ],
    "coe_wide": [
        {"bid_year": 2002, "bid_month": "Mar", "cat_a": 1000, "cat_b": 2001},
        {"bid_year": 2012, "bid_month": "Mar", "cat_a": 3000, "cat_b": 4001},
    ],
    "autofill_requests": [
        {
            "request_id": request_id,
            "model": " M",
            "brand": "Bea",
            "reg_month": "mAR",
            "reg_year": "2002",
        }
        | overrides
        for request_id, overrides in enumerate(
            [
                {},
                {"coe_extend": "10"},
                {"coe_extend": "5"},
                {"reg_month": "Apr"},
                {"brand": " "},
                {"reg_year": "0999"},
                {"coe_extend": "7"},
                {"brand": "Abe"},
            ]
        )
    ],
}

ELIGIBLE_IDS = ["kept", "barely", "barely", "no_dereg_value", "no_value", "incomplete"]
SINGLE_VIOLATION_IDS = ["too_old", "no_price", "no_reg_date", "off_peak", "no_arf"]

# Job name -> (input tables, columns to compare, all expected rows).
EXPECTED = {
    "quality_filter": (
        QUALITY_RULE_TABLES,
        "list_id",
        [
            (list_id,)
            for list_id in [
                *ELIGIBLE_IDS,
                *["rare_model"] * 10,
                *["never_sold"] * 11,
                "no_model",
            ]
        ],
    ),
    "eligible_cars": (
        QUALITY_RULE_TABLES,
        "list_id",
        [(list_id,) for list_id in ELIGIBLE_IDS],
    ),
    "group_mean_impute": (
        QUALITY_RULE_TABLES,
        "list_id power curb_weight no_of_owners fuel_type",
        [
            ("kept", 60.0, 1300.0, 1.0, "Diesel"),
            *[("barely", 40.0, 1200.0, 1.0, "Petrol")] * 2,
            ("no_dereg_value", 100.0, 1600.0, 1.0, "Petrol"),
            ("no_value", None, None, 1.0, "Petrol"),
            ("incomplete", None, 1200.0, 3.0, "Diesel-Electric"),
        ],
    ),
    "clean_cars": (
        QUALITY_RULE_TABLES,
        "list_id veh_age_mths month_to_coe_expiry coe_rebate parf_rebate road_tax dereg_value value",
        [
            ("kept", 48, 72, 24_000.0, 15_000.0, 742.9, 39_000.0, 11_000.0),
            *[("barely", 48, 72, 24_000.0, 15_000.0, 742.9, 5.0, 1.0)] * 2,
            ("incomplete", 48, 72, 24_000.0, 15_000.0, 742.9, 30_000.0, 20_000.0),
        ],
    ),
    "eligibility_funnel": (
        QUALITY_RULE_TABLES,
        "step_no outcome n_rows adverts",
        [
            (1, "no_model", 1, 1),
            (2, "rare_model", 10, 1),
            *(
                (step, outcome, 1, 1)
                for step, outcome in enumerate(SINGLE_VIOLATION_IDS, 3)
            ),
            (8, "never_sold", 11, 1),
            *(
                (step, outcome, 1, 1)
                for step, outcome in enumerate(
                    ["no_dereg_value", "no_value", "incomplete"], 9
                )
            ),
            (12, "kept", 3, 2),
        ],
    ),
    "brand_vocabulary": (
        QUALITY_RULE_TABLES,
        "brand brand_no",
        [("AVA", 0), ("Ava", 1), ("TOYOTA", 2), ("Una", 3)],
    ),
    "dedupe_rows": (
        MARKET_TABLES,
        "table_name dealer_id rows_before rows_after",
        [
            ("listings", "renamed", 11, 11),
            ("listings", "busy", 11, 1),
            ("listings", "unknown", 2, 1),
            ("listings", "nameless", 1, 1),
            ("dealers", "renamed", 4, 3),
            ("dealers", "busy", 1, 1),
            ("dealers", "nameless", 2, 1),
            ("salespeople", "busy", 3, 2),
        ],
    ),
    "store_reconciliation": (
        MARKET_TABLES,
        "list_id problem",
        [
            ("carless", "listing_without_car"),
            *(
                (list_id, "car_without_listing")
                for list_id in ("private", "wide", "edge")
            ),
            ("m0", "several_dealers"),
            ("twice", "unknown_dealer"),
            *((list_id, "repeated_car") for list_id in ("twice", "wide", "edge")),
            ("wide", "status_conflict"),
        ],
    ),
    "available_listings": (
        MARKET_TABLES,
        "list_id query_url",
        [("twice", make_listing("twice", "unknown")["query_url"])],
    ),
    "model_catalog": (
        MARKET_TABLES,
        "model_id model brand",
        [(0, "M", "Bea"), (1, "M", None)],
    ),
    "model_supply": (MARKET_TABLES, "model num_models", [("M", 2), ("Wide", 3)]),
    "top_dealer_per_model": (
        MARKET_TABLES,
        "model top_dealer top_dealer_sold",
        [("M", "New", 11)],
    ),
    "market_overview": (
        MARKET_TABLES,
        "model_id brand num_models top_dealer top_dealer_sold",
        [(0, "Bea", 2, "New", 11), (1, None, 2, "New", 11)],
    ),
    "power_dispersion": (
        MARKET_TABLES,
        "model power power_sd",
        [("Wide", power, 11.0) for power in (89.0, 100.0, 111.0, None)],
    ),
    "brand_ranking": (
        MARKET_TABLES,
        "brand adverts median_price count_rank price_rank",
        [("Bea", 11, 50_000.0, 1, 2), ("Abe", 2, 50_000.0, 2, 1)],
    ),
    "listing_dealers": (
        MARKET_TABLES,
        "list_id dealer_id company",
        [
            *(
                (f"m{i}", "renamed", company)
                for i in range(11)
                for company in ("Old", "New")
            ),
            ("m0", "busy", "Zed"),
        ],
    ),
    "sold_with_dealer": (
        MARKET_TABLES,
        "list_id company is_top_dealer quick_sale",
        [
            *(
                (f"m{i}", company, 1, int(i != 1))
                for i in range(11)
                for company in ("Old", "New")
            ),
            ("m0", "Zed", 0, 1),
            ("private", None, 0, 0),
        ],
    ),
    "box_outliers": (
        MARKET_TABLES,
        "chart group_name x side n_rows",
        [
            ("omv_by_brand", "Bea", 69.0, "low", 1),
            ("omv_by_brand", "Bea", 151.0, "high", 1),
            ("log10_value_by_owners", "1", 4.0, "low", 1),
            ("log10_value_by_owners", "1", 4.4771212547, "high", 1),
            *(
                ("days_by_company", company, 6.0, "low", 1)
                for company in ("Old", "New")
            ),
            *(
                ("days_by_company", company, 8.0, "high", 1)
                for company in ("Old", "New")
            ),
        ],
    ),
    "box_stats": (
        MARKET_TABLES,
        "chart group_name n_rows whisker_low q1 median q3 whisker_high outliers",
        [
            ("omv_by_brand", "Bea", 11, 70.0, 100.0, 110.0, 120.0, 150.0, 2),
            ("value_by_brand", "Bea", 11, *[20_000.0] * 5, 0),
            (
                "value_by_brand",
                "Abe",
                2,
                10_000.0,
                15_000.0,
                20_000.0,
                25_000.0,
                30_000.0,
                0,
            ),
            ("log10_value_by_owners", "1", 14, *[4.3010299957] * 5, 2),
            ("power_by_model", "Wide", 3, 89.0, 94.5, 100.0, 105.5, 111.0, 0),
            *(
                ("days_by_company", company, 11, *[7.0] * 5, 2)
                for company in ("Old", "New")
            ),
        ],
    ),
    "coe_lookup": (
        MARKET_TABLES,
        "request_id reject_reason coe_my_cat est_coe",
        [
            (0, None, "Mar-2002-CAT_B", 2001),
            (1, None, "Mar-2012-CAT_B", 4001),
            (2, None, "Mar-2012-CAT_B", 2000),
            (3, None, "Apr-2002-CAT_B", None),
            (4, "missing_field", None, None),
            (5, "bad_date", None, None),
            (6, "bad_renewal", None, None),
            (7, "unknown_model", None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_reports(tables, *extra_jobs):
        job_names = [
            name
            for name, (input_tables, *_) in EXPECTED.items()
            if input_tables is tables
        ]
        return run_jobs(
            spark,
            [*job_names, *extra_jobs],
            write_tables(tmp_path_factory.mktemp("market"), **tables),
        )

    return run_reports(QUALITY_RULE_TABLES) | run_reports(MARKET_TABLES, "trend_lines")


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    _, columns, expected = EXPECTED[name]
    assert_same_rows(
        select_columns(results[name].result(), *columns.split()),
        [dict(zip(columns.split(), row)) for row in expected],
    )


def test_trend_lines(results):
    lines = {
        (row["target"], row["feature"]): row for row in results["trend_lines"].result()
    }
    exact_fit = lines["omv", "engine_cap"]
    undefined_fit = lines["value", "power"]
    assert (
        exact_fit["n_rows"],
        exact_fit["slope"],
        exact_fit["intercept"],
    ) == pytest.approx((11, 1, -1490))
    assert (
        lines["value", "price"]["slope"],
        lines["value", "price"]["intercept"],
    ) == pytest.approx((1, -30_000))
    assert (
        undefined_fit["n_rows"],
        undefined_fit["slope"],
        undefined_fit["intercept"],
        len(lines),
    ) == (14, None, None, 36)


def test_jobs_handle_high_cardinality_model_column(spark, tmp_path):
    cars = [make_car(str(i), f"model {i % 6_000}", "Bea") for i in range(66_000)]
    futures = run_jobs(
        spark,
        ["standardize", "stratified_split", "design_matrix"],
        write_tables(tmp_path, cars=cars),
    )
    assert {len(future.result()) for future in futures.values()} == {66_000}
    assert {row["model_position"] for row in futures["design_matrix"].result()} == {
        None,
        *range(7, 6_006),
    }

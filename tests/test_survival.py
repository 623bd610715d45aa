"""Tests for sale curves on a few synthetic adverts, checked against hand-calculated values."""

from datetime import date

from forecourt.operators import survival
from tests.support import assert_same_rows, make_dataframe

COLUMNS = (
    "scope",
    "group_name",
    "day_no",
    "at_risk",
    "n_sold",
    "n_unsold",
    "share_sold",
)


def test_unsold_adverts_are_censored_at_report_date(spark):
    cars_df = make_dataframe(
        spark,
        "model string, availability string, days_to_sell int, date_posted date",
        [
            ("A", "SOLD", -3, None),
            ("A", "Available", 1, date(2019, 2, 26)),
            *[("A", "SOLD", 5, None)] * 2,
            ("A", "Available", None, date(2019, 2, 23)),
            ("all", "Available", None, date(2019, 3, 9)),
            ("all", "SOLD", 2, None),
            ("A", "SOLD", None, date(2019, 1, 1)),
            ("A", "Available", 4, None),
            ("A", "Sold", 4, date(2019, 1, 1)),
            ("A", None, 4, date(2019, 1, 1)),
        ],
    )
    expected = [
        ("model", "A", 0, 5, 1, 0, 1 / 5),
        ("model", "A", 2, 4, 0, 1, 1 / 5),
        ("model", "A", 5, 3, 2, 1, 11 / 15),
        ("model", "all", 0, 2, 0, 1, 0.0),
        ("model", "all", 2, 1, 1, 0, 1.0),
        ("market", "all", 0, 7, 1, 1, 1 / 7),
        ("market", "all", 2, 5, 1, 1, 11 / 35),
        ("market", "all", 5, 3, 2, 1, 27 / 35),
    ]
    curves_df = survival.compute_sale_curves(
        survival.compute_advert_durations(cars_df, date(2019, 2, 28))
    )
    assert_same_rows(curves_df, [dict(zip(COLUMNS, row)) for row in expected])

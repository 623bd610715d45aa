"""Tests that price and status history is independent of how pages are split across incremental runs."""

from datetime import date, timedelta

import pytest

from forecourt.plans.history import advert_history
from forecourt.sources.changes import MergeOnReadTable
from tests import brute_force
from tests.odd_tables import START, make_advert_page, make_listing, make_page
from tests.support import assert_same_rows, collect_rows, write_tables

REPRICED = make_listing("1", "a")
STORED = make_listing("2", "a")
BASE_CAR = {"list_id": "2", "date_scraped": date(2019, 3, 1)}
CARS = [
    BASE_CAR | {"availability": "Available", "price": 1},
    BASE_CAR | {"availability": "SOLD", "price": 9},
    BASE_CAR | {"availability": "SOLD", "price": 8},
    BASE_CAR | {"availability": "SOLD"},
    BASE_CAR | {"date_scraped": date(2019, 3, 2), "price": 5},
    {"list_id": "3", "price": 4},
]
# Synthetic crawls. The second has a late-arriving page that falls between two pages of the first,
# and a later fetch with a tied timestamp.
CRAWLS = [
    [
        *(make_advert_page(hour, REPRICED, hour, price=100) for hour in (1, 2, 30)),
        make_advert_page(40, REPRICED, hour=40, price=70),
        make_page(41, "advert", REPRICED["query_url"], None, hour=30),
        make_advert_page(42, {"query_url": "info.php?ID=x&info.php?ID=1"}, hour=35),
    ],
    [
        make_advert_page(50, REPRICED, hour=20, price=90),
        make_advert_page(51, REPRICED, hour=40, price=100),
    ],
    [make_advert_page(60, STORED, hour=0.5, price=7)],
]


def test_incremental_runs_match_full_run_despite_late_pages_and_failure(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data",
        cars=CARS,
        raw_pages=[row for crawl in CRAWLS for row in crawl],
    )
    crawl_dirs = [
        write_tables(tmp_path / str(i), raw_pages=crawl)
        for i, crawl in enumerate(CRAWLS)
    ]
    history_dir = tmp_path / "history"

    advert_history(spark, data_dir, str(history_dir), crawl_dirs[0])
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(MergeOnReadTable, "upsert")
        advert_history(spark, data_dir, str(history_dir), crawl_dirs[1])
    actual = collect_rows(
        advert_history(spark, data_dir, str(history_dir), crawl_dirs[2])
    )
    assert_same_rows(actual, brute_force.advert_history(data_dir))

    def summarize_row(row):
        hours = (row["last_seen"] - START) / timedelta(hours=1)
        return (
            row["list_id"],
            row["version_no"],
            row["price"],
            row["price_change"],
            hours,
        )

    assert sorted(map(summarize_row, actual)) == [
        ("1", 1, 100, None, 2),
        ("1", 2, 90, -10, 20),
        ("1", 3, 100, 10, 40),
        ("2", 1, 8, None, -23.5),
        ("2", 2, 7, -1, 0.5),
    ]

    paths_before_rerun = set(history_dir.rglob("*"))
    assert_same_rows(advert_history(spark, data_dir, str(history_dir)), actual)
    assert set(history_dir.rglob("*")) == paths_before_rerun

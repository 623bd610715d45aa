"""Test that extraction from malformed advert pages matches an HTML parser and is about as fast as from well-formed ones.

All pages are synthetic and deliberately malformed.
"""

import random
import re
import time

import pytest

from forecourt.operators import advert_pages
from forecourt.sources import schemas
from tests import brute_force
from tests.odd_tables import TABLE_TAG, make_page
from tests.random_pages import RandomPageGenerator
from tests.support import (
    assert_same_rows,
    make_dataframe,
    collect_rows,
    run_jobs,
    run_named_query,
    write_tables,
)

PRICE_ROW = "<tr><td class=label>Price</td><td>$7</td></tr>"
DATES_TAG = "<div id=usedcar_postdate>"
TITLE_TAG = "<a class=link_redbanner>"
N_REPEATS = 16_000

# Each case pairs a page that repeats one markup error with the expected field values.
MALFORMED_CASES = {
    "unclosed tables": (
        (TABLE_TAG + PRICE_ROW) * N_REPEATS,
        {"detail_tables": N_REPEATS, "price": 7},
    ),
    "deep tables": (
        f"{TABLE_TAG}<tr><td>" * N_REPEATS
        + PRICE_ROW
        + "</td></tr></table>" * N_REPEATS,
        {"detail_tables": N_REPEATS, "price": 7},
    ),
    "unclosed cells": (
        f"{TABLE_TAG}<tr><td class=label>Category<td>" * N_REPEATS,
        {"category": "Category" * (N_REPEATS - 1)},
    ),
    "stray ends": (
        "</table>" * N_REPEATS
        + TABLE_TAG
        + PRICE_ROW
        + "</table>" * N_REPEATS
        + DATES_TAG,
        {"status": "no_dates", "price": 7},
    ),
    "unclosed divs": (
        TABLE_TAG
        + DATES_TAG * N_REPEATS
        + "<div id=gallery_holder><img src=a>" * N_REPEATS,
        {"img_links": ["a"]},
    ),
    "unclosed links": (
        TABLE_TAG + f"{TITLE_TAG}x" * N_REPEATS,
        {"list_title": "x" * N_REPEATS},
    ),
    "unended tags": (
        TABLE_TAG + PRICE_ROW + "<div <img <a <table <td " * N_REPEATS,
        {"detail_tables": 1, "price": 7},
    ),
    "unclosed brackets": (
        f"{TABLE_TAG}{TITLE_TAG}Ulo (new){'(' * 10 * N_REPEATS}</a>",
        {"model": "Ulo " + "(" * 10 * N_REPEATS},
    ),
    "many labels": (
        TABLE_TAG
        + "".join(f"<tr><td class=label>{i}<td>x" for i in range(N_REPEATS))
        + PRICE_ROW * 2,
        {"price": 7},
    ),
}


@pytest.fixture(scope="module")
def extract(spark):
    """Provide a function that parses one page and returns its fields and the elapsed seconds."""

    def run_extraction(html):
        pages_df = make_dataframe(
            spark, schemas.RAW_PAGES, [make_page(1, "advert", "url", html)]
        )
        start_time = time.perf_counter()
        status_df = advert_pages.with_status(advert_pages.parse_advert_pages(pages_df))
        (status,) = collect_rows(status_df.select("detail_tables", "status"))
        (fields,) = collect_rows(
            advert_pages.extract_adverts(pages_df, pages_df.select("url"))
        )
        return status | fields, time.perf_counter() - start_time

    return run_extraction


@pytest.fixture(scope="module")
def well_formed_seconds(extract):
    extract(TABLE_TAG)
    return extract(f"{TABLE_TAG}{PRICE_ROW}</table>" * N_REPEATS)[1]


@pytest.mark.parametrize("fault", MALFORMED_CASES)
def test_malformed_page_parses_about_as_fast_as_well_formed_page(
    extract, well_formed_seconds, fault
):
    html, expected = MALFORMED_CASES[fault]
    actual, elapsed_seconds = extract(html)
    assert all(actual[name] == value for name, value in expected.items())
    assert elapsed_seconds < 3 * well_formed_seconds + 5


def test_truncated_pages_match_reference_parser(spark, tmp_path):
    def make_truncated_html(seed):
        html = RandomPageGenerator(seed).advert()
        end_offsets = [tag.end() for tag in re.finditer(r"(?i)</(tr|div|a)\s*>", html)]
        return html[: random.Random(seed).choice(end_offsets or [0])]

    data_dir = write_tables(
        tmp_path,
        raw_pages=[
            make_page(seed, "advert", str(seed), make_truncated_html(seed))
            for seed in range(300)
        ],
    )
    futures = run_jobs(
        spark,
        ["page_triage", "page_attributes", "title_brand_model", "image_links"],
        data_dir,
    )
    for job_name, future in futures.items():
        assert_same_rows(future.result(), getattr(brute_force, job_name)(data_dir))
    assert_same_rows(
        futures["page_triage"].result(), run_named_query(data_dir, "page_triage")
    )

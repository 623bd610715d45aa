"""Unit tests for the column functions, with hand-computed expected values."""

import html as python_html
import time
from datetime import UTC, date, datetime
from html.entities import html5

import pytest
from pyspark.sql import functions as F

from forecourt.functions import dates, markup, tariffs, text
from tests.support import make_dataframe, collect_rows


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against ``(*inputs, expected)`` cases."""

    def assert_cases(column_fn, input_types, *cases):
        schema = ", ".join(
            f"c{i} {data_type}" for i, data_type in enumerate(input_types.split())
        )
        df = make_dataframe(spark, schema, [case[:-1] for case in cases])
        results = [
            row["out"]
            for row in collect_rows(
                df.select(column_fn(*map(F.col, df.columns)).alias("out"))
            )
        ]
        assert results == [
            pytest.approx(case[-1]) if isinstance(case[-1], float) else case[-1]
            for case in cases
        ]

    return assert_cases


def test_road_tax_applies_engine_tiers_and_age_surcharge(check):
    engine_cases = [
        (600, 312.8),
        (1000, 391.0),
        (1600, 742.9),
        (3000, 2385.1),
        (3500, 3167.1),
        (None, 0.0),
    ]
    age_cases = [(1600, 12, 891.48), (1600, 30, 2228.7), (1600, None, 742.9)]
    check(
        tariffs.road_tax,
        "double int",
        *((engine_cc, 10, tax) for engine_cc, tax in engine_cases),
        *age_cases,
    )


def test_road_tax_accepts_custom_schedule(check):
    schedule = tariffs.RoadTaxSchedule(
        least_base=10, tiers=((100, 20, 1.0),), factor=1.0
    )
    check(
        lambda engine_cc, age: tariffs.road_tax(engine_cc, age, schedule),
        "double int",
        (100, 0, 10.0),
        (105, 0, 25.0),
    )


def test_arf_applies_marginal_rates(check):
    cases = [
        (13_000, 20_000.0),
        (26_000, 28_400.0),
        (50_000, 62_000.0),
        (60_000, 94_000.0),
        (None, None),
    ]
    check(tariffs.arf_from_omv, "long", *cases)


def test_parf_rebate_decreases_from_age_five_and_is_zero_at_ten(check):
    age_cases = [
        (-1, 15_000.0),
        (4, 15_000.0),
        (5, 14_000.0),
        (9, 10_000.0),
        (10, 0.0),
        (None, None),
    ]
    cases = [(20_000, age, False, rebate) for age, rebate in age_cases]
    check(
        tariffs.parf_rebate,
        "double int boolean",
        *cases,
        (None, None, True, 0.0),
        (None, 10, False, 0.0),
    )


def test_coe_rebate_is_negative_after_expiry(check):
    cases = [
        (30_000, 24, 60, 12_000.0),
        (30_000, 24, 120, 6_000.0),
        (30_000, -3, 120, -750.0),
        (None, 1, 120, None),
    ]
    check(tariffs.coe_rebate, "double int int", *cases)


def test_premium_key_maps_1600_cc_and_null_capacity_to_category_b(check):
    day = date(2012, 3, 31)
    cases = [
        (day, 1599, "Mar-2012-CAT_A"),
        (day, 1600, "Mar-2012-CAT_B"),
        (day, None, "Mar-2012-CAT_B"),
    ]
    check(tariffs.premium_key, "date double", *cases, (None, 1599, None))


def test_dollar_truncation_and_rounding(check):
    check(
        tariffs.whole_dollars,
        "double",
        (29_835.9, 29_835),
        (29_834.999999999996, 29_835),
        (-750.9, -750),
    )
    check(
        tariffs.nearest_dollar,
        "double",
        (20_000.5, 20_000),
        (20_001.5, 20_002),
        (-0.5, 0),
        (None, None),
    )


def test_calendar_months_ignore_days(check):
    check(
        dates.calendar_months,
        "date date",
        (date(2019, 1, 1), date(2014, 12, 31), 49),
        (None, date(2014, 1, 1), None),
    )


def test_utc_date_ignores_session_time_zone(check):
    before_midnight = datetime(2019, 2, 28, 23, 59, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC)
    check(
        dates.utc_date,
        "timestamp",
        (before_midnight, date(2019, 2, 28)),
        (before_epoch, date(1969, 12, 31)),
    )


def test_named_month_date_returns_null_for_invalid_dates(check):
    invalid_dates = (
        "29-Feb-2019",
        "5-March-2008",
        "5-Mar-08",
        "5-Mar-0000",
        "5-Mar-2008\n",
        "",
        None,
    )
    check(
        dates.named_month_date,
        "string",
        ("5-mAR-2008", date(2008, 3, 5)),
        *((case, None) for case in invalid_dates),
    )


def test_loose_number_keeps_only_digits_and_dots(check):
    cases = [
        ("$68,800", 68_800.0),
        ("More than 6", 6.0),
        ("-5", 5.0),
        ("$900 p.a.", None),
        ("", None),
    ]
    check(text.loose_number, "string", *cases)


def test_entities_are_decoded_once(check):
    cases = [
        ("&amp;lt; &eacute;&#233;&#xE9; &apos;", "&lt; ééé '"),
        ("a&b &nope;", "a&b &nope;"),
        (None, None),
    ]
    check(
        text.decode_entities, "string", *cases, ("&amp; &#99999999;", "& &#99999999;")
    )


def test_all_html5_character_references_are_decoded(check):
    pages = [
        " ".join(f"&{name}x" for name in html5),
        "".join(f"&#{code} &#x{code:x};" for code in range(300)),
    ]
    cases = [(page, python_html.unescape(page)) for page in pages]
    check(
        lambda page: markup.extract_text(markup.clean_html(page)),
        "string",
        *cases,
        (None, None),
    )


def test_url_query_parameters_are_not_decoded_as_entities(check):
    case = ('<a href="?a&copy=1&regx&copy;&copy">', ["?a&copy=1&regx©©"])
    check(
        lambda page: markup.extract_attribute_values(
            markup.clean_html(page), "a", "href"
        ),
        "string",
        case,
    )


def test_unclosed_and_closed_elements_parse_in_comparable_time(check):
    def time_extraction(link_html):
        start_time = time.perf_counter()
        check(
            lambda page: markup.extract_first_nested_attributes(page, "b", "a", "href"),
            "string",
            (link_html * 9_000, ["x"] * 9_000),
        )
        return time.perf_counter() - start_time

    baseline_seconds = time_extraction("<b><a href=x>car</a></b>")
    assert time_extraction("<b><a href=x>car</a>") < 3 * baseline_seconds + 5


def test_extract_first_element_handles_deep_nesting_and_unbalanced_tags(check):
    nested_html = "<div id=a>" + "<div>" * 3_000 + "x" + "</div>" * 3_000 + "y</div>z"
    unbalanced_html = "</div></div><div id=a>1<div>2</div>3</div>4"
    check(
        lambda html: markup.extract_text(
            markup.extract_first_element(html, "div", markup.has_attributes(id="a"))
        ),
        "string",
        (nested_html, "xy"),
        (unbalanced_html, "123"),
        ("<div id=a>never closed", "never closed"),
        ("<div id=ab>x</div><divx id=a>", None),
    )


def test_extract_labelled_cells_handles_missing_closing_tags(check):
    html = "<table><tr><td class=label>A<td>1<tr><td class=label>B<tr><td class=label>C<td>3</table>after"
    expected = [{"label": "A", "cell": "1"}, {"label": "C", "cell": "3"}]
    check(
        lambda page: markup.extract_labelled_cells(
            markup.extract_first_element(page, "table"), "label"
        ),
        "string",
        (html, expected),
    )

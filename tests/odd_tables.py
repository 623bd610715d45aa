"""Build a small data directory of edge-case rows. All pages, files and forms are synthetic test data."""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from forecourt.sources import schemas
from tests.random_pages import RandomPageGenerator
from tests.support import Row, read_stored_rows, write_tables

BASE_URL = "https://cars.example.com/used_cars/"
START = datetime(2019, 3, 1, 23, 30, tzinfo=UTC)
TABLE_TAG = '<table cellspacing="0" cellpadding="5" width="100%">'


def make_listing(list_id: str, dealer_id: str) -> Row:
    query = f"info.php?ID={list_id}&DL={dealer_id}"
    return {
        "list_query": query,
        "list_id": list_id,
        "dealer_id": dealer_id,
        "query_url": BASE_URL + query,
    }


def make_page(
    fetch_id: int, kind: str, url: str, html: str | None, hour: float = 0
) -> Row:
    return {
        "fetch_id": fetch_id,
        "url": url,
        "kind": kind,
        "html": html,
        "fetched_at": START + timedelta(hours=hour),
    }


def make_index_page(
    fetch_id: int, kind: str, listings: list[Row], hour: float = 0
) -> Row:
    links = (
        f'<strong><a href="{row["list_query"].replace("&", "&amp;")}">car</a></strong>'
        for row in listings
    )
    return make_page(fetch_id, kind, BASE_URL, "".join(links), hour)


def make_advert_page(
    fetch_id: int,
    listing: Row,
    hour: float = 0,
    price: int = 50_000,
    updated: str = "12-Feb-2019",
) -> Row:
    """Build a minimal advert page whose dealer and salesperson fields vary with its price."""
    html = f"""<a class="link_redbanner">Tavrin Ulo 1.6A</a>
        {TABLE_TAG}<tr><td class="label">Price</td><td>${price:,}</td></tr>
        <tr><td class="label">Availability</td><td>Available</td></tr>
        <tr><td>{_make_dates_html("05-Feb-2019", updated)}</td></tr>
        </table>{TABLE_TAG}<tr><td class="sellerlabel">Company</td><td>Motors » Profile » {price} sold</td></tr>
        <tr><td class="sellerlabel">Contact Person(s)</td><td>Lomal {price}</td></tr></table>"""
    return make_page(fetch_id, "advert", listing["query_url"], html, hour)


def _table(label_class: str, cells: dict[str, str], footer: str = "") -> str:
    rows = "".join(
        f'<tr><td class="{label_class}">{label}</td><td>{cell}</td></tr>'
        for label, cell in cells.items()
    )
    return f"{TABLE_TAG}{rows}<tr><td>{footer}</td></tr></table>"


def _make_dates_html(posted: str, updated: str, spacer: str = "&nbsp;") -> str:
    return f'<div id="usedcar_postdate">Posted on: {posted} {spacer}|{spacer} Last Updated on: {updated}</div>'


EDGE_CASE_ADVERTS = [
    None,
    "",
    "table of contents",
    f"<!-- {_table('label', {'Price': '$1'})} --><script>'{TABLE_TAG}'</script><p>Expired</p>",
    '<table data-cellspacing="0" cellpadding="5" width="100%"></table>'
    "<table title='cellspacing=\"0\"' cellpadding=5 width=100%></table>",
    f"{TABLE_TAG}</table>" * 3,
    "<A HREF=x CLASS='big link_redbanner'> Land (a) Rover (b\n) )(</A>"
    "<TABLE WIDTH = 100% CELLPADDING='5' title='a>b' CELLSPACING=0>"
    "<TR><TD>skip</TD><TD CLASS='x\tlabel'><b>No. of</b> Owners</TD>"
    "<TD>More than 6</TD><TD class=label>Price</TD><TD>1</TD></TR>"
    "<tr><td class=label>Alone</td></tr><tr><td class=LABEL>Upper</td><td>1</td></tr>"
    "<tr><td class='sellerlabel label-x'>Other</td><td>1</td></tr><tr><td class=label></td><td></td></tr></TABLE>",
    '<a class="link_redbanner_x">no</a><a class="link_redbanner">Land Rover &amp;amp; &#x1F697;&apos;s 1 < 2</a>'
    + _table(
        "label",
        {
            "Features": "a<table><tr><td>b<table><tr><td class=label>Deep</td><td>c</td></tr></table>"
            "d</td></tr></table>e",
            "Price": "\n\t$900 p.a.\r\n",
            "PRICE.": "$5",
            "Power": "110.0 kW (147 bhp)",
            "Mileage": "12) 34",
            "OMV": "-$1,5 (2)",
            "ARF": ".",
            "COE": "٣5.",
            "Manufactured": "20155",
            "Reg Date": " 5-mar-2008 (10 yrs)",
            "Org. Reg Date": "30-Feb-2008",
            "Availability": "SOLD",
            "Ünïcode İ": "N.A.",
            "Description": "long <b>text</b> &amp; more. " * 5_000,
        },
        f"<div><div>{_make_dates_html('5-FEB-2019', '01-Feb-2019', '&#8239;')}</div></div>"
        "<div id=cartags>Tags: Tags: <div>a b</div> c</div>",
    )
    + _table(
        "sellerlabel",
        {
            "Company": " Caf&eacute;™ »&nbsp;Profile » 1,204 sold",
            "Address": "\t1 Road Search cars nearby this locationSearch cars nearby this location ",
            "Contact Person(s)": "Lomal 007 Lomal 007 0 Nopal 12",
        },
    ),
    '<div id="gallery_holder"><div><IMG alt="src=no" SRC=b.jpg></div><img>'
    '<img src=""><img data-src="x" src=\'a?x&amp;y\'/></div>'
    '<img src="https://h/cars_used"><img src="https://h/cars_used/"><img src="https://h/cars_used/sold_tag.gif">'
    + _table(
        "label",
        {"Availability": "Sold"},
        _make_dates_html("31-Apr-2019", "1-Sept-2019"),
    )
    + _table(
        "sellerlabel",
        {"Company": "-", "Address": "", "Contact Person(s)": "Lomal 1001 "},
    ),
    _make_dates_html("05-Feb-2019", "12-Feb-2019")
    + _table("label", {"Fuel Type": ""})
    + _table("sellerlabel", {"Company": "Solo", "Contact Person(s)": "Anne-Zoé 1 2 3"}),
    f"{TABLE_TAG}<tr><td class=label>Outer</td><td>{_table('sellerlabel', {'Company': 'Inside'})}</td></tr>",
    '<a class="link_redbanner">Ab Cd &lpar;New 5-yr COE&rpar; &AMP; co</a>'
    '<div id=gallery_holder><img alt="</div><!--" src="a&sol;b?x&#150"><img title=\'<img src=no>\' src="&lt"></div>'
    + _table(
        "label",
        {
            "Features": 'a<img alt="</table>">b &notit; &notin; &copy=1 &amplt; &fjlig; &nope; &; &#; &#x',
            "Price": "&#36 68,800",
            "Codes": "&#150; &#x80 &#0; &#1; &#xD800; &#xFFFF; &#99999999999999; &#x00000041; &#1000000;",
        },
        _make_dates_html("05&#45Feb-2019", "12-Feb-2019", "&nbsp")
        + "<div id=cartags>Tags&colon; a&comma; b</div>",
    ),
]

EDGE_CASE_INDEX = """
    <!-- <strong><a href="info.php?ID=1&amp;DL=1">hidden</a></strong> -->
    <STRONG class=x><span><A title='href="no"' HREF='info.php?ID=90000000001&amp;DL=2&amp;x=1'>a</A></span></STRONG>
    <strong><a name="top">x</a><a href="info.php?ID=3&amp;DL=3">second</a></strong>
    <strong>none</strong><a href="info.php?ID=4&amp;DL=4">outside</a>
    <strong><a href="info.php?ID=5">short</a></strong><strong><a href="info.php?id=6&amp;DL=6">case</a></strong>
    <strong><strong>inner</strong><abbr href="x"></abbr><a href=info.php?ID=7&DL=>empty dealer</a></strong>
    <strong><strong><a href="info.php?ID=8&#38;DL=8">twice</a></strong></strong>
    </strong><strong title="</strong>"><a title="<a href=x>" href="info.php&quest;ID=9&AMP;DL=9">rare</a></strong>
    <strong><strong>never closed<strong></strong><a href="info.php?ID=10&amp;DL=1">a</a><a href="info.php?ID=11&DL=1">
"""

_ONE_LISTING = {
    "list_query": ["q"],
    "list_id": [None],
    "dealer_id": ["é\n"],
    "query_url": ["u"],
}
EDGE_CASE_LISTING_FILES = [
    ("master", json.dumps(_ONE_LISTING | {"query_urls": 5, "other": {"a": 1}})),
    ("daily", json.dumps(_ONE_LISTING)),
    ("master", json.dumps(_ONE_LISTING) + " x"),
    ("master", json.dumps(_ONE_LISTING) * 2),
    ("master", json.dumps(_ONE_LISTING)[:-1]),
    ("master", json.dumps([_ONE_LISTING])),
    ("master", json.dumps(_ONE_LISTING | {"list_id": "1"})),
    ("master", json.dumps(_ONE_LISTING | {"list_id": None})),
    ("master", json.dumps(_ONE_LISTING | {"list_id": []})),
    ("master", json.dumps(_ONE_LISTING).replace('"', "'")),
    *(("daily", content) for content in (None, "", "null", "{}")),
]

EDGE_CASE_MASTER_FILES = [
    '[{}, null, {"img_links": []}, {"img_links": null, "A": null}, {"img_links": ["b", null, "a"], "": ""}]',
    r'[{"Price": "$1", "price": "$2", "PRICE": "-", "brand": "Land", "date_of_listing": "30-02-2018", "q\"": "é\n"}]',
    '[{"Price": "$1", "Price": "$2", "date_of_listing": "3-1-2018", "Z": "[\\"text\\"]", "Y": "null"}]',
    *(
        '[{"Price": "$1"}, ' + invalid_suffix
        for invalid_suffix in (
            '{"Price": 5}]',
            '{"img_links": "a"}]',
            "7]",
            "[]]",
            '{"Pri',
            "null] x",
        )
    ),
    '{"Price": "$1"}',
    None,
    "",
]

EDGE_CASE_CSV_FILES = [
    None,
    "",
    "list_id,price",
    'description,"list_id",price,other\r\n"a,""b""\r\nc",1,-5.50,x\r\n\r\n"",2,"$41,000",\r\n'
    '5" rims, 3 ,1e5,\r\n,,,\r\nshort,4\r\n',
    "reg_date,date_scraped,date_posted\n2018-1-5 10:00,5-1-2018 x,18-01-05\n2018-02-30,2018-01-05, 2018-01-05\n1,2,3,4",
    'list_id,description\n1,"' + 'long, ""quoted""\n' * 5_000 + '"\n',
]

EDGE_CASE_FORM_FIELDS = [
    *({"reg_month": text} for text in ("12", "-1", "-0", "007", "1.0", "5\n")),
    *({"reg_year": text} for text in ("999", "1000", "9999", "10000", "2020")),
    *(
        {"price": text}
        for text in (" ", "-5", "1234567890", "+5", " 60000 ", "999999999")
    ),
    *({"power": text} for text in ("1.", ".5", "-1.25", "1e3", "Infinity", "٣")),
    *({"coe_extend": text} for text in (" 5 ", "05", "0", "10")),
    {"omv": "999999999", "coe": "-999999999"},
    {"is_top_dealer": " 1 ", "is_premium_ad_car": "true"},
    {"model": "it's unknown"},
]


def _inject_dirty_data(
    rows: list[Row], protected_columns: set[str], rng: random.Random
) -> list[Row]:
    """Randomly set fields to null or NaN in place, and return the rows with some duplicates appended."""
    for row in rows:
        for name, value in row.items():
            if name not in protected_columns and rng.random() < 0.02:
                is_car_float = isinstance(value, float) and "list_id" in row
                row[name] = math.nan if is_car_float and rng.random() < 0.5 else None
    return rows + [dict(row) for row in rng.sample(rows, len(rows) // 10)]


def _make_edge_case_cars(cars: list[Row]) -> list[Row]:
    """Return variants of one valid, sold car of the most common model, plus enough duplicates to create a hot key."""
    most_common_model = max(
        {car["model"] for car in cars} - {None},
        key=[car["model"] for car in cars].count,
    )
    required_columns = (
        *schemas.CAR_NUMERIC_COLUMNS,
        "reg_date",
        "date_posted",
        "days_to_sell",
    )
    base_car = next(
        car
        for car in cars
        if car["model"] == most_common_model
        and all(car[name] for name in required_columns)
        if car["manufactured"] > 2009 and not car["opc_scheme"]
    )
    null_fields = {"coe": None, "dereg_value": None, "road_tax": None}
    coe_notes = (
        "COE till 13/2028",
        "COE till 3/2028",
        "COE till x COE till 03/2028",
        "COE till03/2028",
        "COE till 03/20281",
    )
    overrides = [
        *({"list_title": f"Car (x) ({note})", **null_fields} for note in coe_notes),
        {
            "list_title": "(New 5-yr COE) (New 10-yr COE)",
            "date_posted": date(2016, 2, 29),
            **null_fields,
        },
        {"list_title": "Car", "reg_date": date(2008, 2, 29), **null_fields},
        *(
            {"category": text}
            for text in (
                "",
                ", ",
                "COE Car,Premium Ad Car",
                " COE Car, coe car, , A,  b,, c, ",
                "Ünï É",
            )
        ),
        *(
            {"engine_cap": engine_cc, **null_fields}
            for engine_cc in (600.0, 1000.0, 1599.9, 1600.0, 3000.0, 3500.0, None)
        ),
        {"omv": 0.0},
        {"omv": -1.0},
        {"brand": "", "power": None},
        {"brand": "O'Brand"},
        {"fuel_type": "Diesel (Euro 5)"},
        {"fuel_type": " Diesel"},
        {"no_of_owners": 2.9},
    ]
    return [base_car | override for override in overrides] + [
        dict(base_car) for _ in range(len(cars) // 2)
    ]


def build(output_dir: Path, sample_dir: str) -> str:
    """Copy the tables in ``sample_dir`` to ``output_dir``, adding nulls, duplicates and the edge cases above."""
    rng = random.Random(7)
    tables = {name: read_stored_rows(sample_dir, name) for name in schemas.TABLES}
    edge_case_cars = _make_edge_case_cars(tables["cars"])
    tables["cars"] = (
        _inject_dirty_data(tables["cars"], {"list_id"}, rng) + edge_case_cars
    )
    tables["dealers"] = _inject_dirty_data(tables["dealers"], {"dealer_id"}, rng)

    base_form = {
        "requested_at": START,
        "model": f" {edge_case_cars[0]['model']}",
        "reg_month": "5",
        "reg_year": "2012",
    }
    numeric_fields = {
        "mileage": "9",
        "coe": "35000",
        "omv": "26000",
        "power": "90",
        "engine_cap": "1598",
        "curb_weight": "1200",
    }
    tables["quote_requests"] += [
        base_form | numeric_fields | fields | {"request_id": -1 - i}
        for i, fields in enumerate(EDGE_CASE_FORM_FIELDS)
    ]
    tables["autofill_requests"] += [
        base_form
        | {"brand": edge_case_cars[0]["brand"], "reg_month": "mAr"}
        | fields
        | {"request_id": -1 - i}
        for i, fields in enumerate(
            [
                *EDGE_CASE_FORM_FIELDS,
                {"reg_year": "0999"},
                {"reg_year": "9999", "coe_extend": "5"},
            ]
        )
    ]

    edge_case_listings = [
        make_listing(f"7000{i}", "1001") for i in range(len(EDGE_CASE_ADVERTS))
    ]
    tables["raw_pages"] += [
        *(
            make_page(-1 - i, "advert", row["query_url"], html)
            for i, (row, html) in enumerate(zip(edge_case_listings, EDGE_CASE_ADVERTS))
        ),
        make_index_page(-100, "index_available", edge_case_listings),
        make_page(-101, "index_available", BASE_URL, EDGE_CASE_INDEX),
        make_page(-102, "index_sold", BASE_URL, None),
        *(
            make_page(
                -1_000 - seed, "advert", BASE_URL, RandomPageGenerator(seed).advert()
            )
            for seed in range(150)
        ),
        *(
            make_page(
                -2_000 - seed,
                "index_available",
                BASE_URL,
                RandomPageGenerator(seed).index(),
            )
            for seed in range(20)
        ),
    ]
    for name in (
        "raw_pages",
        "quote_requests",
        "autofill_requests",
        "listings",
        "salespeople",
    ):
        tables[name] += rng.sample(tables[name], len(tables[name]) // 5)

    columns = {
        name: [row[name] for row in edge_case_listings]
        for name in schemas.LISTING_COLUMNS
    }
    listings_json = json.dumps(columns | {"query_urls": columns["query_url"]})
    files_by_table = {
        "listing_files": [
            *EDGE_CASE_LISTING_FILES,
            ("master", listings_json),
            ("daily", listings_json),
        ],
        "master_files": [("car", content) for content in EDGE_CASE_MASTER_FILES],
        "car_csv_files": [(None, content) for content in EDGE_CASE_CSV_FILES],
    }
    for name, files in files_by_table.items():
        tables[name] += [
            {
                "file_id": -1 - i,
                "file_name": "odd",
                "kind": kind,
                "content": content,
            }
            for i, (kind, content) in enumerate(files)
        ]
    return write_tables(output_dir, **tables)

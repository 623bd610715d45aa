"""Row-by-row reference implementations of the page, file and refresh jobs.

They use the standard library, including a real HTML parser, and share no logic with the code under test.
Each public function takes a data directory and returns the expected rows for the job of the same name.
"""

from __future__ import annotations

import csv
import io
import json
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, time
from functools import cache
from html.parser import HTMLParser
from itertools import groupby
from statistics import fmean

from forecourt.sources import schemas
from tests.support import Row, distinct, select_columns, read_stored_rows

BASE_URL = "https://cars.example.com/used_cars/"
TYPED_COLUMNS = (
    *schemas.CAR_STRING_COLUMNS,
    *schemas.CAR_NUMERIC_COLUMNS,
    "manufactured",
    *schemas.REGISTRATION_DATES,
)
STORE_TABLES = ("listings", "cars", "dealers", "salespeople")


@dataclass
class Element:
    tag: str
    attributes: dict[str, str | None]
    children: list[Element | str] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )

    def has_class(self, name: str) -> bool:
        return name in (self.attributes.get("class") or "").split()

    def find_all(self, tag: str, **attributes: str) -> Iterator[Element]:
        for child in self.children:
            if isinstance(child, Element):
                if child.tag == tag and attributes.items() <= child.attributes.items():
                    yield child
                yield from child.find_all(tag, **attributes)

    def find(self, tag: str, **attributes: str) -> Element | None:
        return next(self.find_all(tag, **attributes), None)


class TreeBuilder(HTMLParser):
    def __init__(self, html: str | None) -> None:
        super().__init__()
        self.open = [Element("", {})]
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        element = Element(tag, dict(reversed(attrs)))
        self.open[-1].children.append(element)
        if tag not in ("img", "meta", "br"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self.open[-1].children.append(data)


def _at(items: list, index: int):
    return items[index] if index < len(items) else None


def _parse_date(text: str | None, pattern: str, layout: str) -> date | None:
    try:
        return (
            datetime.strptime(text, layout).date()
            if text and re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except ValueError:
        return None


def _parse_month_name_date(text: str | None) -> date | None:
    return _parse_date(text, r"\d\d?-[A-Za-z]{3}-\d{4}", "%d-%b-%Y")


def _parse_day_first_date(text: str | None) -> date | None:
    return _parse_date(text, r"\d\d?-\d\d?-\d{4}", "%d-%m-%Y")


def _parse_number(text: str) -> float | None:
    try:
        return float(text)
    except ValueError:
        return None


def _normalize_label(label: str) -> str:
    return label.replace(".", "").lower().replace(" ", "_")


def _drop_placeholder_cells(cells: dict[str, str]) -> dict[str, str]:
    return {label: cell for label, cell in cells.items() if cell not in ("-", "N.A.")}


def _cell_list(cells: dict[str, str | None]) -> list[Row]:
    return [
        {"label": label, "cell": cell}
        for label, cell in sorted(cells.items())
        if cell is not None
    ]


def _parse_typed_fields(raw_values: dict[str, str]) -> Row:
    before_parens = defaultdict(
        str, {label: re.split(r"[()]", cell)[0] for label, cell in raw_values.items()}
    )
    row = {name: raw_values.get(name) for name in schemas.CAR_STRING_COLUMNS}
    for name in schemas.CAR_NUMERIC_COLUMNS:
        cell = (
            before_parens[name]
            if name in ("power", "mileage")
            else raw_values.get(name, "")
        )
        row[name] = _parse_number(
            "".join(char for char in cell if char in "0123456789.")
        )
    year = raw_values.get("manufactured", "")
    row["manufactured"] = int(year) if re.fullmatch("[0-9]{4}", year) else None
    return row | {
        name: _parse_month_name_date(before_parens[name].strip(" "))
        for name in schemas.REGISTRATION_DATES
    }


def _extract_label_pairs(
    table: Element, label_class: str
) -> dict[str, tuple[str, str]]:
    pairs = {}
    for row in table.find_all("tr"):
        cells = [
            child
            for child in row.children
            if isinstance(child, Element) and child.tag == "td"
        ]
        label_index = next(
            (i for i, cell in enumerate(cells) if cell.has_class(label_class)),
            len(cells),
        )
        if label_index + 1 < len(cells):
            label, cell = cells[label_index].text, cells[label_index + 1].text
            cell = (
                cell.translate({9: " ", 10: " ", 13: " "}).strip(" ")
                if label_class == "label"
                else cell
            )
            pairs.setdefault(_normalize_label(label), (label, cell))
    return pairs


def _parse_car(page: Row, root: Element, table: Element) -> Row:
    pairs = _extract_label_pairs(table, "label")
    raw_values = _drop_placeholder_cells(
        {label: cell for label, (_, cell) in pairs.items()}
    )
    row = _parse_typed_fields(raw_values) | {
        "car": pairs,
        "extra": _cell_list(
            {k: v for k, v in raw_values.items() if k not in TYPED_COLUMNS}
        ),
    }
    link = next(
        (link for link in root.find_all("a") if link.has_class("link_redbanner")), None
    )
    if link:
        first_word = link.text.partition(" ")[0]
        model = re.sub(r"(?s)\(.*?\)", "", link.text).strip(" ")
        row |= {
            "list_title": link.text,
            "first_word": first_word,
            "brand": {"Land": "Land Rover"}.get(first_word, first_word),
            "model": model,
        }
    tags_div = table.find("div", id="cartags")
    dates_div = table.find("div", id="usedcar_postdate")
    row["car_tags"] = tags_div and tags_div.text.removeprefix("Tags:").replace(" ", "")
    tokens = (
        unicodedata.normalize("NFKD", dates_div.text).split(" ") if dates_div else []
    )
    posted = _parse_month_name_date(_at(tokens, 2))
    updated = _parse_month_name_date(_at(tokens, 9))
    row |= {
        "has_dates": bool(dates_div),
        "date_posted": posted,
        "date_updated": updated,
        "date_scraped": page["fetched_at"].date(),
    }
    row["days_to_sell"] = (
        (updated - posted).days
        if posted and updated and row["availability"] == "SOLD"
        else None
    )

    def get_image_urls(parent: Element | None) -> list[str]:
        return (
            sorted(
                {image.attributes.get("src") for image in parent.find_all("img")}
                - {None}
            )
            if parent
            else []
        )

    row["img_links"] = get_image_urls(root.find("div", id="gallery_holder"))
    url_parts = {url: url.split("/") for url in get_image_urls(root)}
    photo_urls = (
        url for url, parts in url_parts.items() if _at(parts, 3) == "cars_used"
    )
    row["legacy_links"] = [
        url
        for url in photo_urls
        if _at(url_parts[url], 4) not in (None, "sold_tag.gif")
    ]
    return row


def _parse_seller(table: Element) -> Row:
    pairs = _extract_label_pairs(table, "sellerlabel")
    raw_values = _drop_placeholder_cells(
        {label: cell for label, (_, cell) in pairs.items()}
    )
    row = {"seller": pairs}
    if "company" in raw_values:
        parts = unicodedata.normalize("NFKD", raw_values["company"]).split("» ")
        counts = [float(digits) for digits in re.findall("[0-9]+", _at(parts, 2) or "")]
        row |= {
            "company": parts[0].strip(" "),
            "sold_vehicles": _at(counts, 0),
            "available_vehicles": _at(counts, 1),
        }
    if "address" in raw_values:
        row["address"] = (
            raw_values["address"]
            .replace("Search cars nearby this location", "")
            .strip(" ")
        )
    names, ids = (
        re.findall(pattern, raw_values.get("contact_person(s)", ""))
        for pattern in ("[A-Za-z ]+", "[0-9]+")
    )
    people = {
        (name.strip(" "), person_id)
        for name, person_id in zip(names, ids)
        if person_id != "0" and len(names) == len(ids)
    }
    return row | {
        "people": [
            {"salesperson_name": name, "person_id": person_id}
            for name, person_id in people
        ]
    }


def _load_pages(data_dir: str, *kinds: str) -> list[Row]:
    pages_by_id = {
        page["fetch_id"]: page
        for page in read_stored_rows(data_dir, "raw_pages")
        if page["kind"] in kinds
    }
    return sorted(
        pages_by_id.values(), key=lambda page: (page["fetched_at"], page["fetch_id"])
    )


@cache
def _parse_adverts(data_dir: str) -> list[Row]:
    adverts = []
    for page in _load_pages(data_dir, "advert"):
        root = TreeBuilder(page["html"]).open[0]
        tables = list(
            root.find_all("table", cellspacing="0", cellpadding="5", width="100%")
        )
        row = page | {"detail_tables": len(tables), "has_dates": False, "people": []}
        row |= _parse_car(page, root, tables[0]) if tables else {}
        row |= _parse_seller(tables[1]) if len(tables) > 1 else {}
        conditions = {
            "expired": not tables,
            "no_dates": not row["has_dates"],
            "no_seller": len(tables) < 2,
            "ok": True,
        }
        adverts.append(
            row
            | {
                "status": next(
                    status for status, applies in conditions.items() if applies
                )
            }
        )
    return adverts


def _get_adverts_with_tables(data_dir: str, min_tables: int) -> list[Row]:
    return [
        advert
        for advert in _parse_adverts(data_dir)
        if advert["detail_tables"] >= min_tables
    ]


def _get_first_per_key(rows: list[Row], key: str) -> dict[str, Row]:
    return {row[key]: row for row in reversed(rows)}


@cache
def listing_links(data_dir: str) -> list[Row]:
    rows = []
    for page in _load_pages(data_dir, "index_available", "index_sold"):
        links = (
            strong.find("a")
            for strong in TreeBuilder(page["html"]).open[0].find_all("strong")
        )
        hrefs = (link.attributes.get("href") or "" for link in links if link)
        split_hrefs = (
            (href, re.split(r"[^\w\s]|_", href, flags=re.ASCII))
            for href in hrefs
            if href.startswith("info.php?ID")
        )
        for link_no, (href, parts) in enumerate(
            pair for pair in split_hrefs if len(pair[1]) > 5
        ):
            listing = dict(
                zip(
                    schemas.LISTING_COLUMNS, (href, parts[3], parts[5], BASE_URL + href)
                )
            )
            rows += [
                metadata | {"link_no": link_no} | listing
                for metadata in select_columns([page], "fetch_id", "kind", "fetched_at")
            ]
    return rows


def _get_links(data_dir: str, kind: str) -> list[Row]:
    return [link for link in listing_links(data_dir) if link["kind"] == kind]


def page_triage(data_dir: str) -> list[Row]:
    return select_columns(
        _parse_adverts(data_dir),
        "fetch_id",
        "url",
        "detail_tables",
        "has_dates",
        "status",
    )


def page_attributes(data_dir: str) -> list[Row]:
    return [
        {
            "fetch_id": advert["fetch_id"],
            "section": section,
            "label": label,
            "cell": cell,
        }
        for advert in _parse_adverts(data_dir)
        for section in ("car", "seller")
        for label, (_, cell) in advert.get(section, {}).items()
    ]


def label_census(data_dir: str) -> list[Row]:
    fetch_times = {
        advert["fetch_id"]: advert["fetched_at"] for advert in _parse_adverts(data_dir)
    }
    groups = defaultdict(list)
    for row in page_attributes(data_dir):
        groups[row["section"], row["label"]].append(
            (fetch_times[row["fetch_id"]], row["cell"] not in ("-", "N.A."))
        )
    return [
        dict(
            section=section,
            label=label,
            n_pages=len(entries),
            n_stated=sum(has_value for _, has_value in entries),
        )
        | dict(first_seen=min(entries)[0], last_seen=max(entries)[0])
        for (section, label), entries in groups.items()
    ]


def title_brand_model(data_dir: str) -> list[Row]:
    return select_columns(
        _get_adverts_with_tables(data_dir, 1),
        "fetch_id",
        "list_title",
        "brand",
        "model",
        "car_tags",
    )


def image_links(data_dir: str) -> list[Row]:
    return select_columns(
        _get_adverts_with_tables(data_dir, 1), "fetch_id", "img_links", "legacy_links"
    )


def post_dates(data_dir: str) -> list[Row]:
    return select_columns(
        _get_adverts_with_tables(data_dir, 1),
        "fetch_id",
        *schemas.ADVERT_DATES,
        "days_to_sell",
    )


def parsed_cars(data_dir: str) -> list[Row]:
    return select_columns(_parse_adverts(data_dir), "fetch_id", *TYPED_COLUMNS, "extra")


def dealer_profile(data_dir: str) -> list[Row]:
    return select_columns(
        _get_adverts_with_tables(data_dir, 2),
        "fetch_id",
        "company",
        "address",
        "sold_vehicles",
        "available_vehicles",
    )


def salesperson_contacts(data_dir: str) -> list[Row]:
    return [
        {"fetch_id": advert["fetch_id"]} | person
        for advert in _parse_adverts(data_dir)
        for person in advert["people"]
    ]


def _parse_json(content: str | None):
    try:
        return json.loads(content or "")
    except ValueError:
        return None


def listing_json_load(data_dir: str) -> list[Row]:
    rows = []
    for file in read_stored_rows(data_dir, "listing_files"):
        document = _parse_json(file["content"])
        keys = (
            "list_query",
            "list_id",
            "dealer_id",
            "query_urls" if file["kind"] == "daily" else "query_url",
        )
        arrays = [
            document.get(key) if isinstance(document, dict) else None for key in keys
        ]
        if all(
            isinstance(array, list) and len(array) == len(arrays[0]) for array in arrays
        ):
            for entry_no, entry in enumerate(zip(*arrays)):
                metadata = {
                    "file_id": file["file_id"],
                    "entry_no": entry_no,
                    "kind": file["kind"],
                }
                rows.append(metadata | dict(zip(schemas.LISTING_COLUMNS, entry)))
    return rows


def _is_valid_record(record) -> bool:
    if not isinstance(record, dict):
        return record is None
    images = [] if record.get("img_links") is None else record["img_links"]
    texts = [value for key, value in record.items() if key != "img_links"]
    return isinstance(images, list) and all(
        value is None or isinstance(value, str) for value in texts + images
    )


def master_json_load(data_dir: str) -> list[Row]:
    rows = []
    for file in read_stored_rows(data_dir, "master_files"):
        records = _parse_json(file["content"])
        if isinstance(records, list) and all(map(_is_valid_record, records)):
            for record_no, record in enumerate(records):
                row = {
                    "file_id": file["file_id"],
                    "record_no": record_no,
                    "kind": file["kind"],
                    "is_null": record is None,
                }
                row["img_links"] = (
                    None if record is None else record.pop("img_links", None)
                )
                rows.append(
                    row | {"cells": None if record is None else _cell_list(record)}
                )
    return rows


def master_cars_typed(data_dir: str) -> list[Row]:
    rows = []
    for record in master_json_load(data_dir):
        if record["kind"] == "car":
            raw_values = _drop_placeholder_cells(
                {
                    _normalize_label(entry["label"]): entry["cell"]
                    for entry in reversed(record["cells"] or [])
                }
            )
            row = {
                "file_id": record["file_id"],
                "record_no": record["record_no"],
                "list_title": raw_values.get("list_title"),
            }
            row["brand"] = (
                "Land Rover"
                if raw_values.get("brand") == "Land"
                else raw_values.get("brand")
            )
            rows.append(
                row
                | _parse_typed_fields(raw_values)
                | {
                    "date_of_listing": _parse_day_first_date(
                        raw_values.get("date_of_listing")
                    )
                }
            )
    return rows


def car_csv_load(data_dir: str) -> list[Row]:
    rows = []
    for file in read_stored_rows(data_dir, "car_csv_files"):
        header, *records = list(
            csv.reader(io.StringIO(file["content"] or "", newline=""))
        ) or [[]]
        for fields in (
            defaultdict(str, zip(header, record))
            for record in records
            if len(record) == len(header)
        ):
            row = {
                "file_id": file["file_id"],
                "date_scraped": _parse_day_first_date(
                    fields["date_scraped"].split(" ")[0]
                ),
            }
            for name in ("list_id", "list_title", "availability", "description"):
                row[name] = fields[name] or None
            for name in ("price", "mileage", "omv"):
                row[name] = (
                    _parse_number(fields[name])
                    if set(fields[name]) <= set("+-.0123456789")
                    else None
                )
            for name in ("reg_date", "date_posted", "date_updated"):
                row[name] = _parse_date(
                    fields[name].split(" ")[0], r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d"
                )
            rows.append(row)
    return rows


def csv_export(data_dir: str) -> list[Row]:
    return read_stored_rows(data_dir, "cars")


def listing_index_export(data_dir: str) -> list[Row]:
    links = select_columns(
        _get_links(data_dir, "index_available"), *schemas.LISTING_COLUMNS
    )
    link_counts = Counter(link["list_query"] for link in links)
    return [
        link | {"copies": link_counts[link["list_query"]]} for link in distinct(links)
    ]


def extracted_listings(data_dir: str) -> list[Row]:
    """Inner-join the distinct master listings to the parsed fields of their first fetched page."""
    entries = [
        entry for entry in listing_json_load(data_dir) if entry["kind"] == "master"
    ]
    adverts = _get_first_per_key(_parse_adverts(data_dir), "url")
    listings = distinct(select_columns(entries, *schemas.LISTING_COLUMNS))
    return [
        adverts[listing["query_url"]] | listing
        for listing in listings
        if listing["query_url"] in adverts
    ]


def seller_tables(extracted: list[Row]) -> dict[str, list[Row]]:
    """Return the distinct dealer and salesperson rows from the extracted listings."""
    people = [
        person | {"dealer_id": row["dealer_id"]}
        for row in extracted
        for person in row["people"]
    ]
    return {
        "dealers": distinct(select_columns(extracted, *schemas.DEALERS.names)),
        "salespeople": distinct(people),
    }


def bulk_extract(data_dir: str) -> list[Row]:
    return select_columns(
        extracted_listings(data_dir), *schemas.CARS.names, "dealer_id", "company"
    )


def master_append(data_dir: str) -> list[Row]:
    rows = [record | {"origin": "old"} for record in master_json_load(data_dir)]
    adverts = _get_first_per_key(_parse_adverts(data_dir), "url")
    for entry in listing_json_load(data_dir):
        advert = adverts.get(entry["query_url"]) if entry["kind"] == "daily" else None
        for kind in ("car", "seller") if advert else ():
            row = {"kind": kind, "origin": "new", "is_null": kind not in advert}
            if kind in advert:
                cells = dict(advert[kind].values())
                if kind == "car":
                    cells |= {
                        "list_title": advert.get("list_title"),
                        "brand": advert.get("first_word"),
                    }
                    cells["date_of_listing"] = f"{advert['fetched_at']:%d-%m-%Y}"
                    row["img_links"] = advert["legacy_links"]
                row["cells"] = _cell_list(cells)
            rows.append(row)
    return select_columns(rows, "kind", "origin", "is_null", "cells", "img_links")


def stored_tables(data_dir: str) -> dict[str, list[Row]]:
    """Load the four store tables in their initial state, before any job runs."""
    return {table: read_stored_rows(data_dir, table) for table in STORE_TABLES}


def new_listings(data_dir: str) -> list[Row]:
    existing_ids = {
        listing["list_id"] for listing in read_stored_rows(data_dir, "listings")
    }
    first_links = _get_first_per_key(_get_links(data_dir, "index_available"), "list_id")
    new_links = [
        link | {"first_seen": link["fetched_at"]}
        for list_id, link in first_links.items()
        if list_id not in existing_ids
    ]
    return select_columns(new_links, *schemas.LISTING_COLUMNS, "first_seen")


def daily_counts(data_dir: str) -> list[Row]:
    """Count links, adverts and new adverts per crawl date."""
    new_counts = Counter(row["first_seen"].date() for row in new_listings(data_dir))
    ids_by_date = defaultdict(list)
    for link in _get_links(data_dir, "index_available"):
        ids_by_date[link["fetched_at"].date()].append(link["list_id"])
    return [
        dict(
            crawl_date=crawl_date,
            links=len(ids),
            adverts=len(set(ids)),
            new_adverts=new_counts[crawl_date],
        )
        for crawl_date, ids in ids_by_date.items()
    ]


def ingest(data_dir: str, tables: dict[str, list[Row]]) -> list[Row]:
    """Append a crawl's new adverts to ``tables`` in place, and return one report row per advert."""
    listing_ids, car_ids = (
        {row["list_id"] for row in tables[table]} for table in ("listings", "cars")
    )
    adverts = _get_first_per_key(_parse_adverts(data_dir), "url")
    rows = []
    for listing in select_columns(
        _get_first_per_key(_get_links(data_dir, "index_available"), "list_id").values(),
        *schemas.LISTING_COLUMNS,
    ):
        advert = (
            {}
            if listing["list_id"] in car_ids
            else adverts.get(listing["query_url"], {})
        )
        if advert or listing["list_id"] not in listing_ids:
            rows.append(
                advert
                | listing
                | {
                    "listing_added": listing["list_id"] not in listing_ids,
                    "car_added": bool(advert),
                }
            )
    extracted = [row for row in rows if row["car_added"]]
    tables["listings"] += select_columns(
        (row for row in rows if row["listing_added"]), *schemas.LISTING_COLUMNS
    )
    tables["cars"] += select_columns(extracted, *schemas.CARS.names)
    for table, seller_rows in seller_tables(extracted).items():
        tables[table] += [row for row in seller_rows if row not in tables[table]]
    car_fields = (
        "model",
        "availability",
        "price",
        "mileage",
        "reg_date",
        "date_posted",
        "days_to_sell",
    )
    return select_columns(
        rows,
        "list_id",
        "dealer_id",
        "listing_added",
        "car_added",
        "fetch_id",
        "company",
        *car_fields,
    )


def incremental_ingest(data_dir: str) -> list[Row]:
    return ingest(data_dir, stored_tables(data_dir))


def _get_sold_candidates(data_dir: str, tables: dict[str, list[Row]]) -> list[Row]:
    sold_links = _get_first_per_key(_get_links(data_dir, "index_sold"), "query_url")
    available_ids = {
        car["list_id"] for car in tables["cars"] if car["availability"] == "Available"
    }
    return [
        listing | {"first_seen_sold": sold_links[listing["query_url"]]["fetched_at"]}
        for listing in distinct(
            select_columns(tables["listings"], "list_id", "query_url")
        )
        if listing["list_id"] in available_ids and listing["query_url"] in sold_links
    ]


def newly_sold(data_dir: str) -> list[Row]:
    return _get_sold_candidates(data_dir, stored_tables(data_dir))


def mark_sold(data_dir: str, tables: dict[str, list[Row]]) -> dict[str, int]:
    """Merge a crawl's sales into ``tables`` in place, and return the ``fetch_id`` that confirms each advert's sale."""
    candidates = {
        row["query_url"]: row for row in _get_sold_candidates(data_dir, tables)
    }
    confirming_pages = {}
    for advert in _parse_adverts(data_dir):
        candidate = candidates.get(advert["url"])
        has_dates = advert.get("date_posted") and advert.get("date_updated")
        if (
            candidate
            and has_dates
            and advert["fetched_at"] >= candidate["first_seen_sold"]
        ):
            confirming_pages.setdefault(candidate["list_id"], advert)
    for car in tables["cars"]:
        if car["list_id"] in confirming_pages:
            car |= {
                name: confirming_pages[car["list_id"]][name]
                for name in schemas.ADVERT_DATES
            }
            car |= {
                "availability": "SOLD",
                "days_to_sell": (car["date_updated"] - car["date_posted"]).days,
            }
    return {list_id: advert["fetch_id"] for list_id, advert in confirming_pages.items()}


def sold_status_refresh(data_dir: str) -> list[Row]:
    tables = stored_tables(data_dir)
    sales = mark_sold(data_dir, tables)
    cars = select_columns(
        tables["cars"],
        "list_id",
        "model",
        "availability",
        "price",
        *schemas.ADVERT_DATES,
        "days_to_sell",
    )
    return [car | {"was_updated": car["list_id"] in sales} for car in cars]


def marked_adverts(data_dir: str) -> list[Row]:
    """Return each advert that the crawl marks as sold, with its confirming ``fetch_id`` and row count."""
    tables = stored_tables(data_dir)
    sales = mark_sold(data_dir, tables)
    row_counts = Counter(car["list_id"] for car in tables["cars"])
    sold_cars = select_columns(
        (car for car in tables["cars"] if car["list_id"] in sales),
        "list_id",
        *schemas.ADVERT_DATES,
        "days_to_sell",
    )
    return [
        car | {"fetch_id": sales[car["list_id"]], "n_rows": row_counts[car["list_id"]]}
        for car in distinct(sold_cars)
    ]


def pending_fetches(data_dir: str) -> list[Row]:
    car_ids = {car["list_id"] for car in read_stored_rows(data_dir, "cars")}
    fetched = _get_first_per_key(_parse_adverts(data_dir), "url")
    sales = mark_sold(data_dir, stored_tables(data_dir))
    on_sale_links = _get_first_per_key(
        _get_links(data_dir, "index_available"), "list_id"
    ).values()
    pending_new = [
        link
        for link in on_sale_links
        if link["list_id"] not in car_ids and link["query_url"] not in fetched
    ]
    pending_sold = [row for row in newly_sold(data_dir) if row["list_id"] not in sales]
    rows = [row | {"reason": "new_advert"} for row in pending_new] + [
        row | {"reason": "sold_advert"} for row in pending_sold
    ]
    return select_columns(rows, "query_url", "list_id", "reason")


def daily_refresh(data_dir: str) -> list[Row]:
    tables = stored_tables(data_dir)
    cars_by_model = defaultdict(list)
    added = {row["list_id"] for row in ingest(data_dir, tables) if row["car_added"]}
    updated = mark_sold(data_dir, tables)
    for car in tables["cars"]:
        cars_by_model[car["model"]].append(car)
    cars_by_model.pop(None, None)
    rows = []
    for model, cars in cars_by_model.items():
        status_counts = Counter(car["availability"] for car in cars)
        days_to_sell = [
            car["days_to_sell"]
            for car in cars
            if car["availability"] == "SOLD" and car["days_to_sell"] is not None
        ]
        row = {
            "model": model,
            "n_available": status_counts["Available"],
            "n_sold": status_counts["SOLD"],
        }
        row["n_added"], row["n_updated"] = (
            sum(car["list_id"] in ids for car in cars) for ids in (added, updated)
        )
        rows.append(
            row | {"mean_days_to_sell": fmean(days_to_sell) if days_to_sell else None}
        )
    return rows


def advert_history(data_dir: str) -> list[Row]:
    def sort_key(car: Row) -> tuple:
        status, price = car["availability"], car["price"]
        return status is not None, status or "", price is not None, -(price or 0)

    cars = (
        car
        for car in sorted(read_stored_rows(data_dir, "cars"), key=sort_key)
        if car["date_scraped"]
    )
    observations = [
        (car["list_id"], datetime.combine(car["date_scraped"], time(), UTC), car)
        for car in cars
    ]
    for advert in _parse_adverts(data_dir):
        if list_id := re.match("[0-9]*", advert["url"].partition("info.php?ID=")[2])[0]:
            observations.append((list_id, advert["fetched_at"], advert))
    states, rows = defaultdict(dict), []
    for list_id, timestamp, row in observations:
        if (state := (row.get("price"), row.get("availability"))) != (None, None):
            states[list_id][timestamp] = state
    for list_id, state_by_time in states.items():
        previous = {"price": None}
        for version_no, ((price, status), group) in enumerate(
            groupby(sorted(state_by_time), state_by_time.get), 1
        ):
            timestamps = list(group)
            price_change = (
                None
                if None in (price, previous["price"])
                else price - previous["price"]
            )
            previous["valid_to"] = timestamps[0]
            previous = {
                "list_id": list_id,
                "version_no": version_no,
                "price": price,
                "availability": status,
            }
            previous |= {
                "valid_from": timestamps[0],
                "last_seen": timestamps[-1],
                "valid_to": None,
                "price_change": price_change,
            }
            rows.append(previous)
    return rows

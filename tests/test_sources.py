"""Tests for versioned outputs, the table store, and file formats."""

import csv
import json
from datetime import date
from functools import reduce
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from forecourt.operators import index_pages
from forecourt.plans import cleaning, database, files, market, quoting
from forecourt.plans import store as store_jobs
from forecourt.sources import jdbc, listing_files, schemas
from forecourt.sources.csv_tables import read_csv, write_csv
from forecourt.sources.tables import SchemaMismatchError, Store, read_table
from forecourt.sources.versions import (
    get_latest_version_path,
    publish_table,
    publishing,
    read_published,
)
from tests import brute_force
from tests.odd_tables import make_listing
from tests.support import (
    assert_same_rows,
    make_dataframe,
    select_columns,
    collect_rows,
    run_named_query,
    read_stored_rows,
    write_tables,
)


def _get_published_path(spark, folder) -> Path:
    return Path(get_latest_version_path(spark, str(folder)).removeprefix("file:"))


def test_interrupted_publish_keeps_previous_version_until_rerun(spark, tmp_path):
    folder = str(tmp_path / "with space")
    publish_table(folder, "rows", spark.range(1))
    with pytest.raises(KeyboardInterrupt), publishing(spark, folder) as path:
        spark.range(2).write.parquet(f"{path}/rows")
        raise KeyboardInterrupt
    assert read_published(spark, folder, "rows").count() == 1
    publish_table(folder, "rows", spark.range(3))
    assert read_published(spark, folder, "rows").count() == 3


def test_store_applies_changes_in_order_without_modifying_source(spark, tmp_path):
    first = make_listing("1", "a")
    second = make_listing("2", "a")
    third = make_listing("3", "a")
    updated = make_listing("1", "b")
    data_dir = write_tables(tmp_path / "data", listings=[first, first, second])
    store = Store.copy_of(spark, data_dir, str(tmp_path / "store"))

    def make_listings_df(*rows):
        return make_dataframe(spark, schemas.LISTINGS, rows)

    for _ in range(2):
        store.append("listings", make_listings_df(third), tag="once")
    store.upsert("listings", make_listings_df(updated), removed=make_listings_df(third))
    store.append("listings", make_listings_df(first))

    assert_same_rows(store.read("listings", as_of=1), [first, first, second, third])
    assert_same_rows(
        read_table(spark, store.folder, "listings"), [second, updated, first]
    )
    store_jobs.compact_store(spark, store.folder)
    assert_same_rows(store.read("listings"), [second, updated, first])
    assert read_stored_rows(data_dir, "listings") == [first, first, second]


def test_store_rejects_source_directory_as_destination(spark, empty_dir):
    with pytest.raises(ValueError, match="folder of its own"):
        Store.copy_of(spark, empty_dir, empty_dir)


def test_table_scan_binds_parameters_drops_extra_columns_and_validates_schema(
    spark, tmp_path
):
    cars = [
        {"list_id": brand, "brand": brand, "availability": "Available", "price": 20_000}
        for brand in ("x' OR '1'='1", "y")
    ]
    path = Path(write_tables(tmp_path, cars=cars)) / "cars.parquet"
    table = pq.read_table(path)
    pq.write_table(
        table.append_column("index", pa.array([0, 1])).append_column(
            "level_0", pa.array([0, 1])
        ),
        path,
    )
    result_df = store_jobs.table_scan(spark, str(tmp_path), brand=cars[0]["brand"])
    assert [row["list_id"] for row in collect_rows(result_df)] == [cars[0]["brand"]]

    pq.write_table(table.drop_columns("omv"), path)
    with pytest.raises(SchemaMismatchError, match="omv is missing"):
        store_jobs.table_scan(spark, str(tmp_path))


def test_csv_export_round_trip_is_lossless(spark, tmp_path):
    # Synthetic strings that CSV writers and readers tend to corrupt.
    texts = [
        None,
        "",
        " a ",
        "a\rb",
        "a\r\nb",
        "\n",
        '"',
        '""',
        "\\",
        'a\\"',
        "#x",
        "\x00",
        "\\N",
        "null",
        "é车🚗",
        '",',
        "list_id",
    ]
    tables = {
        "cars": [
            {
                "list_id": "1",
                "img_links": [],
                "extra": [],
                "price": 0.1 + 0.2,
                "reg_date": date(1999, 1, 2),
            }
        ]
        + [
            {
                "list_id": t or "",
                "model": t,
                "img_links": [t, "z"],
                "extra": [{"label": t, "cell": None}, None],
            }
            for t in texts
        ],
        "dealers": [
            {"dealer_id": "1", "address": text, "company": text, "sold_vehicles": 1e300}
            for text in texts
        ],
        "salespeople": [
            dict.fromkeys(schemas.SALESPEOPLE.names, text or "") for text in texts
        ],
    }
    data_dir = write_tables(tmp_path / "data", **tables)
    out_dir = str(tmp_path / "out")
    for _ in range(2):
        files.csv_export(spark, data_dir, out_dir)
    for name in tables:
        exported_df = read_csv(
            spark,
            f"{get_latest_version_path(spark, out_dir)}/{name}",
            schemas.TABLES[name],
        )
        assert_same_rows(exported_df, read_stored_rows(data_dir, name), tolerance=0)


def test_premiums_load_from_csv_by_header_name(spark, empty_dir, tmp_path):
    (tmp_path / "coe.csv").write_text(
        "CAT_A,CAT_B,CAT_C,CAT_D,CAT_E,Month,Year\n1.5,2,3,,5,Dec,2000\n"
    )
    rows = collect_rows(
        cleaning.coe_unpivot(spark, empty_dir, csv_path=str(tmp_path / "coe.csv"))
    )
    expected = {
        f"Dec-2000-CAT_{letter}": value
        for letter, value in zip("ABCDE", (1.5, 2, 3, None, 5))
    }
    assert {row["coe_my_cat"]: row["value"] for row in rows} == expected


def test_each_listing_file_is_json_object_of_parallel_arrays(spark, tiny_dir, tmp_path):
    links_df = index_pages.extract_on_sale_links(
        read_table(spark, tiny_dir, "raw_pages")
    )
    listing_files.write_listing_files(
        links_df, str(tmp_path / "out"), links_per_file=10
    )
    documents = [
        json.loads(path.read_text()) for path in (tmp_path / "out").glob("*.json")
    ]
    entries = [
        dict(zip(document, entry))
        for document in documents
        for entry in zip(*document.values(), strict=True)
    ]
    assert len(documents) > 3
    assert_same_rows(links_df.select(*schemas.LISTING_COLUMNS), entries)


def test_pack_files_writes_table_readable_by_loaders(spark, tmp_path):
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text(f'price,list_id\n5,"{name}\n"\n')
    files.pack_files(
        spark, f"{tmp_path}/*.csv", f"{tmp_path}/data/car_csv_files.parquet"
    )
    cars = collect_rows(files.car_csv_load(spark, f"{tmp_path}/data"))
    assert sorted((car["list_id"], car["price"]) for car in cars) == [
        ("a\n", 5),
        ("b\n", 5),
    ]
    assert cars[0]["file_id"] != cars[1]["file_id"]


@pytest.mark.parametrize(
    ("job", "reasons"),
    [
        (
            files.listing_json_load,
            {"unreadable", "invalid_json", "missing_array", "uneven_arrays"},
        ),
        (files.master_json_load, {"unreadable", "invalid_json", "wrong_value_type"}),
        (files.car_csv_load, {"too_few_fields", "too_many_fields"}),
    ],
)
def test_malformed_input_is_quarantined_with_reason(
    spark, odd_dir, tmp_path, job, reasons
):
    job(spark, odd_dir, str(tmp_path))
    assert {
        row["reason"]
        for row in collect_rows(read_published(spark, str(tmp_path), "quarantine"))
    } == reasons


def test_rejected_requests_are_quarantined_with_raw_values(spark, odd_dir, tmp_path):
    reasons = {
        row["request_id"]: row["reject_reason"]
        for row in collect_rows(
            quoting.validate_requests(spark, odd_dir, str(tmp_path))
        )
    }
    requests_by_id = {
        request["request_id"]: request
        for request in read_stored_rows(odd_dir, "quote_requests")
    }
    expected = [
        requests_by_id[key] | {"reject_reason": reason}
        for key, reason in reasons.items()
        if reason
    ]
    assert_same_rows(read_published(spark, str(tmp_path), "quarantine"), expected)


def test_eligibility_funnel_writes_removed_rows_unchanged(spark, tiny_dir, tmp_path):
    counts = {
        row["outcome"]: row["n_rows"]
        for row in collect_rows(
            cleaning.eligibility_funnel(spark, tiny_dir, str(tmp_path))
        )
    }
    removed = collect_rows(read_published(spark, str(tmp_path), "removed"))
    stored = read_stored_rows(tiny_dir, "cars")
    assert len(removed) + counts["kept"] == len(stored)
    assert all(row in stored for row in select_columns(removed, *schemas.CARS.names))


def test_bulk_extract_writes_all_tables_and_reports(spark, odd_dir, tmp_path):
    files.bulk_extract(spark, odd_dir, str(tmp_path))
    extracted = brute_force.extracted_listings(odd_dir)
    for name, expected in {
        "cars": select_columns(extracted, *schemas.CARS.names),
        **brute_force.seller_tables(extracted),
    }.items():
        assert_same_rows(
            read_csv(
                spark,
                str(_get_published_path(spark, tmp_path) / name),
                schemas.TABLES[name],
            ),
            expected,
        )
    assert "u" in {
        row["query_url"]
        for row in collect_rows(
            read_published(spark, str(tmp_path), "listings_without_page")
        )
    }
    assert read_published(spark, str(tmp_path), "malformed_files").count() > 0


def test_master_append_leaves_records_unchanged_without_daily_file(
    spark, tiny_dir, empty_dir, tmp_path
):
    out_dir = str(tmp_path)
    initial_rows = collect_rows(files.master_append(spark, tiny_dir, out_dir))
    rerun_df = files.master_append(spark, empty_dir, out_dir, masters_dir=out_dir)
    assert_same_rows(rerun_df, [row | {"origin": "old"} for row in initial_rows])
    lines = [
        line
        for path in _get_published_path(spark, tmp_path).rglob("*.txt")
        for line in path.read_bytes().splitlines()
    ]
    assert sum(json.loads(line) is None for line in lines) == sum(
        row["is_null"] for row in initial_rows
    )


def test_model_tree_writes_menu_as_single_ordered_json_array(spark, odd_dir, tmp_path):
    market.model_tree(spark, odd_dir, str(tmp_path))
    (path,) = (_get_published_path(spark, tmp_path) / "menu").glob("part-*")
    tree = sorted(
        run_named_query(odd_dir, "model_tree"), key=lambda row: row["first_id"]
    )
    assert json.loads(path.read_bytes()) == [
        {"text": row["brand"], "children": row["children"]} for row in tree
    ]


def test_jdbc_rows_are_cast_to_declared_schema(spark):
    raw_df = make_dataframe(
        spark,
        "index long, list_id long, manufactured string, reg_date string, date_scraped string, img_links string",
        [(0, 800001, "2015", "2015-01-19 00:00:00", "10-01-2018", '["a"]')],
    )
    expected = {
        "list_id": "800001",
        "manufactured": 2015,
        "reg_date": date(2015, 1, 19),
        "date_scraped": date(2018, 1, 10),
    }
    assert collect_rows(jdbc.cast_to_schema(raw_df, "cars")) == [
        dict.fromkeys(schemas.CARS.names) | expected | {"img_links": ["a"]}
    ]


@pytest.mark.parametrize(
    ("id_type", "split_at", "tasks"),
    [("string", "800300,800600", 3), ("long", "1000000,800300", 3), ("long", "", 16)],
)
def test_cars_round_trip_through_mock_jdbc(
    spark, tiny_dir, tmp_path, monkeypatch, id_type, split_at, tasks
):
    captured_predicates = []

    def mock_write(writer, url, table, mode, properties):
        writer._df.withColumn(
            "list_id", writer._df["list_id"].cast(id_type)
        ).createOrReplaceTempView(table)

    def mock_read(reader, url, table, properties, predicates=()):
        captured_predicates.extend(predicates)
        df = spark.sql(f"SELECT * FROM {table}")
        return reduce(
            lambda left, right: left.union(right), map(df.where, predicates or ["true"])
        )

    monkeypatch.setattr(DataFrameWriter, "jdbc", mock_write)
    monkeypatch.setattr(DataFrameReader, "jdbc", mock_read)
    database.export_table(spark, tiny_dir, "cars", "jdbc:none", stored_as="stock")
    database.import_table(
        spark, "jdbc:none", "cars", str(tmp_path), stored_as="stock", split_at=split_at
    )
    assert len(captured_predicates) == tasks and ("'" in captured_predicates[0]) == (
        id_type == "string"
    )
    assert_same_rows(
        read_table(spark, str(tmp_path), "cars"), read_stored_rows(tiny_dir, "cars")
    )


@pytest.mark.parametrize(
    ("ids", "cuts"),
    [
        *(
            ("unnest([NULL, '', '3', '4', '5', '7', 'z'])", cuts)
            for cuts in ([], ["5"], ["7", "3", "3", "o'x"])
        ),
        (
            "unnest([NULL, 800000, 900000, 950000, 1000000, 1100000])",
            [900_000, 1_000_000],
        ),
        ("unnest(['A', 'a', 'aa', 'B', 'c']) COLLATE NOCASE", ["B", "a"]),
    ],
)
def test_partition_predicates_match_each_row_exactly_once(ids, cuts):
    match_count_sql = " + ".join(
        f"coalesce(({predicate})::INTEGER, 0)"
        for predicate in jdbc.build_partition_predicates("id", cuts)
    )
    assert duckdb.connect().sql(
        f"SELECT DISTINCT {match_count_sql} FROM (SELECT {ids} AS id)"
    ).fetchall() == [(1,)]


def test_manifest_points_external_readers_to_latest_export_only(
    spark, tiny_dir, tmp_path
):
    for data_dir in (
        tiny_dir,
        write_tables(tmp_path / "data", cars=[{"list_id": "7"}]),
    ):
        files.csv_export(spark, data_dir, str(tmp_path / "csv"))
        exported_count = sum(
            row["copies"]
            for row in collect_rows(
                files.listing_index_export(spark, tiny_dir, str(tmp_path / "json"))
            )
        )

    def read_current_files(folder, name):
        return [
            (folder / path).read_text()
            for path in json.loads((folder / "current.json").read_text())[name]
        ]

    cars = [
        car
        for text in read_current_files(tmp_path / "csv", "cars")
        for car in csv.DictReader(text.splitlines())
    ]
    assert [car["list_id"] for car in cars] == ["7"]
    assert (
        sum(
            len(json.loads(text)["list_id"])
            for text in read_current_files(tmp_path / "json", "listings")
            if text
        )
        == exported_count
        > 0
    )


def test_write_csv_splits_large_partition_for_parallel_reads(spark, tmp_path):
    source_df = spark.range(250_000, numPartitions=1).selectExpr(
        "id", "concat('two', char(10), 'lines') AS text"
    )
    write_csv(source_df, str(tmp_path / "rows"))
    exported_df = read_csv(spark, str(tmp_path / "rows"), source_df.schema)
    row_counts = [
        count
        for _, count in exported_df.selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
        .collect()
    ]
    assert sorted(row_counts) == [50_000, 100_000, 100_000]
    assert source_df.exceptAll(exported_df).isEmpty()

"""Tests that key-clustered tables return correct rows, with lookup and commit costs independent of table size."""

import random
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.sources import changes, folders, schemas
from forecourt.sources.changes import MergeOnReadTable
from forecourt.sources.keyed import (
    KEY,
    ROWS_PER_FILE_SETTING,
    KeyedTable,
    LookupKeys,
    build_key,
)
from forecourt.sources.ledgers import BatchLog
from forecourt.sources.tables import Store, get_clustering_key
from forecourt.sources.versions import get_last_committed_version, publishing
from forecourt.streaming.ingest import IngestStream
from forecourt.streaming.sold_status import SoldStatusStream
from tests.odd_tables import make_advert_page, make_index_page, make_listing
from tests.support import (
    collect_job_metrics,
    make_dataframe,
    collect_rows,
    write_tables,
)

PRICES_SCHEMA = StructType().add("list_id", "string").add("price", "long")


def make_lookup_keys(spark, *values, **options):
    return LookupKeys.of(
        make_dataframe(spark, "value string", [(value,) for value in values]),
        build_key("value"),
        **options,
    )


def open_prices_table(spark, table_dir):
    return MergeOnReadTable(
        spark, str(table_dir), PRICES_SCHEMA, ["list_id"], build_key("list_id")
    )


def test_lookup_prunes_files_by_key_range(spark, tmp_path, set_conf):
    set_conf(ROWS_PER_FILE_SETTING, 100)
    KeyedTable.write(
        spark.range(1_000, 4_000).withColumn(KEY, build_key("id")),
        str(tmp_path / "with space"),
    )
    table = KeyedTable.open(spark, str(tmp_path / "with space"))
    result_df = table.read(make_lookup_keys(spark, "1000", "2500", "0", "9"))
    assert sorted(row["id"] for row in collect_rows(result_df)) == [1_000, 2_500]
    assert (len(table.files), table.n_rows, len(result_df.inputFiles())) == (
        30,
        3_000,
        2,
    )
    assert (
        table.read(make_lookup_keys(spark)).count() == 0
        and not table.read(make_lookup_keys(spark, "9")).inputFiles()
    )


def test_keys_are_merged_into_ranges_above_max_ranges(spark, tmp_path, set_conf):
    set_conf(ROWS_PER_FILE_SETTING, 300)
    table = KeyedTable.write(
        spark.range(1_000, 4_000).withColumn(KEY, build_key("id")),
        str(tmp_path / "rows"),
    )
    lookup_ids = [*range(1_100, 1_300, 2), 3_999]
    lookup_keys = make_lookup_keys(spark, *map(str, lookup_ids), max_ranges=5)
    assert lookup_keys.ranges == [("1100", "1198"), ("1200", "1298"), ("3999", "3999")]
    assert (
        sorted(row["id"] for row in collect_rows(table.read(lookup_keys))) == lookup_ids
        and len(table.paths(lookup_keys)) <= 3
    )


@pytest.fixture
def fetched(spark, monkeypatch):
    """Record the Arrow tables collected to the driver."""
    dataframe_cls, tables = type(spark.range(0)), []
    to_arrow = dataframe_cls.toArrow
    monkeypatch.setattr(
        dataframe_cls, "toArrow", lambda df: tables.append(to_arrow(df)) or tables[-1]
    )
    return tables


def test_ranges_for_long_urls_are_collected_only_once(spark, fetched):
    urls = [
        make_listing(str(list_id), "12345678")["query_url"]
        for list_id in range(1_000, 1_500)
    ]
    lookup_keys = make_lookup_keys(spark, *urls, max_ranges=50)
    assert lookup_keys.ranges == list(zip(urls[::10], urls[9::10]))
    assert sum(map(len, fetched)) <= 2 * 50 + 1


def test_ranges_for_hashed_dealer_keys_avoid_per_digit_collects(spark, fetched):
    dealers_df = make_dataframe(
        spark,
        schemas.DEALERS,
        [{"dealer_id": str(dealer_id)} for dealer_id in range(1_000, 1_500)],
    )
    lookup_keys = LookupKeys.of(
        dealers_df, get_clustering_key("dealers"), max_ranges=50
    )
    assert len(lookup_keys.ranges) == 50 and sum(map(len, fetched)) <= 2 * 50 + 1
    assert (
        lookup_keys.select(
            dealers_df.withColumn(KEY, get_clustering_key("dealers"))
        ).count()
        == 500
    )


def test_handles_skewed_null_long_and_unusual_keys(spark, tmp_path, set_conf):
    set_conf(ROWS_PER_FILE_SETTING, 100)
    edge_cases = [None, "", "é", "￿", "🚗", "x" * 5_000]
    df = make_dataframe(
        spark,
        "id string",
        [(value,) for value in [*["7"] * 400, *map(str, range(100, 900)), *edge_cases]],
    )
    table = KeyedTable.write(
        df.repartition(8).withColumn(KEY, build_key("id")), str(tmp_path / "rows")
    )
    assert max(file.n_rows for file in table.files) < 200
    assert Counter(
        row["id"]
        for row in collect_rows(table.read(make_lookup_keys(spark, "7", *edge_cases)))
    ) == Counter([*["7"] * 400, *edge_cases])


def test_point_lookup_skips_most_of_a_large_file(spark, tmp_path):
    df = spark.range(100_000).select(
        build_key("id").alias(KEY), F.sha1(F.col("id").cast("string")).alias("payload")
    )
    table = KeyedTable.write(df, str(tmp_path / "rows"))
    lookup_keys = make_lookup_keys(spark, "54321")
    assert (
        len(table.files) == 1
        and collect_job_metrics(spark, table.read(lookup_keys).collect).rows_read
        < 2_500
    )


def test_snapshots_match_in_memory_reference_after_random_writes(
    spark, tmp_path, set_conf, monkeypatch
):
    set_conf(ROWS_PER_FILE_SETTING, 8)
    monkeypatch.setattr(changes, "MERGE_EVERY", 3)
    rng = random.Random(0)
    table = open_prices_table(spark, tmp_path)
    snapshots = [[]]
    for step in range(24):
        rows, deletes = (
            [(str(rng.randrange(15)), step) for _ in range(rng.randrange(4))]
            for _ in range(2)
        )
        if step == 5:
            table.compact()
            snapshots.append(snapshots[-1])
        elif step == 2:
            table.replace(make_dataframe(spark, PRICES_SCHEMA, rows))
            snapshots.append(rows)
        elif rng.random() < 0.4:
            table.append(make_dataframe(spark, PRICES_SCHEMA, rows))
            snapshots.append(snapshots[-1] + rows)
        else:
            table.upsert(
                make_dataframe(spark, PRICES_SCHEMA, rows),
                make_dataframe(spark, PRICES_SCHEMA, deletes),
            )
            snapshots.append(
                [row for row in snapshots[-1] if row[0] not in dict(rows + deletes)]
                + rows
            )

    reopened = open_prices_table(spark, tmp_path)
    lookup_keys = make_lookup_keys(spark, "1", "3", "12")
    assert (
        reopened.version() == 24
        and reopened.head().runs[0].level == 2
        and len(reopened.head().runs) <= 6
    )
    for version in (0, 3, 5, 6, 12, 17, 24):
        assert Counter(map(tuple, reopened.scan(version).collect())) == Counter(
            snapshots[version]
        )
    expected = [row for row in snapshots[-1] if row[0] in ("1", "3", "12")]
    assert expected and Counter(
        map(tuple, reopened.scan(among=lookup_keys).collect())
    ) == Counter(expected)


def test_idempotency_tag_takes_effect_only_after_commit(spark, tmp_path, monkeypatch):
    table = open_prices_table(spark, tmp_path)
    df = make_dataframe(spark, PRICES_SCHEMA, [("1", 5)])
    create_marker = folders.create_marker

    def fail_on_commit(session, path):
        if path.endswith("_COMMITTED"):
            raise InterruptedError(path)
        return create_marker(session, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "create_marker", fail_on_commit)
        table.append(df, "once")
    assert not table.has_change("once") and table.scan().count() == 0
    for _ in range(2):
        table.append(df, "once")
    assert table.has_change("once") and table.scan().count() == 1


def test_commit_path_accesses_do_not_grow_with_version_count(
    spark, tmp_path, monkeypatch
):
    table = open_prices_table(spark, tmp_path)
    df = make_dataframe(spark, PRICES_SCHEMA, [("1", 5)])
    accessed_paths = []
    exists, glob = folders.exists, folders.glob

    def count_commit_accesses(tag):
        accessed_paths.clear()
        with monkeypatch.context() as patch:
            patch.setattr(
                folders,
                "exists",
                lambda *args: accessed_paths.append(args) or exists(*args),
            )
            patch.setattr(
                folders,
                "glob",
                lambda *args: accessed_paths.extend(glob(*args)) or glob(*args),
            )
            table.append(df, tag)
        return len(accessed_paths)

    baseline_accesses = [count_commit_accesses(tag) for tag in "abc"][-1]
    # Simulate no-op commits by copying an existing version.
    for version in range(4, 1_000):
        shutil.copytree(
            tmp_path / "version=3",
            tmp_path / f"version={version}",
            ignore=shutil.ignore_patterns("rows"),
        )
    final_accesses = [count_commit_accesses(tag) for tag in "de"][-1]
    assert final_accesses == baseline_accesses and (
        table.version(),
        table.scan().count(),
    ) == (1_001, 5)


@pytest.mark.parametrize("content", ["", '{"version": 1}', '{"vers'])
def test_finds_latest_version_with_stale_or_corrupt_pointer(spark, tmp_path, content):
    for _ in range(3):
        with publishing(spark, str(tmp_path)):
            pass
    (tmp_path / "_recent_version").write_text(content)
    assert get_last_committed_version(spark, str(tmp_path)) == 3
    folders.write_json(
        spark, f"{tmp_path}/_recent_version", {"version": 1}, update=True
    )
    assert get_last_committed_version(spark, str(tmp_path)) == 3


def test_batch_log_lookup_spans_compacted_and_recent_batches(spark, tmp_path, set_conf):
    set_conf(ROWS_PER_FILE_SETTING, 100)
    batch_log = BatchLog(spark, str(tmp_path), ["id"], merge_every=2)
    for batch_id in range(5):
        batch_log.record(
            batch_id, lambda: spark.range(100 * batch_id, 100 * batch_id + 300)
        )
    result_df = batch_log.read(among=make_lookup_keys(spark, "450"))
    assert (
        sorted(row["batch_id"] for row in collect_rows(result_df)) == [2, 3, 4]
        and len(result_df.inputFiles()) <= 3
    )


@pytest.fixture(scope="module")
def stores(spark, tmp_path_factory):
    """Return two stores of synthetic adverts, the second ten times the size of the first."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_FILE_SETTING, "500")
    # Disable vectored I/O because Spark's metrics miss bytes read on other threads.
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")

    def make_store(n_adverts):
        base_dir = tmp_path_factory.mktemp("store")
        list_ids = list(map(str, range(100_000, 100_000 + 2 * n_adverts, 2)))
        data_dir = write_tables(
            base_dir / "data",
            listings=[make_listing(list_id, "a") for list_id in list_ids],
            cars=[
                {"list_id": list_id, "availability": "Available", "price": 9}
                for list_id in list_ids
            ],
            dealers=[
                {"dealer_id": "a", "company": "Motors", "sold_vehicles": int(list_id)}
                for list_id in list_ids
            ],
            salespeople=[
                {"salesperson_name": "Lomal", "person_id": list_id, "dealer_id": "a"}
                for list_id in list_ids
            ],
        )
        return Store.copy_of(session, data_dir, str(base_dir / "store"))

    return make_store(2_000), make_store(20_000)


def test_small_batch_read_cost_does_not_scale_with_store_size(stores, tmp_path):
    existing_listing = make_listing("100500", "a")
    new_listing = make_listing("102501", "a")
    pages = [
        make_index_page(1, "index_available", [existing_listing, new_listing]),
        make_advert_page(2, new_listing),
        make_advert_page(3, existing_listing),
    ]

    def measure_bytes_read(store, state_dir):
        stream = IngestStream(store, str(state_dir))
        metrics = collect_job_metrics(
            store.spark,
            lambda: stream.process(
                make_dataframe(store.spark, schemas.RAW_PAGES, pages), 0
            ),
        )
        assert [row["list_id"] for row in collect_rows(stream.added())] == [
            "102501"
        ] and metrics.rows_read < 8_000
        return metrics.bytes_read

    assert measure_bytes_read(
        stores[1], tmp_path / "large"
    ) < 1.25 * measure_bytes_read(stores[0], tmp_path / "small")


def test_sold_status_update_prunes_files_by_advert_key(stores, tmp_path, monkeypatch):
    store = stores[1]
    sold_listing = make_listing("120000", "a")
    opened_paths = set()
    original_paths = KeyedTable.paths
    pages_df = make_dataframe(
        store.spark,
        schemas.RAW_PAGES,
        [
            make_index_page(1, "index_sold", [sold_listing]),
            make_advert_page(2, sold_listing),
        ],
    )
    stream = SoldStatusStream(store, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(
            KeyedTable,
            "paths",
            lambda *args: opened_paths.update(original_paths(*args))
            or original_paths(*args),
        )
        metrics = collect_job_metrics(store.spark, lambda: stream.process(pages_df, 0))
    assert [
        path.endswith(".parquet")
        for path in opened_paths
        if path.startswith(store.folder)
    ] == [True]
    assert metrics.rows_read < 2_500 and [
        row["list_id"] for row in collect_rows(stream.marked())
    ] == ["120000"]


def test_ingest_does_not_collect_adverts_to_driver(spark, tmp_path, set_conf):
    # Synthetic titles: 8 MB of random hex digits in total.
    adverts = [make_listing(str(list_id), "a") for list_id in range(1, 101)]
    rng = random.Random(0)
    pages = [
        make_index_page(0, "index_available", adverts),
        *(make_advert_page(int(advert["list_id"]), advert) for advert in adverts),
    ]
    long_title_pages = [
        {**page, "html": page["html"].replace("Ulo", rng.randbytes(40_000).hex())}
        for page in pages
    ]
    store = Store.copy_of(
        spark, write_tables(tmp_path / "data"), str(tmp_path / "store")
    )
    stream = IngestStream(store, str(tmp_path / "state"))
    set_conf("spark.sql.autoBroadcastJoinThreshold", "100m")
    metrics = collect_job_metrics(
        spark,
        lambda: stream.process(
            make_dataframe(spark, schemas.RAW_PAGES, long_title_pages), 0
        ),
    )
    assert stream.added().where("car_added").count() == 100
    assert metrics.bytes_collected < 4_000_000

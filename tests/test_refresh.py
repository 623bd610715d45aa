"""Test that batch and streaming refresh jobs produce correct tables despite interruptions and late-arriving data."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt.plans import store as store_jobs
from forecourt.plans import streams
from forecourt.runtime import run_in_parallel
from forecourt.sources import schemas
from forecourt.sources.ledgers import BatchLog
from forecourt.sources.tables import UPSERT_KEYS, Store, read_table
from forecourt.sources.versions import read_published
from forecourt.streaming.ingest import IngestStream
from tests import brute_force
from tests.odd_tables import make_advert_page, make_index_page, make_listing, make_page
from tests.support import (
    assert_same_rows,
    collect_job_metrics,
    make_dataframe,
    collect_rows,
    run_named_query,
    write_tables,
)

STORED = make_listing("1", "a")
UNDATED = make_listing("2", "a")
CARLESS = make_listing("3", "a")
REPRICED = make_listing("4", "a")
SHARING = make_listing("5", "a")
WAITING = make_listing("6", "a")
MOVED = make_listing("7", "a")
MOVED_EARLIER = make_listing("7", "b")

# A synthetic crawl in three out-of-order batches: each contains pages older than those in earlier batches.
PAGE_BATCHES = [
    [
        make_advert_page(10, REPRICED, hour=30, price=100),
        make_advert_page(11, SHARING, hour=30, price=100),
        make_advert_page(12, MOVED, hour=30, price=300),
        make_advert_page(13, CARLESS, hour=30, price=400),
        make_advert_page(14, STORED, hour=5, updated="20-Feb-2019"),
        make_advert_page(15, STORED, hour=40, updated="25-Feb-2019"),
        make_index_page(
            16, "index_available", [REPRICED, SHARING, MOVED, MOVED], hour=29
        ),
        make_index_page(17, "index_sold", [STORED, UNDATED, REPRICED], hour=20),
    ],
    [
        make_advert_page(20, REPRICED, hour=10, price=200),
        make_index_page(
            16, "index_available", [REPRICED, SHARING, MOVED, MOVED], hour=29
        ),
        make_index_page(21, "index_available", [STORED, CARLESS, WAITING], hour=9),
        make_page(22, "advert", UNDATED["query_url"], None, hour=21),
    ],
    [
        make_index_page(30, "index_available", [MOVED_EARLIER]),
        make_index_page(31, "index_sold", [STORED], hour=5),
    ],
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    car = {"model": "Tavrin Ulo 1.6A", "availability": "Available", "price": 9}
    return write_tables(
        tmp_path_factory.mktemp("crawl"),
        raw_pages=[row for batch in PAGE_BATCHES for row in batch],
        listings=[STORED, STORED, UNDATED, CARLESS],
        cars=[
            car | {"list_id": "1"},
            car | {"list_id": "1", "availability": "Reserved"},
            car | {"list_id": "2"},
        ],
        dealers=[{"dealer_id": "a", "company": "Motors", "sold_vehicles": 300}] * 2,
        salespeople=[
            {"salesperson_name": "Lomal", "person_id": "400", "dealer_id": "a"}
        ],
    )


@pytest.fixture
def folders(tmp_path):
    return {
        name: str(tmp_path / name) for name in ("landing_dir", "store_dir", "state_dir")
    }


def _write_landing_batches(landing_dir, *batch_indices):
    os.makedirs(landing_dir, exist_ok=True)
    for batch_index in batch_indices:
        path = f"{landing_dir}/{len(os.listdir(landing_dir))}.parquet"
        pq.write_table(
            pa.Table.from_pylist(
                PAGE_BATCHES[batch_index], to_arrow_schema(schemas.RAW_PAGES)
            ),
            path,
        )
        os.utime(path, (1_600_000_000 + batch_index,) * 2)


def _inject_write_failure(monkeypatch, method, table):
    """Patch a Store write method to fail for one table, simulating an interruption just before the write."""
    original = getattr(Store, method)

    def write_or_fail(store, name, *args, **kwargs):
        if name == table:
            raise InterruptedError(name)
        original(store, name, *args, **kwargs)

    monkeypatch.setattr(Store, method, write_or_fail)


def _assert_tables_match(spark, store_dir, data_dir, *stages):
    expected = brute_force.stored_tables(data_dir)
    for stage in stages:
        stage(data_dir, expected)
    run_in_parallel(
        spark,
        lambda table: assert_same_rows(
            read_table(spark, store_dir, table), expected[table]
        ),
        expected,
    )


def _assert_redelivery_is_idempotent(spark, run_stream, data_dir, folders):
    store = Store.find(spark, folders["store_dir"])
    versions_before = [store.version(table) for table in UPSERT_KEYS]
    _write_landing_batches(folders["landing_dir"], 0)
    run_stream(spark, data_dir, **folders)
    assert [store.version(table) for table in UPSERT_KEYS] == versions_before


def test_ingest_recovers_from_interruption_and_is_idempotent(
    spark, data_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        _inject_write_failure(patch, "append", "salespeople")
        store_jobs.incremental_ingest(spark, data_dir, str(tmp_path))
    store_jobs.incremental_ingest(spark, data_dir, str(tmp_path))
    assert store_jobs.incremental_ingest(spark, data_dir, str(tmp_path)).count() == 0
    _assert_tables_match(spark, str(tmp_path), data_dir, brute_force.ingest)


def test_sold_refresh_reports_skipped_sales_and_is_idempotent(
    spark, data_dir, tmp_path
):
    update_counts = [
        store_jobs.sold_status_refresh(spark, data_dir, str(tmp_path))
        .where("was_updated")
        .count()
        for _ in range(2)
    ]
    assert update_counts == [2, 0]
    _assert_tables_match(spark, str(tmp_path), data_dir, brute_force.mark_sold)
    skipped_df = read_published(spark, f"{tmp_path}/skipped_sales", "candidates")
    assert [row["list_id"] for row in collect_rows(skipped_df)] == ["2"]


def test_daily_refresh_recovers_from_interruptions_in_both_stages(
    spark, data_dir, tmp_path, monkeypatch
):
    for method in ("append", "upsert"):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            _inject_write_failure(patch, method, "cars")
            store_jobs.daily_refresh(spark, data_dir, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            store_jobs.daily_refresh(spark, data_dir, str(tmp_path)),
            brute_force.daily_refresh(data_dir),
        )
    _assert_tables_match(
        spark, str(tmp_path), data_dir, brute_force.ingest, brute_force.mark_sold
    )


def test_ingest_stream_matches_batch_after_late_pages_failure_and_replay(
    spark, data_dir, folders, monkeypatch
):
    _write_landing_batches(folders["landing_dir"], 0, 1, 2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        _inject_write_failure(patch, "upsert", "cars")
        streams.stream_ingest(spark, data_dir, **folders, files_per_batch=1)
    assert_same_rows(
        streams.stream_ingest(spark, data_dir, **folders, files_per_batch=1),
        brute_force.incremental_ingest(data_dir),
    )
    _assert_tables_match(spark, folders["store_dir"], data_dir, brute_force.ingest)
    _assert_redelivery_is_idempotent(spark, streams.stream_ingest, data_dir, folders)


def test_sold_stream_prefers_earlier_event_that_arrives_late(spark, data_dir, folders):
    _write_landing_batches(folders["landing_dir"], 0)
    assert [
        row["fetch_id"]
        for row in collect_rows(streams.stream_sold_status(spark, data_dir, **folders))
    ] == [15]
    _write_landing_batches(folders["landing_dir"], 1, 2)
    sold_rows = collect_rows(
        streams.stream_sold_status(spark, data_dir, **folders, files_per_batch=1)
    )
    assert [row["fetch_id"] for row in sold_rows] == [14]
    assert_same_rows(sold_rows, brute_force.marked_adverts(data_dir))
    assert_same_rows(sold_rows, run_named_query(data_dir, "marked_adverts"))
    _assert_tables_match(spark, folders["store_dir"], data_dir, brute_force.mark_sold)
    _assert_redelivery_is_idempotent(
        spark, streams.stream_sold_status, data_dir, folders
    )


def test_sold_stream_parses_only_open_listing_pages(spark, data_dir, folders):
    _write_landing_batches(folders["landing_dir"], 0)
    streams.stream_sold_status(spark, data_dir, **folders)
    parsed_df = BatchLog(spark, f"{folders['state_dir']}/dated_pages").read()
    assert {row["url"] for row in collect_rows(parsed_df)} == {STORED["query_url"]}


def test_small_batch_does_not_shuffle_history(spark, data_dir, folders):
    adverts = [make_listing(str(i), "a") for i in range(100, 1_100)]
    history = [make_index_page(1, "index_available", adverts)]
    history += [
        make_advert_page(i, advert, hour=9, price=i)
        for i, advert in enumerate(adverts, 100)
    ]
    stream = IngestStream(
        Store.copy_of(spark, data_dir, folders["store_dir"]), folders["state_dir"]
    )
    stream.process(make_dataframe(spark, schemas.RAW_PAGES, history), 0)
    late_page_df = make_dataframe(
        spark, schemas.RAW_PAGES, [make_advert_page(2, adverts[0], hour=1, price=7)]
    )
    assert (
        0
        < collect_job_metrics(
            spark, lambda: stream.process(late_page_df, 1)
        ).rows_shuffled
        < len(adverts) / 4
    )
    sold_counts = {
        row["sold_vehicles"] for row in collect_rows(stream.store.read("dealers"))
    }
    assert sold_counts == {7, *range(101, 1_100)}


def test_late_pages_move_new_adverts_to_earlier_day(spark, data_dir, folders):
    for batch_indices in ((0,), (1, 2)):
        _write_landing_batches(folders["landing_dir"], *batch_indices)
        counts_df = streams.stream_new_listings(
            spark,
            data_dir,
            folders["landing_dir"],
            folders["state_dir"],
            files_per_batch=1,
        )
    assert_same_rows(counts_df, brute_force.daily_counts(data_dir))


def test_batch_log_compacts_old_batches_and_ignores_replay(spark, tmp_path):
    batch_log = BatchLog(spark, str(tmp_path), merge_every=2)
    for batch_id in (0, 1, 2, 2, 3, 4):
        batch_log.record(
            batch_id,
            lambda: batch_log.unseen(spark.range(batch_id + 1), ["id"], batch_id),
        )
    assert_same_rows(batch_log.read(), [{"id": i, "batch_id": i} for i in range(5)])
    assert {path.split("/")[-4] for path in batch_log.read().inputFiles()} == {
        "batches=0-3",
        "batch=4",
    }
    assert batch_log.read(through=2).count() == 3

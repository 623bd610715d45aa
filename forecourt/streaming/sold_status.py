"""Streaming sold-status updates for stored adverts from fetched pages."""

from __future__ import annotations

from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators import advert_pages, index_pages, sold_status
from forecourt.operators.joins import materialize_lookup
from forecourt.runtime import checkpoint, run_in_parallel
from forecourt.sources.keyed import KEY, KeyedTable, LookupKeys, build_key
from forecourt.sources.ledgers import BatchLog
from forecourt.sources.tables import Store
from forecourt.streaming.batches import (
    BaselineSnapshot,
    FileStreamSource,
    get_latest_per_advert,
)


class SoldStatusStream:
    """Incrementally merges sales into a store's ``cars``, with the same result as a batch refresh of all pages.

    Candidates are evaluated against a snapshot of the store taken before the stream started, so a late page
    can still correct the dates of an advert already marked as sold. The snapshot's open listings are written
    once to a table keyed by URL. A batch looks up only its own URLs in that table, and reads only the
    ``cars`` files that may contain an advert it updates.
    """

    def __init__(self, store: Store, state_dir: str) -> None:
        def write_open_listings(path: str) -> KeyedTable:
            listings = sold_status.open_listings(
                self.baseline.read("listings"), self.baseline.read("cars")
            )
            return KeyedTable.write(
                listings.withColumn(KEY, build_key("query_url")), path
            )

        self.store, self.state_dir = store, state_dir
        self.baseline = BaselineSnapshot.of(store, state_dir, ["cars"])
        self.open_listings = KeyedTable.once(
            store.spark, f"{state_dir}/open_listings", write_open_listings
        )
        self.sightings, self.dated_pages, self.sales = (
            BatchLog(store.spark, f"{state_dir}/{name}", ["list_id"])
            for name in ("sightings", "dated_pages", "sales")
        )

    def start(self, source: FileStreamSource) -> StreamingQuery:
        """Start or resume the streaming query over the source's pages."""
        return source.start(self.store.spark, "raw_pages", self.state_dir, self.process)

    def process(self, pages: DataFrame, batch_id: int) -> None:
        """Apply the sold-status updates from one micro-batch of pages."""
        affected_keys = self._record_news(pages, batch_id)
        sales = self.sales.record(
            batch_id, lambda: self._reconsider(affected_keys, batch_id)
        )
        sold_keys = self.sales.keys_of(sales)
        if sold_keys:
            updated_cars = sold_status.mark_sold(
                self.baseline.read("cars", sold_keys), sales
            ).where("was_updated")
            self.store.upsert("cars", updated_cars, tag=self.baseline.tag(batch_id))

    def marked(self) -> DataFrame:
        """Return one row per advert marked as sold, with its confirming ``fetch_id``, stored dates and ``n_rows``."""
        latest_sales = materialize_lookup(
            get_latest_per_advert(self.sales.read()).select("list_id", "fetch_id")
        )
        sold_cars = self.store.read("cars").join(latest_sales, "list_id")
        return sold_cars.groupBy("list_id", "fetch_id", *sold_status.SALE_COLUMNS).agg(
            F.count("*").alias("n_rows")
        )

    def _record_news(self, pages: DataFrame, batch_id: int) -> LookupKeys:
        """Log the sold links and dated pages of open listings, and return their advert keys.

        Other pages can never confirm a sale, so they are not parsed.
        """
        sold_links = checkpoint(
            sold_status.first_seen_sold(index_pages.extract_sold_links(pages))
        )
        urls = sold_links.select("query_url").union(
            advert_pages.filter_advert_pages(pages).select("url")
        )
        matched_listings = self.open_listings.read(
            LookupKeys.of(urls, build_key("query_url"))
        )

        def extract_dated_pages() -> DataFrame:
            adverts = checkpoint(matched_listings.withColumnRenamed("query_url", "url"))
            return sold_status.dated_pages(pages, adverts.select("url")).join(
                adverts, "url"
            )

        write_tasks = [
            lambda: self.sightings.record(
                batch_id, lambda: matched_listings.join(sold_links, "query_url")
            ),
            lambda: self.dated_pages.record(batch_id, extract_dated_pages),
        ]
        matched_links, dated_pages = run_in_parallel(
            self.store.spark, call, write_tasks
        )
        return self.sales.keys_of(
            matched_links.select("list_id").union(dated_pages.select("list_id"))
        )

    def _reconsider(self, affected_keys: LookupKeys, batch_id: int) -> DataFrame:
        """Recompute the affected sales from all pages so far, and return those that are new or corrected."""
        links_by_advert = self.sightings.read(batch_id, affected_keys).groupBy(
            "list_id", "query_url"
        )
        candidates = checkpoint(
            links_by_advert.agg(F.min("first_seen_sold").alias("first_seen_sold"))
        )
        sales = sold_status.confirm_sales(
            candidates, self.dated_pages.read(batch_id, affected_keys).drop("list_id")
        )
        if batch_id == 0:
            return sales
        return sales.join(
            self.sales.read(batch_id - 1, affected_keys),
            ["list_id", "fetch_id"],
            "left_anti",
        )

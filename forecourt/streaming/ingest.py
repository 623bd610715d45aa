"""Streaming ingestion of fetched pages into the four store tables."""

from __future__ import annotations

from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators import advert_pages, index_pages, ingest
from forecourt.runtime import checkpoint, run_in_parallel
from forecourt.sources.keyed import LookupKeys
from forecourt.sources.ledgers import BatchLog
from forecourt.sources.tables import UPSERT_KEYS, Store, get_clustering_key
from forecourt.streaming.batches import (
    BaselineSnapshot,
    FileStreamSource,
    get_latest_per_advert,
)

# Tables whose rows can be shared by multiple adverts.
_SHARED_TABLES = ("dealers", "salespeople")
# Staged columns that identify an advert's source link and page, which fully determine its output rows.
_SOURCE_COLUMNS = ("list_id", "list_query", "fetch_id")


class IngestStream:
    """Incrementally adds new adverts to a store, with the same result as a batch ingest of all pages.

    Links and extracted adverts are buffered in batch logs, so a link and its page can arrive in
    either order. Each batch then recomputes the adverts it affects. A late page fetched before the
    one currently in use supersedes it, and the rows derived from the superseded page are retracted.

    The store and the logs are read only by the batch's keys, so the cost of a batch is independent
    of their size. Lookup results grow with the batch, so they use a sort-merge join: Spark would
    otherwise estimate their size from the compressed files and collect them for a broadcast join.
    """

    def __init__(self, store: Store, state_dir: str) -> None:
        self.store, self.state_dir = store, state_dir
        self.baseline = BaselineSnapshot.of(store, state_dir, UPSERT_KEYS)
        self.links, self.adverts, self.intakes = (
            BatchLog(store.spark, f"{state_dir}/{name}", ["list_id"])
            for name in ("links", "adverts", "intakes")
        )
        self.votes = {
            name: BatchLog(
                store.spark, f"{state_dir}/votes/{name}", [get_clustering_key(name)]
            )
            for name in _SHARED_TABLES
        }

    def start(self, source: FileStreamSource) -> StreamingQuery:
        """Start or resume the streaming query over the source's pages."""
        return source.start(self.store.spark, "raw_pages", self.state_dir, self.process)

    def process(self, pages: DataFrame, batch_id: int) -> None:
        """Ingest one micro-batch of pages."""
        affected_keys = self._record_news(pages, batch_id)
        staged = self.intakes.record(
            batch_id, lambda: self._reconsider(affected_keys, batch_id)
        )
        changed_keys = self.intakes.keys_of(staged)
        if changed_keys:
            superseded = (
                get_latest_per_advert(self.intakes.read(batch_id - 1, changed_keys))
                if batch_id
                else staged.limit(0)
            )
            run_in_parallel(
                self.store.spark,
                lambda table: self._update(table, staged, superseded, batch_id),
                UPSERT_KEYS,
            )

    def added(self) -> DataFrame:
        """Return one row per advert that the stream has added to ``listings`` or ``cars`` so far."""
        return ingest.report(
            get_latest_per_advert(
                self.intakes.read().select(*ingest.REPORT_COLUMNS, "batch_id")
            )
        )

    def _record_news(self, pages: DataFrame, batch_id: int) -> LookupKeys:
        """Log the links and pages of adverts with no baseline listing or car, and return their keys."""
        links = checkpoint(
            index_pages.get_first_link_per_advert(
                index_pages.extract_on_sale_links(pages)
            )
        )
        fetched_urls = ingest.get_fetched_urls(pages)
        batch_keys = self.links.keys_of(
            links.select("list_id").union(fetched_urls.select("list_id"))
        )
        listing_ids, car_ids = (
            self.baseline.read(name, batch_keys)
            .select("list_id")
            .distinct()
            .hint("merge")
            for name in ("listings", "cars")
        )

        def get_unstored_links() -> DataFrame:
            return ingest.filter_unstored_links(links, listing_ids, car_ids)

        def extract_unstored_adverts() -> DataFrame:
            adverts = advert_pages.extract_adverts(
                pages, fetched_urls.join(car_ids, "list_id", "left_anti").select("url")
            )
            return adverts.withColumn(
                "list_id", index_pages.extract_list_id(F.col("url"))
            )

        write_tasks = [
            lambda: self.links.record(batch_id, get_unstored_links),
            lambda: self.adverts.record(batch_id, extract_unstored_adverts),
        ]
        new_links, new_adverts = run_in_parallel(self.store.spark, call, write_tasks)
        return self.links.keys_of(
            new_links.select("list_id").union(new_adverts.select("list_id"))
        )

    def _reconsider(self, affected_keys: LookupKeys, batch_id: int) -> DataFrame:
        """Recompute staged rows from all pages so far for adverts whose first link or page changed in this batch."""
        links = index_pages.get_first_link_per_advert(
            self.links.read(batch_id, affected_keys)
        )
        pages = advert_pages.get_first_fetch_per_url(
            self.adverts.read(batch_id, affected_keys).drop("list_id", "batch_id")
        )
        staged = ingest.match_pages(links, pages.hint("merge"))
        if batch_id == 0:
            return staged
        source_key = F.struct(*_SOURCE_COLUMNS)
        previous = get_latest_per_advert(
            self.intakes.read(batch_id - 1, affected_keys).select(
                *_SOURCE_COLUMNS, "batch_id"
            )
        )
        previous_sources = previous.select(source_key.alias("standing")).hint("merge")
        return staged.join(
            previous_sources, source_key == F.col("standing"), "left_anti"
        )

    def _update(
        self, table: str, staged: DataFrame, superseded: DataFrame, batch_id: int
    ) -> None:
        upserts = ingest.select_table_rows(staged, table)
        deletes = ingest.select_table_rows(superseded, table)
        if table in _SHARED_TABLES:
            upserts, deletes = self._tally(table, upserts, deletes, batch_id)
        self.store.upsert(table, upserts, deletes, self.baseline.tag(batch_id))

    def _tally(
        self, table: str, added: DataFrame, retracted: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Update reference counts and return the shared rows to upsert (count > 0) and to delete (count = 0).

        Rows that were stored before the stream started are excluded from both.
        """
        ref_count_log = self.votes[table]
        columns = added.columns
        deltas = added.withColumn("votes", F.lit(1)).union(
            retracted.withColumn("votes", F.lit(-1))
        )
        net_deltas = (
            deltas.groupBy(columns)
            .agg(F.sum("votes").alias("votes"))
            .where("votes != 0")
        )
        keys = ref_count_log.keys_of(ref_count_log.record(batch_id, lambda: net_deltas))
        ref_counts = (
            ref_count_log.read(batch_id, keys)
            .unionByName(self.baseline.read(table, keys), allowMissingColumns=True)
            .groupBy(columns)
            .agg(
                F.sum("votes").alias("votes"),
                F.bool_or(F.isnull("votes")).alias("stored"),
            )
            .where("NOT stored")
        )
        return ref_counts.where("votes > 0"), ref_counts.where("votes = 0")

"""Streaming daily counts of links, adverts and new adverts from index pages."""

from __future__ import annotations

from functools import reduce
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.dates import utc_date
from forecourt.operators import index_pages
from forecourt.runtime import checkpoint, run_in_parallel
from forecourt.sources.keyed import KEY, KeyedTable, build_key
from forecourt.sources.ledgers import BatchLog
from forecourt.streaming.batches import FileStreamSource

_COUNT_COLUMNS = ("links", "adverts", "new_adverts")


class DailyCountStream:
    """Incrementally maintains ``links``, ``adverts`` and ``new_adverts`` counts per ``crawl_date``.

    Each batch rewrites the small counts table in full by adding its deltas to the previous snapshot. A
    delta can be negative: a late page moves a new advert to an earlier day. An advert is new if it was
    not in ``listings`` when the stream first started. A batch looks up only its own pages and adverts.
    """

    def __init__(
        self, spark: SparkSession, listings: DataFrame, state_dir: str
    ) -> None:
        def write_listing_ids(path: str) -> KeyedTable:
            return KeyedTable.write(
                listings.select("list_id", build_key("list_id").alias(KEY)),
                path,
                listings.count(),
            )

        self.spark, self.state_dir = spark, state_dir
        self.listed = KeyedTable.once(spark, f"{state_dir}/listed", write_listing_ids)
        self.pages = BatchLog(spark, f"{state_dir}/pages", ["fetch_id"])
        self.sightings = BatchLog(
            spark, f"{state_dir}/sightings", ["crawl_date", "list_id"]
        )
        self.debuts = BatchLog(spark, f"{state_dir}/debuts", ["list_id"])
        self.tables = BatchLog(spark, f"{state_dir}/daily_counts", ["crawl_date"])

    def start(self, source: FileStreamSource) -> StreamingQuery:
        """Start or resume the streaming query over the source's pages."""
        return source.start(self.spark, "raw_pages", self.state_dir, self.process)

    def process(self, pages: DataFrame, batch_id: int) -> None:
        """Update the daily counts with one micro-batch of pages."""
        crawl_date = utc_date(F.col("fetched_at")).alias("crawl_date")
        links = checkpoint(
            index_pages.extract_on_sale_links(pages).select(
                "fetch_id", "list_id", crawl_date
            )
        )
        link_counts = links.groupBy("fetch_id", "crawl_date").agg(
            F.count("*").alias("links")
        )
        daily_ids = links.select("crawl_date", "list_id").distinct()
        write_tasks = [
            lambda: self.pages.record(
                batch_id, lambda: self.pages.unseen(link_counts, ["fetch_id"], batch_id)
            ),
            lambda: self.sightings.record(
                batch_id,
                lambda: self.sightings.unseen(daily_ids, daily_ids.columns, batch_id),
            ),
            lambda: self.debuts.record(
                batch_id, lambda: self._earlier_debuts(links, batch_id)
            ),
        ]
        new_pages, new_daily_ids, first_seen_updates = run_in_parallel(
            self.spark, call, write_tasks
        )

        def build_updated_counts() -> DataFrame:
            date_by_delta = F.create_map(
                F.lit(-1), F.col("former_date"), F.lit(1), F.col("crawl_date")
            )
            deltas = [
                new_pages,
                new_daily_ids.withColumn("adverts", F.lit(1)),
                first_seen_updates.select(
                    F.explode(date_by_delta).alias("new_adverts", "crawl_date")
                ).dropna(),
            ]
            return _sum_per_day(
                [self.tables.batch(batch_id - 1), *deltas] if batch_id else deltas
            )

        self.tables.record(batch_id, build_updated_counts)

    def counts(self) -> DataFrame:
        """Return the latest snapshot of the daily counts."""
        return self.tables.batch(self.tables.n_batches() - 1).drop("batch_id")

    def _earlier_debuts(self, links: DataFrame, batch_id: int) -> DataFrame:
        """Return new adverts whose earliest ``crawl_date`` this batch sets, with any prior value as ``former_date``."""
        batch_keys = self.debuts.keys_of(links)
        crawl_date = F.col("crawl_date")
        former_date = F.col("former_date")
        advert_dates = links.select(
            "list_id", crawl_date, F.lit(None).cast("date").alias("former_date")
        )
        if batch_id:
            advert_dates = advert_dates.union(
                self.debuts.read(batch_id - 1, batch_keys).select(
                    "list_id", crawl_date, crawl_date
                )
            )
        return (
            advert_dates.groupBy("list_id")
            .agg(
                F.min(crawl_date).alias("crawl_date"),
                F.min(former_date).alias("former_date"),
            )
            .where(~crawl_date.eqNullSafe(former_date))
            .join(self.listed.read(batch_keys), "list_id", "left_anti")
        )


def _sum_per_day(dfs: list[DataFrame]) -> DataFrame:
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return combined.groupBy("crawl_date").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS)
    )

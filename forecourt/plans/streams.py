"""Streaming jobs that read Parquet files of pages or requests from a landing directory.

Progress is checkpointed in ``state_dir``, so rerunning a job resumes its stream. Without an ``interval``,
a job processes the available files, returns its cumulative result and stops; with one it keeps running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.models.release import Release
from forecourt.sources.tables import Store, read_table
from forecourt.streaming.batches import FILES_PER_BATCH, FileStreamSource
from forecourt.streaming.daily_counts import DailyCountStream
from forecourt.streaming.ingest import IngestStream
from forecourt.streaming.quotes import QuoteStream
from forecourt.streaming.sold_status import SoldStatusStream


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    store_dir: str,
    state_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Ingest incoming pages into the store's four tables, and return the listings added."""
    stream = IngestStream(Store.copy_of(spark, data_dir, store_dir), state_dir)
    stream.start(
        FileStreamSource(landing_dir, files_per_batch, interval)
    ).awaitTermination()
    return stream.added()


def stream_sold_status(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    store_dir: str,
    state_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Mark stored listings as sold based on incoming pages, and return the listings updated."""
    stream = SoldStatusStream(Store.copy_of(spark, data_dir, store_dir), state_dir)
    stream.start(
        FileStreamSource(landing_dir, files_per_batch, interval)
    ).awaitTermination()
    return stream.marked()


def stream_new_listings(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    state_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Count the links, listings and new listings in incoming index pages per crawl day."""
    stream = DailyCountStream(spark, read_table(spark, data_dir, "listings"), state_dir)
    stream.start(
        FileStreamSource(landing_dir, files_per_batch, interval)
    ).awaitTermination()
    return stream.counts()


def stream_price_quotes(
    spark: SparkSession,
    model_dir: str,
    landing_dir: str,
    state_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Quote each incoming pricing request exactly once, using the value model pinned on the stream's first run."""
    stream = QuoteStream(Release.latest(spark, model_dir), state_dir)
    stream.start(
        FileStreamSource(landing_dir, files_per_batch, interval)
    ).awaitTermination()
    return stream.quotes()

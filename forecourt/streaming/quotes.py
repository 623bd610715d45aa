"""Streaming price quotes for incoming pricing requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from forecourt.models import scoring
from forecourt.models.release import Release
from forecourt.operators import requests
from forecourt.sources.ledgers import BatchLog
from forecourt.sources.versions import get_or_publish_settings
from forecourt.streaming.batches import FileStreamSource


class QuoteStream:
    """Responds to each request exactly once, using the model release pinned when the stream first started."""

    def __init__(self, release: Release, state_dir: str) -> None:
        self.spark = release.spark
        self.state_dir = state_dir
        pinned_release = Release(
            self.spark,
            get_or_publish_settings(self.spark, f"{state_dir}/release", release.path),
        )
        self.menu = pinned_release.menu()
        self.pricer = pinned_release.pricer()
        self.answers = BatchLog(self.spark, f"{state_dir}/quotes", ["request_id"])

    def start(self, source: FileStreamSource) -> StreamingQuery:
        """Start or resume the streaming query over the source's requests."""
        return source.start(self.spark, "quote_requests", self.state_dir, self.process)

    def process(self, quote_requests: DataFrame, batch_id: int) -> None:
        """Quote or reject each request in a micro-batch, skipping those processed by earlier batches."""

        def build_responses() -> DataFrame:
            new_requests = self.answers.unseen(
                quote_requests.distinct(), ["request_id"], batch_id
            )
            return requests.build_response(
                scoring.quote_prices(new_requests, self.menu, self.pricer),
                *scoring.QUOTE_COLUMNS,
            )

        self.answers.record(batch_id, build_responses)

    def quotes(self) -> DataFrame:
        """Return all quotes and rejections so far."""
        return self.answers.read().drop("batch_id")

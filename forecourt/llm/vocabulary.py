"""Broadcast lookup table of a corpus's most frequent words, encoded once and shared by all tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm import buffers
from forecourt.llm.frames import limit_arrow_batch_size, store
from forecourt.runtime import ensure_min_partitions

MAX_PENDING_COUNTS = 500_000


def find_frequent_fragments(docs_df: DataFrame, max_size: int) -> DataFrame:
    """Return up to ``max_size`` of the most frequent :func:`~forecourt.llm.buffers.fragments` seen more than once.

    Fragments longer than 64 bytes are excluded, which also bounds the size of the table in bytes.
    """
    partial_counts_df = limit_arrow_batch_size(docs_df.select("text")).mapInArrow(
        _count_fragments, "fragment string, n long"
    )
    counts_df = store(
        partial_counts_df.groupBy("fragment").agg(F.sum("n").alias("n")).where("n > 1")
    )
    return ensure_min_partitions(
        counts_df.where(is_most_frequent(counts_df, max_size)).select("fragment")
    )


def is_most_frequent(counts_df: DataFrame, max_size: int) -> Column:
    """Build a threshold filter on the count ``n`` that keeps at most ``max_size`` rows of a materialised table."""
    bucket = F.floor(8 * F.log2("n"))
    histogram = sorted(counts_df.groupBy(bucket).count().collect(), reverse=True)
    cumulative_counts = accumulate(count for _, count in histogram)
    selected_buckets = [
        row[0] for row, total in zip(histogram, cumulative_counts) if total <= max_size
    ]
    return bucket >= min(selected_buckets, default=float("inf"))


def _count_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(tables)
            .group_by("fragment", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return totals.rename_columns(["fragment", "n"]).to_batches()

    pending_counts: list[pa.Table] = []
    for batch in buffers.slice_batches(batches):
        fragments, _ = buffers.fragments(batch["text"])
        distinct_fragments = fragments.dictionary.cast(pa.string())
        batch_counts = pa.table(
            {
                "fragment": distinct_fragments,
                "n": np.bincount(fragments.indices.to_numpy()),
            }
        )
        pending_counts.append(
            batch_counts.filter(pc.less_equal(pc.binary_length(distinct_fragments), 64))
        )
        if sum(map(len, pending_counts)) > MAX_PENDING_COUNTS:
            yield from merge_counts(pending_counts)
            pending_counts = []
    if pending_counts:
        yield from merge_counts(pending_counts)


def with_hashes(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Add a ``hash`` column, the lexicon lookup key for each ``fragment``."""
    return batch.append_column(
        "hash", pa.array(buffers.hashes(batch["fragment"]).view(np.int64))
    )


class Lexicon(NamedTuple):
    """Lookup table from fragments to token ids, sorted by fragment hash."""

    hashes: np.ndarray
    fragments: pa.Array
    ids: pa.Array

    @staticmethod
    def broadcast(encoded_df: DataFrame) -> Broadcast:
        """Broadcast hashed fragments (see :func:`with_hashes`) and their ``ids`` as a tuple of lexicon fields."""
        table = encoded_df.select("hash", "fragment", "ids").toArrow()
        sort_order = np.argsort(table["hash"].to_numpy())
        fields = []
        while table.num_columns:
            # Sort column by column so that only one is duplicated in memory at a time.
            fields.append(table.column(0).combine_chunks().take(sort_order))
            table = table.remove_column(0)
            pa.default_memory_pool().release_unused()
        broadcast_fields = encoded_df.sparkSession.sparkContext.broadcast(
            (fields[0].to_numpy(), *fields[1:])
        )
        fields.clear()
        pa.default_memory_pool().release_unused()
        return broadcast_fields

    def look_up(self, fragments: pa.Array) -> pa.ListArray:
        """Return the token ids for each fragment, or null if it is not in the lexicon."""
        if not len(self.hashes):
            return pa.nulls(len(fragments), self.ids.type)
        hashes = buffers.hashes(fragments).view(np.int64)
        sort_order = np.argsort(hashes)
        indices = np.empty(len(hashes), np.int64)
        indices[sort_order] = np.minimum(
            np.searchsorted(self.hashes, hashes[sort_order]), len(self.hashes) - 1
        )
        is_match = pc.equal(self.fragments.take(indices), fragments).to_numpy(
            zero_copy_only=False
        )
        return self.ids.take(pa.array(indices, mask=~is_match))

"""Count word shingles across a corpus and order them by ascending frequency.

Most shingles occur in only one set and so cannot contribute to any intersection. Shingles are therefore
shuffled as serialised postings to the bucket that counts them, and only the shared ones are sent back.

There is one bucket for every few megabytes of text. If each batch of texts wrote to every bucket, the row
count would grow quadratically with corpus size. Messages are instead routed through a butterfly network, in
which no sender has more than ``MAX_FAN_OUT`` receivers. Up to that many buckets, it needs only one hop.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm import buffers
from forecourt.llm.frames import document_key, limit_arrow_batch_size

BATCH_BYTES = 8 << 20
BUCKET_BYTES = 8 << 20
MAX_FAN_OUT = 4096
MAX_TASKS = 1 << 17

_WORD_CLASSES = 1 - buffers.byte_table(buffers.WHITE_SPACE)
_POSTING_DTYPE = np.dtype(
    [("shingle", "<u8"), ("batch", "<u8"), ("owner", "<i4"), ("count", "<u4")]
)
_POOLED_OWNER = -1
_DOCUMENT_FIELDS = (
    "document: struct<doc_id: long, text_hash: long>, set_id: binary, size: long"
)
_MESSAGE_SCHEMA = f"bucket long, postings binary, batch long, documents array<struct<{_DOCUMENT_FIELDS}>>"


def compute_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words has one shingle, and a text without words has none.
    """
    words, offsets = buffers.tokens(pc.ascii_lower(texts), _WORD_CLASSES)
    starts = offsets + np.arange(len(offsets)) * width
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[buffers.ranges(starts[:-1], np.diff(offsets))] = buffers.hashes(
        words.dictionary
    )[words.indices.to_numpy()]
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        hashes += padded[shift : shift + len(hashes)]
        hashes *= buffers.HASH_MULTIPLIER
    for start, n_words in zip(starts.tolist(), np.diff(offsets).tolist()):
        shingles = np.sort(
            hashes[start : start + max(n_words - width + 1, min(n_words, 1))]
        )
        yield shingles[buffers.changes(shingles)]


class ShuffleNetwork(NamedTuple):
    """A butterfly network whose bucket ids have ``hops`` digits in base ``fan_out``. Each hop routes on one digit."""

    fan_out: int
    hops: int

    @classmethod
    def of(cls, buckets: int) -> ShuffleNetwork:
        """Build the network with the fewest hops that has at least the given number of buckets."""
        hops = max(1, math.ceil(math.log(buckets, MAX_FAN_OUT)))
        return cls(math.ceil(buckets ** (1 / hops)), hops)

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map shingle hashes to the buckets that count them, or batch ids to their home buckets."""
        return ((hashes >> 32) * np.uint64(self.fan_out**self.hops) >> 32).astype(
            np.int64
        )

    def send(
        self, postings: np.ndarray, current_bucket: int, routing_key: str, hop: int
    ) -> pa.Table:
        """Partition postings into one message per next-hop bucket. ``routing_key`` is ``shingle`` or ``batch``."""
        stride = self.fan_out ** (self.hops - 1 - hop)
        next_buckets = (
            self.bucket_of(postings[routing_key]) // stride * stride
            + current_bucket % stride
        )
        order = np.argsort(next_buckets, kind="stable")
        run_starts = np.flatnonzero(buffers.changes(next_buckets[order]))
        payloads = [
            _serialise_postings(postings.take(rows))
            for rows in np.split(order, run_starts)[1:]
        ]
        return pa.table(
            {
                "bucket": next_buckets[order[run_starts]],
                "postings": pa.array(payloads, pa.binary()),
            }
        )

    def forward(self, routing_key: str, hop: int, messages: pa.Table) -> pa.Table:
        """Forward a bucket's messages. On the first return hop, count the shingles and keep only the shared ones."""
        postings = _read_postings(messages)
        if (routing_key, hop) == ("batch", 0):
            postings = _filter_shared_postings(postings)
        outgoing = self.send(postings, messages["bucket"][0].as_py(), routing_key, hop)
        return pa.concat_tables(
            [outgoing, _filter_retained_messages(messages)], promote_options="default"
        )


def find_shared_shingles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return ``document``, ``set_id`` (128-bit hash of its set), ``size``, ``shared`` and ``scan_cost`` for each row.

    ``shared`` lists the shingles that also occur elsewhere, in one global order, rarest first. It is null
    if they make up less than ``percent`` of the set, and may be null for all but one of the rows with the
    same set. ``scan_cost`` sums the corpus frequencies of the set's prefix, that is, the shingles that
    could be its first match with a similar set.
    """
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    network = ShuffleNetwork.of(
        max(
            math.ceil(total_bytes / BUCKET_BYTES),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
    )

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, batch in enumerate(buffers.slice_batches(batches, BATCH_BYTES)):
            (batch_id,) = (
                np.array([TaskContext.get().partitionId() << 32 | index], np.uint64)
                * buffers.HASH_MULTIPLIER
            )
            yield from _build_messages(batch, batch_id, width, network).to_batches()

    def apply_per_bucket(
        messages: DataFrame,
        func: Callable[[pa.Table], pa.Table],
        schema: str = _MESSAGE_SCHEMA,
    ) -> DataFrame:
        # Assign buckets round-robin, since hash partitioning would give some tasks several buckets and others none.
        task = (F.col("bucket") % MAX_TASKS).cast("int")
        partitioned = messages.withColumn("task", task).repartitionById(
            min(network.fan_out**network.hops, MAX_TASKS), "task"
        )
        return partitioned.groupBy("task", "bucket").applyInArrow(
            lambda table: func(table.drop_columns("task")), schema
        )

    # Sort so that a retried task produces the same batches, and so that duplicates land in the same batch.
    texts = limit_arrow_batch_size(
        docs.select(document_key().alias("document"), "text")
    )
    messages = texts.sortWithinPartitions(
        "document.text_hash", "document.doc_id"
    ).mapInArrow(emit_messages, _MESSAGE_SCHEMA)
    _, *remaining_hops = (
        (routing_key, hop)
        for routing_key in ("shingle", "batch")
        for hop in range(network.hops)
    )
    for routing_key, hop in remaining_hops:
        messages = apply_per_bucket(
            messages, partial(network.forward, routing_key, hop)
        )
    schema = f"struct<{_DOCUMENT_FIELDS}, shared: array<long>, scan_cost: double>"
    return apply_per_bucket(messages, partial(_assemble_batches, percent), schema)


def _build_messages(
    batch: pa.RecordBatch, batch_id: np.uint64, width: int, network: ShuffleNetwork
) -> pa.Table:
    """Build a batch's outgoing posting messages, plus a final message that is retained in its home bucket.

    A shingle found in several of the batch's sets is pre-aggregated into one pooled posting, so a bucket receives
    even the most frequent shingle only once per batch. The retained message stores those shingles' owners
    and the list of documents.
    """
    sets = [
        hashes
        for chunk in buffers.slice_batches([batch])
        for hashes in compute_shingle_sets(chunk["text"], width)
    ]
    set_ids = [xxhash.xxh3_128_digest(hashes) for hashes in sets]
    sizes = np.array([len(hashes) for hashes in sets])
    owners = np.array(
        list({set_id: row for row, set_id in enumerate(set_ids)}.values()), np.int32
    )
    shingles = np.concatenate([sets[row] for row in owners])
    order = np.argsort(shingles)
    shingles, owners = shingles[order], np.repeat(owners, sizes[owners])[order]

    run_starts = np.flatnonzero(buffers.changes(shingles))
    counts = np.diff(run_starts, append=len(shingles))
    postings = _build_postings(
        shingles[run_starts],
        batch_id,
        np.where(counts > 1, _POOLED_OWNER, owners[run_starts]),
        counts,
    )
    is_pooled = np.repeat(counts > 1, counts)
    home_bucket = int(network.bucket_of(batch_id))
    documents = pa.StructArray.from_arrays(
        [batch["document"], set_ids, sizes], ["document", "set_id", "size"]
    )
    retained = {
        "bucket": [home_bucket],
        "postings": [
            _serialise_postings(
                _build_postings(shingles[is_pooled], batch_id, owners[is_pooled], 0)
            )
        ],
        "batch": [batch_id.view(np.int64)],
        "documents": buffers.to_list_array(documents, np.array([0, len(batch)])),
    }
    return pa.concat_tables(
        [network.send(postings, home_bucket, "shingle", 0), pa.table(retained)],
        promote_options="default",
    )


def _filter_retained_messages(messages: pa.Table) -> pa.Table:
    return messages.filter(messages["batch"].is_valid())


def _read_postings(messages: pa.Table) -> np.ndarray:
    payloads = (
        payload
        for payload, batch_id in zip(messages["postings"], messages["batch"])
        if not batch_id.is_valid
    )
    return np.concatenate(
        [np.empty(0, _POSTING_DTYPE), *map(_deserialise_postings, payloads)]
    )


def _filter_shared_postings(postings: np.ndarray) -> np.ndarray:
    """Set each count to its shingle's total and keep those above one. Requires all postings of each shingle."""
    order = np.argsort(postings["shingle"])
    run_ids = np.cumsum(buffers.changes(postings["shingle"][order])) - 1
    postings["count"][order] = np.minimum(
        np.bincount(run_ids, postings["count"][order]), 2**32 - 1
    )[run_ids]
    return postings.compress(postings["count"] > 1)


def _assemble_batches(percent: int, messages: pa.Table) -> pa.Table:
    """Assemble the document rows of every batch that has this bucket as its home bucket."""
    returned = _read_postings(messages)
    retained = _filter_retained_messages(messages)
    results = []
    for batch_id, payload, documents in zip(
        retained["batch"].to_numpy(), retained["postings"], retained["documents"]
    ):
        batch_postings = returned.compress(
            returned["batch"] == batch_id.view(np.uint64)
        )
        results.append(
            _assemble_batch(
                pa.Table.from_struct_array(documents.values),
                _deserialise_postings(payload),
                batch_postings,
                percent,
            )
        )
    return pa.concat_tables(results)


def _assemble_batch(
    documents: pa.Table, retained: np.ndarray, returned: np.ndarray, percent: int
) -> pa.Table:
    """Merge a batch's retained and returned postings into each set's ordered shared shingles and scan cost."""
    pooled = returned[returned["owner"] == _POOLED_OWNER]
    pooled = pooled[np.argsort(pooled["shingle"])]
    retained["count"] = pooled["count"][
        np.searchsorted(pooled["shingle"], retained["shingle"])
    ]
    postings = np.concatenate([retained, returned[returned["owner"] != _POOLED_OWNER]])

    lengths = np.bincount(postings["owner"], minlength=len(documents))
    min_overlap = -(-documents["size"].to_numpy() * percent // 100)
    lengths[lengths < min_overlap] = 0
    postings = postings[lengths[postings["owner"]] > 0]
    postings = postings[
        np.lexsort((postings["shingle"], postings["count"], postings["owner"]))
    ]
    offsets = buffers.lengths_to_offsets(lengths)
    cum_counts = buffers.lengths_to_offsets(postings["count"])
    prefix_lengths = np.where(lengths > 0, lengths - min_overlap + 1, 0)
    shared = buffers.to_list_array(postings["shingle"].astype(np.int64), offsets)
    return documents.append_column(
        "shared", pc.if_else(lengths > 0, shared, None)
    ).append_column(
        "scan_cost",
        pa.array(
            (
                cum_counts[offsets[:-1] + prefix_lengths] - cum_counts[offsets[:-1]]
            ).astype(float)
        ),
    )


def _build_postings(
    shingles: np.ndarray,
    batch_id: np.uint64,
    owners: np.ndarray,
    counts: np.ndarray | int,
) -> np.ndarray:
    postings = np.empty(len(shingles), _POSTING_DTYPE)
    postings["shingle"], postings["batch"], postings["owner"], postings["count"] = (
        shingles,
        batch_id,
        owners,
        counts,
    )
    return postings


def _serialise_postings(postings: np.ndarray) -> bytes:
    """Serialise postings as consecutive byte planes. Half are nearly constant and compress well in the shuffle."""
    return (
        postings.view(np.uint8).reshape(-1, _POSTING_DTYPE.itemsize).T.copy().tobytes()
    )


def _deserialise_postings(parcel: pa.BinaryScalar) -> np.ndarray:
    return (
        np.frombuffer(parcel.as_buffer(), np.uint8)
        .reshape(_POSTING_DTYPE.itemsize, -1)
        .T.flatten()
        .view(_POSTING_DTYPE)
    )

"""Quality selection by importance resampling (Xie et al., 2023).

Two generative bag-of-hashed-n-grams models are fitted: one on known high-quality text and one on the
raw corpus. A document's importance weight is its likelihood ratio under the two models.
Adding Gumbel noise to the log weights and taking the top ``k`` samples ``k`` documents without
replacement, in proportion to their weights.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm import buffers
from forecourt.llm.frames import document_key, limit_arrow_batch_size, store
from forecourt.operators.ordering import with_position

BUCKETS = 1 << 14
PRIOR_COUNT = 200.0

# Tokens are runs of letters, digits and non-ASCII characters (class 2) or of punctuation (class 1).
_TOKEN_CLASSES = (
    1
    + buffers.byte_table([*buffers.LETTERS_AND_DIGITS, *range(128, 256)])
    - buffers.byte_table(buffers.WHITE_SPACE)
)
# A token's shape is its first and last byte mapped through this table: lowercase, uppercase, digit, or the byte itself.
_SHAPES = np.frombuffer(
    re.sub(
        rb"[a-z\x80-\xff]",
        b"a",
        re.sub(rb"[A-Z]", b"A", re.sub(rb"[0-9]", b"0", bytes(range(256)))),
    ),
    np.uint8,
)
_REPEAT_FLAG = np.uint64(1 << 16)


def select_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_target_documents: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` towards the documents with a positive label (1) in ``labels`` (``doc_id``, ``quality``).

    The target model is fitted on at most ``max_target_documents`` positive ids, sampled by hash, and the raw
    model on all documents. ``k`` defaults to the number of documents at least as likely under the target model
    as under the raw one, with a lower bound given by the labels' positive rate minus two standard errors.

    Returns one row per input row: ``doc_id``, ``document`` (for :func:`~forecourt.llm.frames.filter_documents`),
    ``n_features``, ``log_weight``, ``gumbel_key`` and ``selected``.

    Texts are scored in full; a text that is null or has no tokens gets log weight 0 and is never selected.
    Duplicate rows tie, and all rows tied with the ``k``-th are selected. Labels containing a null are
    ignored, and an id with conflicting labels counts as negative. A document with a null id is scored but
    unlabelled. With no positive labels, all weights are equal. Other columns are ignored, and empty input
    returns an empty result.
    """
    doc_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("good"))
    )
    n_labelled, n_positive = doc_labels.agg(F.count("*"), F.count_if("good")).first()
    # Downsample before the limit; otherwise every partition would send up to max_target_documents rows.
    sample_key = F.xxhash64("doc_id", F.lit(seed))
    sampled = doc_labels.where(
        F.col("good")
        & (
            (sample_key / 2.0**64 + 0.5) * n_positive
            <= 1.2 * max_target_documents + 100
        )
    )
    target_ids = (
        sampled.select("doc_id")
        .orderBy(sample_key, "doc_id")
        .limit(max_target_documents)
    )
    target_docs = docs.select("doc_id", "text").join(
        F.broadcast(target_ids), "doc_id", "left_semi"
    )
    weighted = store(
        compute_importance_weights(
            docs, compute_log_ratios(count_ngrams(target_docs), count_ngrams(docs))
        )
    )
    return gumbel_top_k(
        weighted,
        _estimate_positive_count(weighted, n_labelled, n_positive) if k is None else k,
        seed,
    )


def count_ngrams(docs: DataFrame) -> np.ndarray:
    """Count the texts' n-grams in each of the ``BUCKETS`` hash buckets."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in buffers.slice_batches(batches):
            counts += np.bincount(
                _ngram_buckets(batch["text"])[0].ravel(), minlength=BUCKETS
            )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    partial_counts = limit_arrow_batch_size(docs.select("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), BUCKETS)


def compute_log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of target to raw probability for each bucket.

    The target model is smoothed towards the raw one, so a bucket has little effect until it has about
    ``PRIOR_COUNT`` observations. This prevents a rare word from giving a high-quality document a low score.
    """
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + BUCKETS)
    ratios = (target_counts + PRIOR_COUNT) / (
        raw_probs * target_counts.sum() + PRIOR_COUNT
    )
    return np.log(ratios / np.average(ratios, weights=raw_probs))


def compute_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return each row's ``doc_id``, ``document``, ``n_features`` and ``log_weight``.

    ``log_ratios`` is the output of :func:`compute_log_ratios`.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.slice_batches(batches):
            buckets, offsets = _ngram_buckets(batch["text"])
            log_weights = np.bincount(
                buffers.offsets_to_parent_indices(offsets),
                log_ratios[buckets].sum(axis=0),
                len(batch),
            )
            columns = [
                batch["document"],
                len(buckets) * np.diff(offsets),
                log_weights.astype(float),
            ]
            yield pa.record_batch(columns, ["document", "n_features", "log_weight"])

    schema = "document struct<doc_id: long, text_hash: long>, n_features long, log_weight double"
    weighted = docs.select(document_key().alias("document"), "text").mapInArrow(
        score_batches, schema
    )
    return weighted.select("document.doc_id", "*")


def gumbel_top_k(weighted: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add ``gumbel_key`` and ``selected`` to the materialised output of :func:`compute_importance_weights`.

    The noise is derived from a hash of the document, so it is deterministic across task retries. The
    ``k``-th largest key is computed exactly with a distributed ranking.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64("document", F.lit(seed)), 12) + 0.5
    ) / 2.0**52
    noise = -F.log(-F.log(uniform))
    key = F.col("gumbel_key")
    keyed = weighted.withColumn(
        "gumbel_key", F.when(F.col("n_features") > 0, F.col("log_weight") + noise)
    )
    ranked = with_position(keyed.select(key).dropna(), "position", [key.desc()])
    cutoff = ranked.where(F.col("position") < k).agg(F.min(key)).first()[0]
    return keyed.withColumn("selected", F.coalesce(key >= F.lit(cutoff), F.lit(False)))


def _ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return three hash buckets per token: its unigram, the bigram ending at it, and that bigram's shapes.

    Shape features generalise across languages and topics. A token equal to the previous one gets a dedicated
    shape; otherwise repetitive text would be spread over as many buckets as there are words and would not
    stand out in any. Also returns the per-text offsets.
    """
    tokens, offsets = buffers.tokens(texts, _TOKEN_CLASSES)
    token_ids = tokens.indices.to_numpy()
    text_starts = offsets[offsets < len(tokens)]
    data, bounds = buffers.to_utf8_buffer(tokens.dictionary)
    shapes = (
        _SHAPES[data[bounds[:-1]]].astype(np.uint64) << 8
        | _SHAPES[data[bounds[1:] - 1]]
    )[token_ids]
    is_repeat = ~buffers.changes(token_ids)
    is_repeat[text_starts] = False
    shapes[is_repeat] = _REPEAT_FLAG

    def hash_bigrams(symbols: np.ndarray) -> np.ndarray:
        previous = np.roll(symbols, 1)
        previous[text_starts] = 0
        return (previous * buffers.HASH_MULTIPLIER + symbols) * buffers.HASH_MULTIPLIER

    token_hashes = buffers.hashes(tokens.dictionary)[token_ids]
    return (
        np.stack([token_hashes, hash_bigrams(token_hashes), hash_bigrams(shapes)])
        // np.uint64(2**64 // BUCKETS)
    ).view(np.int64), offsets


def _estimate_positive_count(
    weighted: DataFrame, n_labelled: int, n_positive: int
) -> int:
    total, n_predicted = (
        weighted.where("n_features > 0")
        .agg(F.count("*"), F.count_if(F.col("log_weight") >= 0))
        .first()
    )
    positive_rate = n_positive / max(n_labelled, 1)
    lower_bound = positive_rate - 2 * math.sqrt(
        positive_rate * (1 - positive_rate) / max(n_labelled, 1)
    )
    return max(n_predicted, math.floor(lower_bound * total))

"""Test that importance resampling selects unlabeled high-quality text and samples in proportion to the weights."""

import math
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from forecourt.llm import buffers, queries
from forecourt.llm.importance import (
    BUCKETS,
    PRIOR_COUNT,
    gumbel_top_k,
    select_by_quality,
)
from tests.llm.corpus import (
    make_edge_case_rows,
    make_dataframe,
    generate_prose,
    read_sample_rows,
    add_colliding_columns,
)

MULTIPLIER = int(buffers.HASH_MULTIPLIER)


def make_labels_df(spark, rows):
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    labels = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return add_colliding_columns(spark.createDataFrame(labels))


def ngram_buckets(text):
    """Compute reference hash buckets for a text's unigrams, bigrams and word-shape bigrams, token by token."""

    def word_shape(token):
        normalized = re.sub(
            rb"[a-z\x80-\xff]",
            b"a",
            re.sub(rb"[A-Z]", b"A", re.sub(rb"[0-9]", b"0", token)),
        )
        return normalized[0] << 8 | normalized[-1]

    def hash_bigrams(symbols):
        return [
            (prev * MULTIPLIER + symbol) * MULTIPLIER % 2**64
            for prev, symbol in zip([0, *symbols], symbols)
        ]

    tokens = re.findall(
        rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\x20\x09-\x0D]+", text.encode()
    )
    word_hashes = list(map(xxhash.xxh3_64_intdigest, tokens))
    shapes = [
        1 << 16 if token == prev else word_shape(token)
        for prev, token in zip([None, *tokens], tokens)
    ]
    return [
        value * BUCKETS >> 64
        for value in [*word_hashes, *hash_bigrams(word_hashes), *hash_bigrams(shapes)]
    ]


def test_weights_and_selection_match_reference(spark, tiny_dir):
    buckets_by_doc = {
        doc_id: ngram_buckets(text) for doc_id, text, _ in read_sample_rows(tiny_dir)
    }
    labels = pq.read_table(f"{tiny_dir}/labels.parquet").to_pylist()
    positive_ids = [label["doc_id"] for label in labels if label["quality"] == 1]
    raw_counts, target_counts = (
        Counter(bucket for doc_id in ids for bucket in buckets_by_doc[doc_id])
        for ids in (buckets_by_doc, positive_ids)
    )
    n_raw = raw_counts.total()
    n_target = target_counts.total()
    raw_probs = [
        (raw_counts[bucket] + 1) / (n_raw + BUCKETS) for bucket in range(BUCKETS)
    ]
    ratios = [
        (target_counts[bucket] + PRIOR_COUNT) / (prob * n_target + PRIOR_COUNT)
        for bucket, prob in enumerate(raw_probs)
    ]
    scale = sum(ratio * prob for ratio, prob in zip(ratios, raw_probs))
    log_weights = {
        doc_id: sum(math.log(ratios[bucket] / scale) for bucket in buckets)
        for doc_id, buckets in buckets_by_doc.items()
    }

    actual = sorted(
        queries.quality_selection(spark, tiny_dir).collect(),
        key=lambda row: -row.gumbel_key,
    )
    assert {row.doc_id: row.n_features for row in actual} == {
        doc_id: len(buckets) for doc_id, buckets in buckets_by_doc.items()
    }
    assert {row.doc_id: row.log_weight for row in actual} == pytest.approx(log_weights)
    positive_rate = len(positive_ids) / len(labels)
    min_selected = math.floor(
        len(actual)
        * (
            positive_rate
            - 2 * math.sqrt(positive_rate * (1 - positive_rate) / len(labels))
        )
    )
    k = max(min_selected, sum(log_weight >= 0 for log_weight in log_weights.values()))
    assert [row.kept for row in actual] == [True] * k + [False] * (len(actual) - k)


def test_gumbel_top_k_includes_ties_at_cutoff(spark):
    weighted_df = spark.range(6).selectExpr(
        "id DIV 2 AS document", "1 AS n_features", "-100.0 * document AS log_weight"
    )
    assert sorted(
        row.document for row in gumbel_top_k(weighted_df, 3).where("selected").collect()
    ) == [0, 0, 1, 1]


def test_held_out_accuracy(spark, sample_dir):
    train_labels_df = queries.read(spark, sample_dir, "labels").where("doc_id % 3 != 0")
    selected_by_id = dict(
        select_by_quality(queries.read(spark, sample_dir, "documents"), train_labels_df)
        .select("doc_id", "selected")
        .collect()
    )
    held_out = [
        label
        for label in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
        if label["doc_id"] % 3 == 0
    ]
    positives, negatives = (
        [
            selected_by_id[label["doc_id"]]
            for label in held_out
            if label["quality"] == quality
        ]
        for quality in (1, 0)
    )
    assert sum(positives) >= 0.98 * len(positives) and sum(negatives) <= 0.1 * len(
        negatives
    )


def test_handles_edge_case_rows_and_labels(spark):
    # Every fourth text is deliberately corrupted.
    rows = [
        (
            doc_id,
            generate_prose(doc_id + 50, 300).replace(
                " ", " " if doc_id % 4 else "### "
            ),
        )
        for doc_id in range(80)
    ]
    labels = [
        *((doc_id, int(doc_id % 4 > 0)) for doc_id in range(40)),
        (0, 1),
        (1, 1),
        (2, None),
        (None, 1),
        (777, 1),
    ]
    actual = select_by_quality(
        make_dataframe(spark, [*rows, *make_edge_case_rows()]),
        make_labels_df(spark, labels),
    ).collect()
    assert len(actual) == len(rows) + len(make_edge_case_rows())
    assert all(
        row.selected == (row.doc_id % 4 > 0)
        for row in actual
        if row.doc_id in range(80)
    )
    assert {
        (row.log_weight, row.selected) for row in actual if row.n_features == 0
    } == {(0.0, False)}
    assert [row.selected for row in actual if row.doc_id in (9006, 9007)] == [True] * 4


def test_gumbel_top_k_samples_in_proportion_to_weights(spark):
    weighted_df = spark.range(40_000).select(
        F.col("id").alias("document"),
        F.lit(1).alias("n_features"),
        (F.col("id") % 2 * math.log(3)).alias("log_weight"),
    )
    sampled = [
        row.document
        for row in gumbel_top_k(weighted_df, 1000).where("selected").collect()
    ]
    assert (
        len(sampled) == 1000 and 700 < sum(document % 2 for document in sampled) < 800
    )


def test_selects_all_documents_when_labels_are_empty(spark):
    actual = select_by_quality(
        make_dataframe(spark, [(1, "some text"), (2, "### more")]),
        make_labels_df(spark, []),
    ).collect()
    assert [(row.log_weight, row.selected) for row in actual] == [(0.0, True)] * 2


def test_empty_input(spark):
    assert (
        select_by_quality(
            make_dataframe(spark, []), make_labels_df(spark, [(1, 1)])
        ).collect()
        == []
    )

"""Test the corpus pipeline, with each stage consuming the previous stage's output."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from forecourt.llm import queries
from forecourt.llm.frames import store
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    SCHEMA,
    make_edge_case_rows,
    write_data_dir,
    make_dataframe,
    generate_prose,
    split_words,
)

CLEAN_DOCS = [
    (doc_id, f"Share this page\n{generate_prose(doc_id + 50, 200)}", "abc"[doc_id % 3])
    for doc_id in range(60)
]
# Deliberately corrupted texts.
LOW_QUALITY_DOCS = [
    (doc_id, generate_prose(doc_id + 50, 200).replace(" ", "$$$ "), "a")
    for doc_id in range(100, 120)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[5][1], "a"),
    (201, CLEAN_DOCS[6][1] + " and more", None),
]


def write_corpus(path, rows):
    labels = {"doc_id": [*range(30), *range(100, 110)], "quality": [1] * 30 + [0] * 10}
    pq.write_table(pa.table(labels), path / "labels.parquet")
    return write_data_dir(path, rows)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        [
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            *DUPLICATE_DOCS,
            CLEAN_DOCS[7],
            *make_edge_case_rows(),
        ],
    )
    docs_df = queries.read(spark, data_dir, "documents")
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, docs_df, data_dir))
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def get_doc_ids(rows):
    return sorted(row.doc_id for row in rows if row.doc_id in range(1000))


def test_intermediate_stages_preserve_document_schema(results):
    for rows in list(results.values())[:-1]:
        assert list(rows[0].asDict()) == [*SCHEMA.names, *COLLIDING_COLUMNS]
        assert all(
            row.n_chars == len(row.text) and set(row[len(SCHEMA) :]) == {"mine"}
            for row in rows
        )


def test_quality_filter_drops_only_low_quality_documents(results):
    assert (
        get_doc_ids(results["quality"])
        == get_doc_ids(results["line_dedup"])
        == sorted([*range(60), 7, 200, 201])
    )


def test_line_dedup_keeps_first_occurrence(results):
    assert [
        row.doc_id for row in results["line_dedup"] if "Share this page" in row.text
    ] == [0]


def test_near_dedup_keeps_one_row_per_group(results):
    assert get_doc_ids(results["near_dedup"]) == list(range(60))


def test_mixing_upsamples_whole_documents(results):
    before, after = (
        [row for row in results[name] if row.source != "web"]
        for name in ("near_dedup", "mixing")
    )
    assert set(after) <= set(before) and max(Counter(after).values()) == 2
    assert sum(len(split_words(row.text)) for row in after) > 1.5 * sum(
        len(split_words(row.text)) for row in before
    )


def test_encodes_every_sampled_row(results):
    assert Counter(row.doc_id for row in results["byte_bpe"]) == Counter(
        row.doc_id for row in results["mixing"]
    )
    assert all(
        row.round_trip and row.n_tokens == len(row.ids) > 0
        for row in results["byte_bpe"]
    )


def test_stages_handle_null_and_blank_texts(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, [(1, None, None), (2, "", None), (None, " ", "a")]
    )
    counts = {
        name: stage(spark, queries.read(spark, data_dir, "documents"), data_dir).count()
        for name, stage in corpus_pipeline.STAGES
    }
    assert counts == {
        "quality": 0,
        "line_dedup": 3,
        "near_dedup": 3,
        "mixing": 0,
        "byte_bpe": 3,
    }


def test_dedup_leaves_no_fragments_of_near_duplicates(spark):
    paragraphs = [generate_prose(seed, 60) for seed in range(4)]
    near_duplicates = [
        (doc_id, "\n".join(paragraphs) + " again" * doc_id) for doc_id in range(3)
    ]
    quoting_doc = (3, f"{generate_prose(9, 200)}\n{paragraphs[0]}")
    docs_df = store(
        corpus_pipeline.drop_recurring_lines(
            spark, make_dataframe(spark, [*near_duplicates, quoting_doc]), ""
        )
    )
    actual = corpus_pipeline.drop_near_duplicates(spark, docs_df, "").collect()
    assert sorted(row[:2] for row in actual) == [
        near_duplicates[0],
        (3, generate_prose(9, 200)),
    ]


@pytest.mark.parametrize("name", ["line_dedup", "near_dedup", "mixing", "byte_bpe"])
def test_downstream_stages_handle_long_texts_and_duplicate_ids_and_rows(spark, name):
    rows = [
        (1, generate_prose(1, 30_000)),
        (2, generate_prose(2, 40)),
        (2, generate_prose(2, 40)),
        (2, generate_prose(3, 40)),
        (None, generate_prose(4, 40)),
    ]
    actual = dict(corpus_pipeline.STAGES)[name](
        spark, make_dataframe(spark, rows), ""
    ).collect()
    if name == "byte_bpe":
        assert Counter((row.doc_id, row.round_trip) for row in actual) == Counter(
            (row[0], True) for row in rows
        )
    elif name == "mixing":
        assert Counter(rows) <= Counter(row[:2] for row in actual) <= Counter(2 * rows)
    else:
        assert Counter(row[:2] for row in actual) == Counter(
            rows if name == "line_dedup" else set(rows)
        )


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []

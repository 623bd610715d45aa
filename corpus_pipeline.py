"""Convert a raw corpus to token ids: quality filtering, line and near-duplicate removal, mixing and encoding.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last preserves the document schema.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import build_session
from forecourt.functions.arrays import evaluate_once
from forecourt.llm import importance, jaccard, line_templates, mixing
from forecourt.llm.byte_bpe import BytePairCodec
from forecourt.llm.frames import (
    filter_documents,
    pack_columns,
    store,
    text_or_empty,
    unpack_columns,
    workspace,
)
from forecourt.llm.queries import RANK_FILE, SOURCE_WEIGHT_CYCLE, read, vocabulary_path
from forecourt.sources.versions import publish_table

# Documents that retain less than this fraction of their characters are treated as duplicates or boilerplate.
MIN_SOURCE_SHARE = 0.5


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, targeting those labelled as high quality.

    Null and blank texts are dropped, and long texts are scored without truncation. Duplicate rows are kept or
    dropped together, as are documents tied at the cutoff. Other columns pass through, and empty input gives
    empty output.
    """
    selection = importance.select_by_quality(docs, read(spark, sf_dir, "labels"))
    return filter_documents(docs, selection.where("selected"))


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each recurring line template from all but the first text containing it, and update ``n_chars``.

    A document is dropped if this leaves it blank or with less than ``MIN_SOURCE_SHARE`` of its text, since the
    next stage could no longer detect it as a near duplicate. Documents that lose no lines, including null and
    blank ones, are unchanged. Texts and lines may be of any length. Duplicate rows are treated identically,
    and ties on id are broken by text hash. Other columns pass through, and empty input gives empty output.
    """
    with_length = _select_and_pack(docs, "doc_id", "text").withColumn(
        "length", F.length("text")
    )
    cleaned = line_templates.drop_recurring_lines(with_length, keep_first=True)
    cleaned = cleaned.select(
        "row", "length", "dropped_lines", evaluate_once(F.col("text")).alias("text")
    )
    is_unchanged = F.size("dropped_lines") == 0
    has_enough_text = F.col("text").rlike(r"\S") & (
        F.length("text") >= MIN_SOURCE_SHARE * F.col("length")
    )
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    return unpack_columns(
        cleaned.where(is_unchanged | has_enough_text),
        text=F.col("text"),
        n_chars=n_chars,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates.

    Texts are compared in full, and texts without words are never grouped. Duplicate rows are reduced to one,
    null ids sort last, and ties are broken by text hash. Other columns pass through, and empty input gives
    empty output.
    """
    return filter_documents(
        docs, jaccard.find_near_duplicate_groups(docs).where("kept"), once=True
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources by weight into shuffled shards, with one row for each time a document is sampled.

    Texts without words are never sampled, long texts are never truncated, and a null source is weighted like
    any other. Duplicate rows and rows sharing an id count as separate documents, ordered by a hash.
    Other columns pass through, and empty input gives empty output.
    """
    packed = _select_and_pack(docs, "doc_id", "text", "source")
    mix = mixing.plan_mix(
        packed, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    )
    return unpack_columns(mix.rows(packed), text=F.col("text"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as byte-level BPE ``ids`` and flag whether they decode back to its text.

    Null and empty texts have no ids, and long texts are encoded without truncation. Duplicate rows are each
    encoded. Only ``doc_id`` and ``source`` are kept from the input, and empty input gives empty output.
    """
    codec = BytePairCodec.from_file(vocabulary_path(RANK_FILE))
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    round_trip = (codec.decode(F.col("ids")) == text_or_empty().cast("binary")).alias(
        "round_trip"
    )
    return codec.encode(docs.select("doc_id", "source", "text")).select(
        "doc_id", "source", n_tokens, "ids", round_trip
    )


def _select_and_pack(docs: DataFrame, *column_names: str) -> DataFrame:
    """Select the named columns and pack the rest into a struct to avoid collisions with operator output."""
    packed = pack_columns(docs, **{name: F.col(name) for name in column_names})
    return packed.withColumn(
        "row", F.col("row").withField("text", F.lit(None).cast("string"))
    )


STAGES = [
    ("quality", select_quality),
    ("line_dedup", drop_recurring_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result in the shared directory.

    Each intermediate result is deleted as soon as the next one has been written.
    """
    (_, first_stage), *middle_stages, (_, last_stage) = STAGES
    with workspace(spark) as tables:
        docs = tables.hold(first_stage(spark, read(spark, sf_dir, "documents"), sf_dir))
        for _, stage in middle_stages:
            previous_docs, docs = docs, tables.hold(stage(spark, docs, sf_dir))
            tables.release(previous_docs)
        return store(last_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline on a data directory and publish the result as the ``tokens`` table."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="the folder in which to publish a new version")
    args = parser.parse_args()
    publish_table(args.out_dir, "tokens", run(build_session(), args.data_dir))


if __name__ == "__main__":
    main()

"""Exact deduplication by content-defined chunking, using only DataFrame functions.

Texts are split at content-defined boundaries. Each distinct chunk is shuffled once and compared byte
for byte with the chunks that share its fingerprint. A document is then represented by its *recipe*,
the ordered list of its chunk ids. Two texts are equal if and only if their recipes are equal.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.arrays import bind, evaluate_once
from forecourt.llm.frames import store, text_or_empty
from forecourt.operators.groups import join_group_stats
from forecourt.operators.joins import as_lookup

MAX_CHUNK_SENTENCES = 256

# Matches any whitespace run except a single space, which is already normalised.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"
_SENTENCE = r"(?s)[^.!?。]{0,1023}."


def split_content_chunks(text: Column, mean_sentences: int) -> Column:
    """Split a text after every sentence whose hash is a multiple of ``mean_sentences``.

    Concatenating the chunks restores the text, and an edit affects little beyond the chunk containing it.
    An empty text produces one empty chunk.
    """

    def group_sentences(sentences: Column) -> Column:
        def is_chunk_end(position: Column) -> Column:
            is_anchor = F.xxhash64(F.get(sentences, position - 1)) % mean_sentences == 0
            return (
                is_anchor
                | (position % MAX_CHUNK_SENTENCES == 0)
                | (position >= F.size(sentences))
            )

        def build_chunks(ends: Column) -> Column:
            def build_chunk(end: Column, index: Column) -> Column:
                start = F.coalesce(F.get(ends, index - 1), F.lit(0))
                return F.concat_ws("", F.slice(sentences, start + 1, end - start))

            return F.transform(ends, build_chunk)

        return bind(
            F.filter(
                F.sequence(F.lit(1), F.greatest(F.size(sentences), F.lit(1))),
                is_chunk_end,
            ),
            build_chunks,
        )

    return bind(F.regexp_extract_all(text, F.lit(_SENTENCE), 0), group_sentences)


def build_chunk_recipes(
    docs: DataFrame,
    mean_sentences: int = 16,
    fingerprint: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Return ``doc_id``, ``text_sha256`` and ``recipe`` of the normalised texts; ``repeats`` counts the input rows.

    A chunk id combines the chunk's fingerprint with its rank among the distinct chunks sharing that
    fingerprint, so a hash collision costs a little time but never causes a false match.
    """
    normalised = F.regexp_replace(text_or_empty(), _IRREGULAR_SPACE, " ")
    chunks = (
        docs.select(
            F.col("doc_id").cast("long"), evaluate_once(normalised).alias("text")
        )
        .withColumns(
            {"text_sha256": F.sha2("text", 256), "split": F.spark_partition_id()}
        )
        .select(
            "*",
            F.posexplode(split_content_chunks(F.col("text"), mean_sentences)).alias(
                "position", "chunk"
            ),
        )
        .drop("text")
        .withColumn("fingerprint", fingerprint(F.col("chunk")))
    )
    ranked_chunks = chunks.join(
        as_lookup(_rank_hash_collisions(chunks)), ["fingerprint", "chunk"], "left"
    )
    chunk_id = F.struct("fingerprint", F.coalesce("variant", F.lit(0)).alias("variant"))
    ordered_chunks = F.sort_array(
        F.collect_set(F.struct("position", chunk_id.alias("identifier")))
    )
    return (
        ranked_chunks.groupBy("doc_id", "text_sha256", "split")
        .agg(
            ordered_chunks["identifier"].alias("recipe"),
            F.count_if(F.col("position") == 0).alias("repeats"),
        )
        .drop("split")
    )


def _rank_hash_collisions(chunks: DataFrame) -> DataFrame:
    """Rank the distinct chunks within each colliding fingerprint. The result is almost always empty."""
    collision_flags = chunks.groupBy("fingerprint").agg(
        (F.min("chunk") != F.max("chunk")).alias("ambiguous")
    )
    collisions = store(collision_flags.where("ambiguous").select("fingerprint"))
    colliding_chunks = (
        chunks.limit(0)
        if collisions.isEmpty()
        else chunks.join(as_lookup(collisions), "fingerprint", "left_semi")
    )
    variant = F.row_number().over(Window.partitionBy("fingerprint").orderBy("chunk"))
    return store(
        colliding_chunks.select("fingerprint", "chunk")
        .distinct()
        .withColumn("variant", variant)
    )


def find_exact_duplicates(
    docs: DataFrame,
    mean_sentences: int = 16,
    fingerprint: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to a single space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``,
    ``kept``, ``text_sha256`` (of the normalised text) and ``n_chunks``.

    Null text is treated as empty, and texts are compared in full regardless of length. Duplicate rows each
    count towards ``group_size``, and exactly one row per group is ``kept``. Null ids sort last. Other
    columns are ignored, and empty input returns an empty result.
    """
    recipes = store(
        build_chunk_recipes(docs, mean_sentences, fingerprint).withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "serial")
    group_stats = store(
        recipes.groupBy("recipe").agg(
            F.min(sort_key).alias("first"), F.sum("repeats").alias("members")
        )
    )
    return (
        join_group_stats(recipes, group_stats, "recipe", ["serial"])
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats")))
        .select(
            "doc_id",
            F.col("first.doc_id").alias("keep_id"),
            F.col("members").alias("group_size"),
            ((F.col("serial") == F.col("first.serial")) & (F.col("repeat") == 1)).alias(
                "kept"
            ),
            "text_sha256",
            F.size("recipe").alias("n_chunks"),
        )
    )

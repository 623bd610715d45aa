"""Report queries that run each operator with its production settings on a full table from a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.arrays import bind
from forecourt.llm import (
    chunk_recipes,
    importance,
    jaccard,
    line_templates,
    minhash,
    mixing,
    nearest,
    pii,
    token_files,
)
from forecourt.llm.byte_bpe import BytePairCodec
from forecourt.llm.clustering import Centroids
from forecourt.llm.frames import large_literal, store
from forecourt.llm.pii_rules import BASE_KINDS
from forecourt.llm.whitening import Whitening

SOURCE_WEIGHT_CYCLE = (3, 1, 2)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents' token ids as Arrow files, and read back each document's offset and checksum."""
    tokenizer_path = vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    version_dir = token_files.write_token_files(
        read(spark, data_dir, "documents"), tokenizer_path, END_OF_DOCUMENT
    )
    return (
        token_files.read_documents(spark, version_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those that pass strict validation."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    return pii.find_personal_data(read(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the high-quality subset, and whether resampling selects it."""
    resampled = importance.select_by_quality(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )
    return resampled.select(
        "doc_id",
        "n_features",
        "log_weight",
        "gumbel_key",
        F.col("selected").alias("kept"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation and target shards in a mix sized at 150% of the corpus."""
    docs = read(spark, data_dir, "documents")
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    ).report()


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across the corpus, and report the dropped lines per document.

    A template is kept in the first document that contains it, so near-duplicates do not all lose their shared lines.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = line_templates.drop_recurring_lines(docs, keep_first=True)
    return cleaned.withColumn("n_dropped", F.size("dropped_lines"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the top 20 neighbours, by inner product, of each one whose id is divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest.find_nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document to keep from that group."""
    return chunk_recipes.find_exact_duplicates(read(spark, data_dir, "documents")).drop(
        "n_chunks"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity threshold of 0.75 on five-word shingles."""
    groups = jaccard.find_near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""

    def strip_brackets(json_array: Column) -> Column:
        return F.substring(json_array, 2, F.length(json_array) - 2)

    codec = BytePairCodec.from_file(vocabulary_path(RANK_FILE, tokenizer_dir))
    return codec.encode(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(bind(F.to_json("ids").cast("binary"), strip_brackets), 256).alias(
            "ids_sha256"
        ),
        F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with MinHash at a Jaccard similarity threshold of 0.85, and flag the one to keep per group."""
    groups = minhash.find_minhash_groups(
        read(spark, data_dir, "documents"), width=5, percent=85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's top four whitened components, one row per component, with the fit statistics."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    whitening = Whitening.fit(vectors, components=4)
    exploded = whitening.apply(vectors).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")
    )
    return exploded.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(whitening.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(large_literal(whitening.explained(), "array<double>"), F.col("at")).alias(
            "explained"
        ),
        F.lit(whitening.identity_error).alias("identity_error"),
    )


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means (k=40, five iterations) and return each embedding's cluster and distance, with the inertia."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    centroids = Centroids.fit(vectors, k=40, dimensions=64, iterations=5, seed=2)
    assignments = store(
        centroids.assign(vectors).select("vec_id", "cluster", "distance")
    )
    inertia_by_cluster = dict(assignments.groupBy("cluster").sum("distance").collect())
    inertias = [
        inertia_by_cluster.get(cluster, 0) for cluster in range(len(centroids.points))
    ]
    return assignments.withColumns(
        {
            "cluster_inertia": F.get(
                large_literal(inertias, "array<long>"), F.col("cluster")
            ),
            "inertia": F.lit(sum(inertias)).cast("long"),
            "centroid_sha256": F.get(
                large_literal(centroids.digests(), "array<string>"), F.col("cluster")
            ),
        }
    )

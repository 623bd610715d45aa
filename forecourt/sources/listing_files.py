"""Parse and write listing files: JSON objects of four parallel arrays, with one advert link per index."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.arrays import evaluate_once
from forecourt.runtime import checkpoint
from forecourt.sources.documents import parse_strict_json
from forecourt.sources.schemas import LISTING_COLUMNS

MASTER, DAILY = "master", "daily"
LINKS_PER_FILE = 50_000

# Daily files name the last array "query_urls" instead of "query_url".
_DAILY_KEYS = ("list_query", "list_id", "dealer_id", "query_urls")


def _build_document_schema(keys: tuple[str, ...]) -> str:
    return f"struct<{', '.join(f'{key}: array<string>' for key in keys)}>"


def _array_columns() -> list[Column]:
    return [F.col(f"document.{name}") for name in LISTING_COLUMNS]


def parse_listing_files(files_df: DataFrame) -> DataFrame:
    """Add each file's parsed ``document`` and a ``fault`` column with the rejection reason, or null if valid."""
    content = F.col("content")
    daily_document = parse_strict_json(
        content, _build_document_schema(_DAILY_KEYS)
    ).cast(_build_document_schema(LISTING_COLUMNS))
    document = F.when(F.col("kind") == DAILY, daily_document).otherwise(
        parse_strict_json(content, _build_document_schema(LISTING_COLUMNS))
    )
    lengths = F.array(*map(F.array_size, _array_columns()))
    rejection_reason = (
        F.when(F.isnull(content), "unreadable")
        .when(F.isnull("document"), "invalid_json")
        .when(F.exists(lengths, F.isnull), "missing_array")
        .when(F.array_min(lengths) != F.array_max(lengths), "uneven_arrays")
    )
    return files_df.withColumn("document", evaluate_once(document)).withColumn(
        "fault", rejection_reason
    )


def explode_listing_entries(parsed_df: DataFrame) -> DataFrame:
    """Explode each valid file into one row per array index."""
    entries = F.posexplode(F.arrays_zip(*_array_columns())).alias("entry_no", "entry")
    return (
        parsed_df.where(F.isnull("fault"))
        .select("file_id", "kind", entries)
        .select("file_id", "entry_no", "kind", "entry.*")
    )


def write_listing_files(
    links_df: DataFrame, path: str, links_per_file: int = LINKS_PER_FILE
) -> None:
    """Write page links as listing files of about ``links_per_file`` entries.

    Links are bucketed by a hash of their page and position rather than by advert, to avoid skew
    when an advert appears on every page.
    """
    links_df = checkpoint(links_df.select("fetch_id", "link_no", *LISTING_COLUMNS))
    n_files = max(1, math.ceil(links_df.count() / links_per_file))
    (
        links_df.groupBy(F.pmod(F.xxhash64("fetch_id", "link_no"), F.lit(n_files)))
        .agg(F.collect_list(F.struct(*LISTING_COLUMNS)).alias("document"))
        .select(_array_columns())
        .write.option("maxRecordsPerFile", 1)
        .json(path)
    )

"""Read and write master files: JSON records keyed by raw page labels, with ``null`` for an expired advert.

The legacy collector wrote one array per file. Updated masters are written as JSON Lines instead,
so that they can be written and read in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.arrays import evaluate_once, deduplicate_by_label
from forecourt.sources.documents import parse_strict_json

RECORD_COLUMNS = ("is_null", "cells", "img_links")

_IMAGES_KEY = "img_links"
_RECORD_TYPE = "map<string, variant>"


def _is_well_typed(entry: Column) -> Column:
    value_type = F.schema_of_variant(entry["value"])
    is_list = value_type.isin("VOID", "ARRAY<STRING>", "ARRAY<VOID>")
    return F.when(entry["key"] == _IMAGES_KEY, is_list).otherwise(
        value_type.isin("VOID", "STRING")
    )


def parse_master_files(files_df: DataFrame) -> DataFrame:
    """Add each file's parsed ``records`` and a ``fault`` column with the rejection reason, or null if valid."""
    has_valid_types = F.forall(
        "records",
        lambda record: F.isnull(record)
        | F.forall(F.map_entries(record), _is_well_typed),
    )
    rejection_reason = (
        F.when(F.isnull("content"), "unreadable")
        .when(F.isnull("records"), "invalid_json")
        .when(~has_valid_types, "wrong_value_type")
    )
    records = evaluate_once(
        parse_strict_json(F.col("content"), f"array<{_RECORD_TYPE}>")
    )
    return files_df.withColumn("records", records).withColumn("fault", rejection_reason)


def _record_columns(record: Column) -> list[Column]:
    text_fields = F.map_filter(
        record, lambda label, value: (label != _IMAGES_KEY) & ~F.is_variant_null(value)
    )
    cells = F.map_entries(text_fields).cast(
        "array<struct<label: string, cell: string>>"
    )
    return [
        F.isnull(record).alias("is_null"),
        # Keep the last value of a duplicate key, as standard JSON parsers do.
        F.sort_array(deduplicate_by_label(F.reverse(cells))).alias("cells"),
        F.try_element_at(record, F.lit(_IMAGES_KEY))
        .cast("array<string>")
        .alias(_IMAGES_KEY),
    ]


def explode_master_records(parsed_df: DataFrame) -> DataFrame:
    """Explode each valid file into one row per record, with cells sorted by label."""
    return (
        parsed_df.where(F.isnull("fault"))
        .select("file_id", "kind", F.posexplode("records").alias("record_no", "record"))
        .select("file_id", "record_no", "kind", *_record_columns(F.col("record")))
    )


def write_masters(records_df: DataFrame, path: str) -> None:
    """Write records as JSON Lines, partitioned by ``kind`` and ``origin``."""
    images = F.create_map(F.lit(_IMAGES_KEY), F.col(_IMAGES_KEY).cast("variant"))
    record = F.map_concat(
        F.map_from_entries("cells").cast(_RECORD_TYPE),
        F.map_filter(images, lambda _, links: F.isnotnull(links)),
    )
    line = F.when(F.col("is_null"), "null").otherwise(F.to_json(record))
    records_df.select(line.alias("value"), "kind", "origin").write.partitionBy(
        "kind", "origin"
    ).text(path)


def read_masters(spark: SparkSession, path: str) -> DataFrame:
    """Read the records written by :func:`write_masters`."""
    lines_df = spark.read.text(path)
    # An empty dataset has no partition directories, so partition discovery cannot find these columns.
    partition_columns = [
        (F.col(name) if name in lines_df.columns else F.lit("")).alias(name)
        for name in ("kind", "origin")
    ]
    records_df = lines_df.select(
        *partition_columns, F.from_json("value", _RECORD_TYPE).alias("record")
    )
    return records_df.select("kind", "origin", *_record_columns(F.col("record")))

"""Read whole text files as rows and parse their content as strict JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.arrays import bind

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def read_documents(
    spark: SparkSession, path: str, kind: str | None = None
) -> DataFrame:
    """Read the text files under ``path``, one per row, with the same columns as the stored file tables."""
    files_df = spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("content"),
    )
    return files_df.withColumn("kind", F.lit(kind)) if kind else files_df


def parse_strict_json(content: Column, data_type: str) -> Column:
    """Parse ``content`` as exactly one JSON value of ``data_type``, returning null for anything else.

    On its own, ``from_json`` ignores trailing text and returns partial results for malformed input. Wrapping
    the content in an envelope exposes both cases, as they break its syntax or mark it as corrupt.
    """
    envelope = F.from_json(
        F.concat(F.lit('{"values": ['), content, F.lit('], "closed": true}')),
        f"values array<{data_type}>, closed boolean, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_value(parsed: Column) -> Column:
        is_valid = (
            parsed["closed"]
            & F.isnull(parsed["corrupt"])
            & (F.array_size(parsed["values"]) == 1)
        )
        return F.when(is_valid, F.get(parsed["values"], 0))

    return bind(envelope, extract_single_value)


def malformed_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files with a non-null ``fault``, including their raw content, to be quarantined."""
    return parsed_df.where(F.isnotnull("fault")).select(
        "file_id", "file_name", "kind", F.col("fault").alias("reason"), "content"
    )

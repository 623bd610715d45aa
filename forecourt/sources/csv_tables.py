"""Read and write tables as CSV files with a lossless round trip.

Nulls are written as empty fields, empty strings as ``""`` and arrays as JSON.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from forecourt.sources import schemas
from forecourt.sources.tables import replace_nans_with_null

# Fields may contain line breaks, so files are not splittable and each is read by a single task.
ROWS_PER_FILE = 100_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Maps the shorter date headers in the published premium history to the table's column names.
_PREMIUM_HEADERS = {"year": "bid_year", "month": "bid_month"}


def _array_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if isinstance(field.dataType, ArrayType)]


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files, each with a header and at most ``ROWS_PER_FILE`` records."""
    json_columns = {
        field.name: F.to_json(field.name, {"ignoreNullFields": "false"})
        for field in _array_fields(df.schema)
    }
    df.withColumns(json_columns).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`write_csv`. Fails on a mismatched header or a malformed record."""
    array_fields = _array_fields(schema)
    csv_schema = StructType(
        [
            StructField(field.name, StringType()) if field in array_fields else field
            for field in schema
        ]
    )
    # Fields equal to nullValue are read as null. The default also matches "", so use a sentinel that no field equals.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=uuid.uuid4().hex,
    )
    parsed_arrays = {
        field.name: F.from_json(field.name, field.dataType) for field in array_fields
    }
    return reader.schema(csv_schema).csv(path).withColumns(parsed_arrays)


def read_premiums_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the wide premium table from CSV, matching columns by header name regardless of order or case."""
    raw_df = spark.read.csv(path, header=True, enforceSchema=False)
    renamed_df = raw_df.toDF(
        *(_PREMIUM_HEADERS.get(name.lower(), name.lower()) for name in raw_df.columns)
    )
    return replace_nans_with_null(
        renamed_df.select(
            *(F.col(field.name).cast(field.dataType) for field in schemas.COE_WIDE)
        )
    )

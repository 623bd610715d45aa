"""Synthetic embedding tables for the tests."""

import math

import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm.corpus import COLLIDING_COLUMNS

# Names that collide with the vector operators' internal columns.
COLLIDING_VECTOR_COLUMNS = [
    *COLLIDING_COLUMNS,
    "point",
    "nearest",
    "length",
    "Cluster",
    "distance",
    "whitened",
    "deviation",
    "n",
]


def table(rows):
    """Build an Arrow table of embeddings from ``(vec_id, vector)`` tuples, with colliding columns added."""
    columns = {
        "vec_id": pa.array([row[0] for row in rows], pa.int64()),
        "embedding": pa.array([row[1] for row in rows], pa.list_(pa.float64())),
    }
    return pa.table(
        columns
        | dict.fromkeys(
            COLLIDING_VECTOR_COLUMNS, pa.array(["mine"] * len(rows), pa.string())
        )
    )


def make_dataframe(spark, rows, num_partitions=3):
    return spark.createDataFrame(table(rows)).repartition(num_partitions)


def write_data_dir(data_dir, rows):
    pq.write_table(table(rows), data_dir / "embeddings.parquet")
    return str(data_dir)


def read_sample_rows(data_dir):
    embeddings = pq.read_table(
        f"{data_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    return [tuple(row.values()) for row in embeddings.to_pylist()]


def make_invalid_rows(dimensions, first_id=9000):
    """Return rows whose vector is null or has one null or non-finite element."""
    invalid_vectors = [
        [0.5] * (dimensions - 1) + [value]
        for value in (None, math.nan, math.inf, -math.inf)
    ]
    return list(enumerate([None, *invalid_vectors], first_id))


def get_valid_points(rows):
    """Return ``(vec_id, point)`` for each valid row, where ``point`` is the quantized vector."""
    valid_rows = (
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    )
    return [
        (vec_id, [math.floor(256 * value) for value in vector])
        for vec_id, vector in valid_rows
    ]

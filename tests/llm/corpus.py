"""Synthetic text corpora and shared helpers for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = [
    "row",
    "document",
    "size",
    "ids",
    "members",
    "_salt",
    "line",
    "start",
    "shard",
    "n_lines",
    "chat",
    "a.b",
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wé".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 3, 3])))
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + rng.choices(["", ",", "."], [14, 1, 2])[0])
    return " ".join(words)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blank and very long texts, a duplicate row, and one id with two texts."""
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "🙂 naïve 日本語 x  y",
        generate_prose(-1, 30_000),
        generate_prose(-2, 40),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_prose(-3, 40)),
        (None, generate_prose(-2, 40)),
        (None, generate_prose(-4, 40)),
        (None, None),
    ]


def table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of documents from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [
        (row[0], row[1], None, (*row, "web")[2], row[1] and len(row[1]) or None)
        for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in records], SCHEMA
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame from :func:`table`, with ``COLLIDING_COLUMNS`` added."""
    return add_colliding_columns(
        spark.createDataFrame(table(rows)).repartition(num_partitions)
    )


def add_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in COLLIDING_COLUMNS))


def write_data_dir(data_dir, rows: Iterable[tuple]) -> str:
    """Write the rows to ``documents.parquet`` with ``COLLIDING_COLUMNS`` added, and return the directory path."""
    documents = table(rows)
    for name in COLLIDING_COLUMNS:
        documents = documents.append_column(
            name, pa.array(["mine"] * len(documents), pa.string())
        )
    pq.write_table(documents, data_dir / "documents.parquet")
    return str(data_dir)


def read_sample_rows(data_dir: str) -> list[tuple]:
    documents = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return [tuple(row.values()) for row in documents.to_pylist()]


def run_duckdb_query(data_dir: str, query: str) -> Counter:
    """Run a DuckDB query over a data directory's documents and embeddings, and return the rows as a multiset."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return Counter(connection.sql(query).fetchall())


def nulls_last(value: int | None) -> tuple:
    return value is None, value

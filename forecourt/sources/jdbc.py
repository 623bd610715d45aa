"""Read and write tables over JDBC. The database's JDBC driver must be on Spark's classpath."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, NumericType, StructField

from forecourt.functions.dates import parse_day_first_date, parse_year_first_date
from forecourt.functions.text import first_word
from forecourt.sources import schemas
from forecourt.sources.tables import replace_nans_with_null


@dataclass(frozen=True)
class Database:
    """A JDBC URL with its connection properties and maximum number of concurrent connections."""

    url: str
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def read(
        self,
        spark: SparkSession,
        table: str,
        predicates: Sequence[str],
        db_table: str | None = None,
    ) -> DataFrame:
        """Read a table with one partition per predicate; see :func:`build_partition_predicates`."""
        df = spark.read.jdbc(
            self.url,
            db_table or table,
            predicates=list(predicates),
            properties=self.properties,
        )
        return cast_to_schema(df, table)

    def cuts(
        self,
        spark: SparkSession,
        db_table: str,
        column: str,
        boundaries: Sequence[str] = (),
    ) -> list:
        """Convert ``boundaries`` to the column's type or, if none are given, compute one partition per connection."""
        if boundaries:
            schema = (
                spark.read.jdbc(self.url, db_table, properties=self.properties)
                .select(column)
                .schema
            )
            return list(
                map(
                    Decimal if isinstance(schema[0].dataType, NumericType) else str,
                    boundaries,
                )
            )
        ntile_query = f"SELECT {column}, NTILE({self.connections}) OVER (ORDER BY {column}) AS tile FROM {db_table}"
        query = f"(SELECT MIN({column}) AS cut FROM ({ntile_query}) tiles WHERE tile > 1 GROUP BY tile) cuts"
        return [
            bound
            for (bound,) in spark.read.jdbc(self.url, query, properties=self.properties)
            .dropna()
            .collect()
        ]

    def append(self, df: DataFrame, db_table: str) -> None:
        """Append rows, serializing arrays as JSON. A retried task may insert duplicates."""
        array_columns = [
            column.name
            for column in df.schema
            if isinstance(column.dataType, ArrayType)
        ]
        writer = df.withColumns({name: F.to_json(name) for name in array_columns}).write
        writer.option("numPartitions", self.connections).jdbc(
            self.url, db_table, "append", self.properties
        )


def build_partition_predicates(column: str, boundaries: Sequence) -> list[str]:
    """Build predicates that partition a table at string or numeric boundaries, matching each row exactly once.

    Each range excludes all earlier ones, so this holds regardless of the database's collation.
    """
    literals = [
        (
            str(bound)
            if isinstance(bound, int | float | Decimal)
            else "'" + str(bound).replace("'", "''") + "'"
        )
        for bound in sorted(set(boundaries))
    ]
    if not literals:
        return ["1 = 1"]
    lower_bounds = [f"{column} >= {literal}" for literal in literals]
    inner_ranges = [
        " AND ".join([*lower_bounds[:i], f"{column} < {literals[i]}"])
        for i in range(1, len(literals))
    ]
    return [
        f"{column} < {literals[0]} OR {column} IS NULL",
        *inner_ranges,
        " AND ".join(lower_bounds),
    ]


def cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast a loosely typed database table to its declared schema.

    Dates may be year-first or day-first strings, IDs may be numeric and arrays may be JSON. Undeclared
    columns are dropped, and missing columns are filled with null.
    """
    source_types = dict(df.dtypes)

    def cast_column(target_field: StructField) -> Column:
        if target_field.name not in source_types:
            return F.lit(None).cast(target_field.dataType)
        value = F.col(target_field.name)
        if (
            source_types[target_field.name] == "string"
            and target_field.dataType == DateType()
        ):
            return F.coalesce(
                parse_year_first_date(first_word(value)),
                parse_day_first_date(first_word(value)),
            )
        if source_types[target_field.name] == "string" and isinstance(
            target_field.dataType, ArrayType
        ):
            return F.from_json(value, target_field.dataType)
        return value.try_cast(target_field.dataType)

    return replace_nans_with_null(
        df.select(
            *(
                cast_column(column).alias(column.name)
                for column in schemas.TABLES[table]
            )
        )
    )

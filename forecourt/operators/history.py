"""Version history (SCD Type 2) of each advert's asking price and status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import utc_midnight
from forecourt.operators import advert_pages

_STATE_COLUMNS = ("price", "availability")
_SECONDS_PER_HOUR = 3_600


def sightings(cars: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one observation per ``list_id`` and ``seen_at``, with ``fetch_id``, ``price`` and ``availability``.

    Stored cars are timestamped at midnight UTC on their scrape date and have no ``fetch_id``. Rows missing
    the advert ID, the timestamp, or both price and status are dropped.
    """
    stored = cars.select(
        "list_id", utc_midnight(F.col("date_scraped")).alias("seen_at"), *_STATE_COLUMNS
    )
    parsed = advert_pages.with_typed_cells(
        advert_pages.with_car_cells(advert_pages.parse_advert_pages(pages))
    )
    list_id = F.nullif(F.regexp_extract("url", r"info\.php\?ID=([0-9]*)", 1), F.lit(""))
    fetched = parsed.select(
        list_id.alias("list_id"),
        F.col("fetched_at").alias("seen_at"),
        "fetch_id",
        *_STATE_COLUMNS,
    )
    return _deduplicate_by_timestamp(
        fetched.unionByName(stored, allowMissingColumns=True).dropna(
            subset=["list_id", "seen_at"]
        )
    )


def _deduplicate_by_timestamp(observations: DataFrame) -> DataFrame:
    """Keep one observation per advert and timestamp, dropping those with neither price nor status.

    Prefer the highest ``fetch_id``, then the greatest status, then the lowest price. Nulls rank last.
    """
    has_state = F.isnotnull("price") | F.isnotnull("availability")
    priority = F.struct(has_state, "fetch_id", "availability", -F.col("price"), "price")
    deduplicated = observations.groupBy("list_id", "seen_at").agg(
        F.max(priority).alias("winner")
    )
    columns = (f"winner.{name}" for name in ("fetch_id", *_STATE_COLUMNS))
    return deduplicated.select("list_id", "seen_at", *columns).where(has_state)


def versions(observations: DataFrame) -> DataFrame:
    """Collapse an advert's consecutive :func:`sightings` with the same price and status into one row per version.

    Observations are merged within each hour first to limit skew. The task that numbers an advert's
    versions then receives only the merged spans, however often the page was fetched.
    """
    seen_at = F.col("seen_at")
    hour = F.floor(F.unix_seconds("seen_at") / _SECONDS_PER_HOUR)
    spans = _deduplicate_by_timestamp(observations).withColumns(
        {"valid_from": seen_at, "last_seen": seen_at, "hour": hour}
    )
    window = Window.partitionBy("list_id").orderBy("version_no")
    return _merge_consecutive_spans(
        _merge_consecutive_spans(spans, "list_id", "hour"), "list_id"
    ).withColumns(
        {
            "valid_to": F.lead("valid_from").over(window),
            "price_change": F.col("price") - F.lag("price").over(window),
        }
    )


def _merge_consecutive_spans(spans: DataFrame, *group_columns: str) -> DataFrame:
    """Merge the consecutive spans of a group that have the same state, and number the results from 1."""
    window = Window.partitionBy(*group_columns).orderBy("valid_from")
    state = F.struct(*_STATE_COLUMNS)
    return (
        spans.withColumn("changed", ~state.eqNullSafe(F.lag(state).over(window)))
        .withColumn("version_no", F.count_if("changed").over(window).cast("int"))
        .groupBy(*group_columns, "version_no", *_STATE_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("last_seen").alias("last_seen"),
        )
    )

"""Extract advert links from stored index pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions import markup
from forecourt.operators.joins import first_per_key
from forecourt.operators.steps import ColumnSteps, column_step
from forecourt.runtime import ensure_min_partitions
from forecourt.sources.schemas import AVAILABLE_INDEX, SOLD_INDEX

BASE_URL = "https://cars.example.com/used_cars/"

# Advert links have the form info.php?ID=<list_id>&DL=<dealer_id>. When split on every character other
# than a letter, digit or whitespace, the fourth and sixth tokens are the two IDs.
_PIECE = r"[a-zA-Z0-9\s]*"
_CUT = r"[^a-zA-Z0-9\s]"
ADVERT_LINK_PATTERN = (
    rf"\Ainfo\.php\?ID{_PIECE}{_CUT}({_PIECE}){_CUT}{_PIECE}{_CUT}({_PIECE})"
)

LINK_ORDER = ("fetched_at", "fetch_id", "link_no")


@column_step
def _with_hrefs() -> ColumnSteps:
    hrefs = markup.extract_first_nested_attributes(
        markup.clean_html(F.col("html")), "strong", "a", "href"
    )
    yield {"hrefs": F.filter(hrefs, lambda href: href.rlike(ADVERT_LINK_PATTERN))}


def extract_advert_links(
    pages: DataFrame,
    kinds: tuple[str, ...] = (AVAILABLE_INDEX, SOLD_INDEX),
    base_url: str = BASE_URL,
) -> DataFrame:
    """Return one row per advert link on the index pages of the given kinds.

    The index renders each advert's link in bold, so only the first link in a ``strong`` element is used.
    Pages are deduplicated after extraction, when each row holds only links rather than the full HTML.
    """
    return (
        _with_hrefs(ensure_min_partitions(pages.where(F.col("kind").isin(*kinds))))
        .select("fetch_id", "kind", "fetched_at", "hrefs")
        .distinct()
        .select("*", F.posexplode("hrefs").alias("link_no", "list_query"))
        .select(
            "fetch_id",
            "link_no",
            "kind",
            "fetched_at",
            "list_query",
            F.regexp_extract("list_query", ADVERT_LINK_PATTERN, 1).alias("list_id"),
            F.regexp_extract("list_query", ADVERT_LINK_PATTERN, 2).alias("dealer_id"),
            F.concat(F.lit(base_url), "list_query").alias("query_url"),
        )
    )


def extract_list_id(url: Column) -> Column:
    """Extract the ``list_id`` from an absolute advert URL."""
    return F.regexp_extract(
        F.substr(url, F.lit(len(BASE_URL) + 1)), ADVERT_LINK_PATTERN, 1
    )


def extract_on_sale_links(pages: DataFrame) -> DataFrame:
    """Extract advert links from the index of cars on sale."""
    return extract_advert_links(pages, (AVAILABLE_INDEX,))


def extract_sold_links(pages: DataFrame) -> DataFrame:
    """Extract advert links from the index of sold cars."""
    return extract_advert_links(pages, (SOLD_INDEX,))


def get_first_link_per_advert(links: DataFrame) -> DataFrame:
    """Return the earliest link for each advert."""
    return first_per_key(links, "list_id", LINK_ORDER)

"""HTML selectors implemented with Spark's built-in regex and array functions.

The selectors accept any attribute order, quote style and tag case. Regexes cannot track nesting, so
markup is split on a given tag name and each segment's depth is computed in one pass. Only the requested
content is then reassembled. Quantifiers over content never backtrack, so the cost is linear in page
length, regardless of cell size, nesting depth or unclosed tags.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.arrays import bind, deduplicate_by_label
from forecourt.functions.references import RARE_REFERENCE, normalise_references
from forecourt.functions.text import extract_all_matches, decode_entities

_NAME_END = r"(?=[\s/>])"
_QUOTED = r""""[^"]*"|'[^']*'"""
_TAG_REST = rf"(?>[^>=]+|=\s*(?:{_QUOTED})?)*+(?:>|\z)"
_ATTRIBUTE = rf"(?>[\s/]*[^\s/>=]+(?:\s*=\s*(?:{_QUOTED}|[^\s>]*))?)"
_VALUE = r"""["']?+((?<=")[^"]*|(?<=')[^']*|[^\s>]*)"""
_NON_MARKUP_PATTERN = (
    rf"(?is)<(?=[!s])(?:!--.*?(?:-->|\z)|(script|style){_NAME_END}.*?(?:</\1\s*>|\z))"
)
_IRREGULAR_MARKUP_PATTERN = rf"""[&=<](?:(?<=<)[A-Za-z/][^<>]*+<|(?<==)\s*+(?:"[^"<]*+<|'[^'<]*+<)|(?<=&){RARE_REFERENCE})"""
_LABELLED_CELLS_SCHEMA = "array<struct<label: string, cell: string>>"


def _name(tag: str) -> str:
    return f"(?i:{tag}){_NAME_END}"


def _attribute_prefix_pattern(attribute: str) -> str:
    name = rf"[\s/]*(?i:{attribute})"
    return rf"(?:(?!{name}[\s/>=]){_ATTRIBUTE})*+{name}\s*=\s*+"


def _skip_to_tag_pattern(tag: str) -> str:
    return rf"(?>[^<]+|<(?!{tag}))*+"


def has_attributes(**attributes: str) -> str:
    """Build a lookahead that matches an opening tag in which each attribute has exactly the given value."""
    return "".join(
        rf"""(?={_attribute_prefix_pattern(name)}(?:"{value}"|'{value}'|{value}[\s>]))"""
        for name, value in zip(attributes, map(re.escape, attributes.values()))
    )


def has_class(name: str) -> str:
    """Build a lookahead that matches an opening tag whose classes include ``name``."""
    escaped_name = re.escape(name)
    quoted = "|".join(
        rf"{quote}(?:[^{quote}]*\s)??{escaped_name}[\s{quote}]" for quote in "\"'"
    )
    return rf"(?={_attribute_prefix_pattern('class')}(?:{quoted}|{escaped_name}[\s>]))"


def clean_html(html: Column) -> Column:
    """Strip comments, scripts and styles, whose content could be mistaken for markup.

    The few pages with a rare character reference, or a ``<`` inside a tag, are tokenised into tags and
    text and normalised to contain neither. The selectors below rely on this.
    """

    def normalise_token(token: Column) -> Column:
        escaped = F.regexp_replace(token, r"(?!\A)<", "&lt;")
        return F.when(
            token.contains("&"), normalise_references(escaped, token.startswith("<"))
        ).otherwise(escaped)

    tokens = extract_all_matches(
        html, rf"{_NON_MARKUP_PATTERN}|(<[A-Za-z/!?]{_TAG_REST}|[^<]+|<)", 2
    )
    normalised = F.concat_ws("", F.transform(tokens, normalise_token))
    return F.when(html.rlike(_IRREGULAR_MARKUP_PATTERN), normalised).otherwise(
        F.regexp_replace(html, _NON_MARKUP_PATTERN, "")
    )


def extract_text(fragment: Column) -> Column:
    """Extract a fragment's text, stripping tags and decoding entities."""

    def extract(text: Column) -> Column:
        has_markup = F.contains(text, F.lit("<")) | F.contains(text, F.lit("&"))
        stripped = F.regexp_replace(text, f"<[A-Za-z/!?]{_TAG_REST}", "")
        return F.when(has_markup, decode_entities(stripped)).otherwise(text)

    return bind(fragment, extract)


def _split_at_tag(markup: Column, tag: str) -> Column:
    """Split on the ``<`` of each opening or closing ``tag``. The first segment precedes all such tags."""
    # The leading space makes the first segment plain text even if the markup starts with the tag's name.
    return F.split(F.concat(F.lit(" "), markup), f"<(?=/?{_name(tag)})")


def _array_indices(values: Column) -> Column:
    return F.sequence(F.lit(0), F.size(values) - 1)


def _nesting_depths(segments: Column) -> Column:
    """Compute the nesting depth of each segment, counting the first segment as an opening tag.

    Spark has no cumulative sum over arrays, and building one with a fold copies the array at every step.
    Instead, a tag's rank among the opening (or closing) tags gives the count of both kinds up to that point.
    """

    def depths_for_tags(closing: bool) -> Column:
        def indexed_depth(i: Column, rank: Column) -> Column:
            balance = 2 * rank + 1 - i
            return F.struct(
                i.alias("at"), (-balance if closing else balance).alias("depth")
            )

        return F.transform(
            F.filter(
                _array_indices(segments),
                lambda i: segments[i].startswith("/") == closing,
            ),
            indexed_depth,
        )

    return F.sort_array(
        F.concat(depths_for_tags(closing=False), depths_for_tags(closing=True))
    )["depth"]


def count_elements(markup: Column, tag: str, condition: str = "") -> Column:
    """Count the ``tag`` elements that match ``condition``."""
    return F.regexp_count(markup, F.lit(f"<{_name(tag)}{condition}"))


def extract_first_elements(
    markup: Column, count: int, tag: str, condition: str = ""
) -> Column:
    """Extract the inner HTML of the first ``count`` matching elements. Unclosed ones run to the end of the input."""
    opening_tag = rf"\A{_name(tag)}{condition}{_TAG_REST}"

    def join_until_closed(segments: Column) -> Column:
        length = F.array_position(F.array_append(_nesting_depths(segments), 0), 0) - 1
        return F.array_join(F.slice(segments, 1, length.cast("int")), "<")

    def extract_elements(segments: Column) -> Column:
        def inner_html(i: Column) -> Column:
            is_flat = F.coalesce(F.get(segments, i + 1).startswith("/"), F.lit(True))
            element = F.when(is_flat, segments[i]).otherwise(
                bind(F.slice(segments, i + 1, F.size(segments)), join_until_closed)
            )
            return F.regexp_replace(element, opening_tag, "")

        start_indices = F.filter(
            _array_indices(segments), lambda i: segments[i].rlike(opening_tag)
        )
        return F.transform(F.slice(start_indices, 1, count), inner_html)

    return bind(_split_at_tag(markup, tag), extract_elements)


def extract_first_element(markup: Column, tag: str, condition: str = "") -> Column:
    """Extract the inner HTML of the first matching element, or null if there is none."""
    name = _name(tag)
    # Stop at the closing tag unless the same tag is nested inside, so the rest of the page is rarely scanned.
    pattern = (
        rf"(?s)<{name}{condition}{_skip_to_tag_pattern('/?' + name)}(?:<{name}.*)?"
    )
    return F.get(
        extract_first_elements(F.regexp_extract(markup, pattern, 0), 1, tag, condition),
        0,
    )


def extract_attribute_values(markup: Column, tag: str, attribute: str) -> Column:
    """Extract the decoded ``attribute`` value from every ``tag`` element that has one."""
    return F.transform(
        extract_all_matches(
            markup, f"<{_name(tag)}{_attribute_prefix_pattern(attribute)}{_VALUE}", 1
        ),
        decode_entities,
    )


def extract_first_nested_attributes(
    markup: Column, outer_tag: str, tag: str, attribute: str
) -> Column:
    """Extract the decoded ``attribute`` of the first ``tag`` in each ``outer_tag`` element that contains one.

    A missing attribute gives an empty string. Element content is never built, so the cost is linear even if
    no element is closed. Each span from an ``outer_tag`` to the next ``tag`` emits that tag's attribute once
    for every ``outer_tag`` left open in the span.
    """
    outer_name = _name(outer_tag)
    inner_name = _name(tag)
    span_pattern = (
        rf"<{outer_name}{_skip_to_tag_pattern(inner_name)}(?:<{inner_name}{_TAG_REST})?"
    )

    def extract_values(span: Column) -> Column:
        slashes = extract_all_matches(span, f"<(/?){outer_name}", 1)
        open_count = F.aggregate(
            slashes,
            F.lit(0),
            lambda n, slash: F.greatest(n + 1 - 2 * F.length(slash), F.lit(0)),
        )
        values = extract_all_matches(
            span, f"<{inner_name}(?:{_attribute_prefix_pattern(attribute)}{_VALUE})?", 1
        )
        return F.flatten(
            F.array_repeat(F.transform(values, decode_entities), open_count)
        )

    return F.flatten(
        F.transform(extract_all_matches(markup, span_pattern), extract_values)
    )


def extract_labelled_cells(table: Column, label_class: str) -> Column:
    """Pair each row's first ``label_class`` cell with the next cell in that row.

    ``table`` is a table's inner HTML. Returns an array of ``(label, cell)`` text pairs in row order,
    including the rows of nested tables. Rows that duplicate an earlier label may be omitted.
    """
    cell_tag = _name("td")
    row_boundary = f"/?{_name('tr')}"
    cell_content = _skip_to_tag_pattern(f"/?{_name('t[rd]')}")

    def next_cell_pattern(opening_tag: str) -> str:
        return f"{_skip_to_tag_pattern(row_boundary + '|' + opening_tag)}<{cell_tag}{_TAG_REST}({cell_content})"

    row_pattern = f"<{_name('tr')}{_TAG_REST}([^<]*+){next_cell_pattern(cell_tag + has_class(label_class))}{next_cell_pattern(cell_tag)}"

    def extract_pairs(flat_table: Column) -> Column:
        return F.arrays_zip(
            extract_all_matches(flat_table, row_pattern, 2),
            extract_all_matches(flat_table, row_pattern, 3),
        ).cast(_LABELLED_CELLS_SCHEMA)

    def resolve_pairs(parts: Column, flat_table: Column) -> Column:
        def resolve_span(pair: Column, field: str) -> Column:
            span = F.sequence(
                *(
                    F.substring_index(pair[field], ":", side).cast("int")
                    for side in (1, -1)
                )
            )
            return pair.withField(
                field,
                F.concat_ws(
                    "<", F.lit(""), F.transform(span, lambda i: parts[i]["piece"])
                ),
            )

        row_starts = F.transform(
            extract_all_matches(flat_table, row_pattern, 1),
            lambda span: F.substring_index(span, ":", 1).cast("int"),
        )
        rows = F.zip_with(
            row_starts,
            extract_pairs(flat_table),
            lambda start, pair: F.struct(start, pair.alias("pair")),
        )
        labelled = F.transform(
            F.sort_array(rows)["pair"], lambda pair: resolve_span(pair, "label")
        )
        return F.transform(
            deduplicate_by_label(labelled), lambda pair: resolve_span(pair, "cell")
        )

    def extract_nested_pairs(parts: Column) -> Column:
        return bind(
            _flatten_nested_tables(parts, label_class),
            lambda flat_table: resolve_pairs(parts, flat_table),
        )

    pairs = F.when(
        table.rlike(f"<{_name('table')}"),
        bind(_split_table(table), extract_nested_pairs),
    ).otherwise(extract_pairs(table))
    return F.transform(
        pairs,
        lambda pair: F.struct(
            *(extract_text(pair[field]).alias(field) for field in ("label", "cell"))
        ),
    )


def _split_table(table: Column) -> Column:
    """Split at every table, row and cell tag, returning each ``piece`` with its table's nesting ``depth``."""

    def split_segment(segment: Column, depth: Column) -> Column:
        def with_depth(piece: Column, i: Column) -> Column:
            closes_table = (i == 0) & piece.startswith("/")
            return F.struct(
                (depth + closes_table.cast("int")).alias("depth"), piece.alias("piece")
            )

        return F.transform(F.split(segment, f"<(?=/?{_name('t[rd]')})"), with_depth)

    return bind(
        _split_at_tag(table, "table"),
        lambda segments: F.flatten(
            F.zip_with(segments, _nesting_depths(segments), split_segment)
        ),
    )


def _flatten_nested_tables(parts: Column, label_class: str) -> Column:
    """Flatten nested tables into a single table, ordered by depth.

    Each tag's content is replaced with ``first:last``, the index range of the parts that contain it.
    """

    def render_table(sorted_entries: Column) -> Column:
        def render_tag_and_span(entry: Column, rank: Column) -> Column:
            start = entry["at"]
            next_entry = F.get(sorted_entries, rank + 1)
            end = F.when(
                next_entry["depth"] == entry["depth"], next_entry["at"]
            ).otherwise(F.size(parts))
            piece = parts[start]["piece"]
            tag = (
                F.when(
                    piece.rlike(rf"\A{_name('td')}{has_class(label_class)}"),
                    f'td class="{label_class}"',
                )
                .when(
                    piece.rlike(rf"\A/?{_name('t[rd]')}"),
                    F.regexp_extract(piece, r"\A/?..", 0),
                )
                .otherwise("/tr")
            )
            return F.concat(
                F.lit("<"),
                tag,
                F.lit(">"),
                start.cast("string"),
                F.lit(":"),
                (end - 1).cast("string"),
            )

        return F.array_join(F.transform(sorted_entries, render_tag_and_span), "")

    indexed = F.transform(
        parts, lambda part, i: F.struct(part["depth"].alias("depth"), i.alias("at"))
    )
    return bind(F.sort_array(indexed), render_table)

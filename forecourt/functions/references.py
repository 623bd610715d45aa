"""Normalise rare HTML character references to plain numeric references before a page is parsed.

This covers named entities added in HTML5, references without a semicolon, and numeric references that map to
a different character, such as ``&#150;`` for a dash. The lookup table is derived from Python's :mod:`html`.
"""

from __future__ import annotations

import html
from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.arrays import bind

_MAX_CODE_POINT = 0x10FFFF
_REPLACEMENT = "&#65533;"
_LEGACY_ENTITY_NAMES = "|".join(
    sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True)
)
_NUMERIC_REFERENCE = "#[0-9]+;?|#[xX][0-9a-fA-F]+;?"

# Matches the text after the ampersand in a reference that needs normalising. The most common ones don't, and are skipped.
RARE_REFERENCE = (
    "(?!(?:amp|lt|gt|quot|nbsp|raquo|#3[2-9]|#[4-9][0-9]|#1[6-9][0-9]|#[2-9][0-9]{2}|#[1-9][0-9]{3});)"
    f"(?:#|[A-Za-z0-9]++;|{_LEGACY_ENTITY_NAMES})"
)


def _build_entity_lookup() -> str:
    """Build a pipe-delimited string of ``name=value`` entries mapping each reference to its numeric form."""
    plane_ends = (
        plane + offset
        for plane in range(0, _MAX_CODE_POINT, 0x10000)
        for offset in (0xFFFE, 0xFFFF)
    )
    special_codes = [
        *range(0x20),
        *range(0x7F, 0xA0),
        *range(0xFDD0, 0xFDF0),
        *plane_ends,
    ]
    entities = html5 | {
        f"#{code}": html.unescape(f"&#{code};") for code in special_codes
    }
    replacements = {
        name: "".join(f"&#{ord(character)};" for character in decoded)
        for name, decoded in entities.items()
    }
    return "|" + "".join(
        f"{name}={replacement}|" for name, replacement in replacements.items()
    )


def normalise_references(text: Column, in_tag: Column) -> Column:
    """Rewrite rare references in numeric form. Inside a tag, unterminated names as in ``&copy=1`` are unchanged."""

    def normalise(entity_lookup: Column) -> Column:
        def look_up_entity(name: Column) -> Column:
            key = F.concat(F.lit("|"), name, F.lit("="))
            rest = F.substr(
                entity_lookup, F.position(key, entity_lookup) + F.length(key), F.lit(32)
            )
            return F.when(
                F.contains(entity_lookup, key), F.substring_index(rest, "|", 1)
            )

        def resolve_numeric(reference: Column) -> Column:
            digits = F.regexp_extract(reference, "#[xX]?0*([0-9a-fA-F]{1,8})", 1)
            code = (
                F.when(reference.rlike("[xX]"), F.conv(digits, 16, 10))
                .otherwise(digits)
                .try_cast("long")
            )
            resolved = F.coalesce(
                look_up_entity(F.concat(F.lit("#"), code)),
                F.concat(F.lit("&#x"), F.hex(code), F.lit(";")),
            )
            return F.when(
                (code > _MAX_CODE_POINT) | code.between(0xD800, 0xDFFF), _REPLACEMENT
            ).otherwise(resolved)

        def normalise_segment(segment: Column, i: Column) -> Column:
            def replace_prefix(
                pattern: str, resolve: Callable[[Column], Column] = look_up_entity
            ) -> Column:
                reference = F.regexp_extract(segment, rf"\A(?:{pattern})", 0)
                return bind(
                    reference,
                    lambda prefix: F.concat(
                        resolve(prefix), F.substr(segment, F.length(prefix) + 1)
                    ),
                )

            is_url_param = in_tag & segment.rlike(
                rf"\A(?>{_LEGACY_ENTITY_NAMES})[A-Za-z0-9=]"
            )
            candidates = (
                replace_prefix(_NUMERIC_REFERENCE, resolve_numeric),
                replace_prefix("[A-Za-z0-9]++;"),
                F.when(~is_url_param, replace_prefix(_LEGACY_ENTITY_NAMES)),
            )
            return F.when(i == 0, segment).otherwise(
                F.coalesce(*candidates, F.concat(F.lit("&"), segment))
            )

        return F.concat_ws(
            "", F.transform(F.split(text, f"&(?={RARE_REFERENCE})"), normalise_segment)
        )

    return bind(F.lit(_build_entity_lookup()), normalise)

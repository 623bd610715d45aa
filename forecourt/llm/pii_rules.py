"""PII detection rules: the patterns that generate candidate spans, and the labelers that vote on them.

The patterns use possessive quantifiers and are anchored at the start of a run, so that the JVM matches
them in linear time and without recursion, however long a run of digits or letters is.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "secret", "name")

# Gazetteers: mail providers, card issuer prefixes, access key prefixes, and common given names.
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud orange outlook proton yahoo".split()
CARD_PREFIXES = "30 34 36 37 38 4 51 52 53 54 55 6011 62 65".split()
KEY_PREFIXES = "AIza AKIA ASIA ghp_ glpat- sk_live_ xoxb- xoxp-".split()
GIVEN_NAMES = """
    Alice Ana Anna Carlos Carmen Claire Daniel David Elizabeth Emma Hans James Jean Jennifer John Jose Juan
    Julia Klaus Laura Linda Maria Marie Mary Michael Mohammed Paul Peter Pierre Robert Sarah Sophie Thomas
    Wei William
""".split()
# Gazetteers of non-PII values: placeholders, role addresses, and words in place and institution names.
PLACEHOLDER_VALUES = "0.0.0.0 127.0.0.1 255.255.255.255 123-45-6789 changeme noreply no-reply placeholder xxxx your_".split()
INSTITUTION_WORDS = "Avenue Bank City Commons Company Foundation Inc License Ltd Public Road Street University".split()

# Context words that precede a span of each kind, and those that precede a non-PII number.
CUES = {
    "email": "contact correo courriel e-mail email mail write",
    "ip": "address client host ip ipv6 login",
    "card": "amex card carte karte mastercard payment tarjeta visa",
    "phone": "call fax mobile phone tel telefon teléfono téléphone",
    "national_id": "security ssn taxpayer",
    "secret": "api_key apikey bearer key passwd password pwd secret token",
    "name": "dear dr frau herr mme mr mrs ms name prof signed sr sra",
}
NEGATIVE_CUES = "build checksum commit invoice isbn md5 order part release serial sha1 sha256 sku version".split()


class SpanRecogniser(NamedTuple):
    """A pattern for one kind of span.

    It runs only on texts that match the cheaper ``trigger`` regex. ``check`` strictly validates a match,
    and may return null to abstain. A ``base`` match that passes is kept regardless of the votes, and one
    that fails is dropped.
    """

    kind: str
    base: bool
    trigger: str
    pattern: str
    check: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    def to_luhn_term(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(
        F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)), to_luhn_term
    )
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*+(?:1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$"),
    )


_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"

RECOGNISERS = (
    SpanRecogniser(
        "email",
        True,
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    SpanRecogniser(
        "ip", True, "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets
    ),
    SpanRecogniser(
        "card",
        True,
        "[0-9]",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda value: F.when(
            F.length(_extract_digits(value)).between(16, 19), _passes_luhn(value)
        ).otherwise(False),
    ),
    SpanRecogniser(
        "phone",
        True,
        "[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
    SpanRecogniser(
        "email",
        False,
        r"[\[(]at",
        rf"(?<![\w.+-])[\w.+-]++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
        lambda value: value.rlike("[^A-Za-z0-9-][A-Za-z]{2,6}$"),
    ),
    SpanRecogniser(
        "ip",
        False,
        "[0-9]",
        r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        lambda value: value.contains("::") | (F.regexp_count(value, F.lit(":")) == 7),
    ),
    SpanRecogniser(
        "card",
        False,
        "[0-9]",
        r"(?<![0-9][\x20-]?)[0-9](?:[\x20-]?[0-9]){12,14}+(?![\x20-]?[0-9])",
        _passes_luhn,
    ),
    SpanRecogniser(
        "phone",
        False,
        "[0-9]",
        r"(?<![0-9])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[\x20.-])[0-9]{3,4}[\x20.-][0-9]{4}(?![0-9])",
        lambda value: F.when(
            value.rlike(r"^(?:\([0-9]+\)|[2-9][0-9]{2}-[0-9]{3}-)"), True
        ),
    ),
    SpanRecogniser(
        "national_id",
        False,
        "[0-9]",
        r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
    SpanRecogniser(
        "secret",
        False,
        "[0-9]",
        r"""(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])(?:(?<=[=:] ?["']?)[\w-]{8,}+|[\w-]{20,}+)""",
        lambda value: F.when(
            value.rlike("[0-9][A-Za-z]+[0-9]+[A-Za-z]") & value.rlike("[a-z][A-Z]"),
            True,
        ),
    ),
    SpanRecogniser(
        "name",
        False,
        "",
        r"[A-Z](?<![\p{L}\p{N}][A-Z])(?!(?:ear|err|rau|me|rof|rs?|ra|s) )\p{Ll}++(?: [A-Z]\p{Ll}++){1,2}",
        lambda value: F.when(value.rlike(r"^(\S++) \1"), False),
    ),
)


def _alternation_pattern(words: list[str]) -> str:
    return "(?:" + "|".join(rf"\Q{word}\E" for word in words) + ")"


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _matches_by_kind(column: Column, patterns: dict[str, str]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("kind") == kind, column.rlike(pattern))
            for kind, pattern in patterns.items()
        )
    )


def labelers() -> dict[str, Column]:
    """Return each labeler's vote (1, -1 or 0) from a candidate's ``kind``, ``value``, ``passes``, ``before`` and ``after``."""
    value = F.col("value")
    before = F.col("before")
    after = F.col("after")
    always_false = F.lit(False)

    def build_cue_pattern(words: list[str]) -> str:
        return rf"(?iu)(?<!\p{{L}}){_alternation_pattern(words)}(?:\P{{L}}+\p{{L}}+){{0,2}}\P{{L}}*$"

    in_gazetteer = _matches_by_kind(
        value,
        {
            "email": rf"(?i)[@\])] ?{_alternation_pattern(MAIL_PROVIDERS)}\b",
            "card": f"^{_alternation_pattern(CARD_PREFIXES)}",
            "secret": f"^{_alternation_pattern(KEY_PREFIXES)}",
            "name": f"(?:^| ){_alternation_pattern(GIVEN_NAMES)} ",
        },
    )
    is_placeholder = value.rlike(
        rf"^(?i:{_alternation_pattern(PLACEHOLDER_VALUES)})(?![0-9])"
    )
    is_institution = _matches_by_kind(
        value, {"name": rf"\b{_alternation_pattern(INSTITUTION_WORDS)}\b"}
    )
    has_cue = _matches_by_kind(
        before, {kind: build_cue_pattern(cues.split()) for kind, cues in CUES.items()}
    )
    return {
        "regex_check": _vote(F.col("passes"), ~F.col("passes")),
        "regex_fragment": _vote(
            always_false, before.rlike(r"[0-9][./-]\z") | after.rlike("^[./-][0-9]")
        ),
        "gazetteer_known": _vote(
            in_gazetteer, (F.col("kind") == "card") & ~in_gazetteer
        ),
        "gazetteer_impersonal": _vote(always_false, is_placeholder | is_institution),
        "context_cue": _vote(has_cue, always_false),
        "context_counter_cue": _vote(
            always_false, before.rlike(build_cue_pattern(NEGATIVE_CUES))
        ),
    }


def shape_features() -> dict[str, Column]:
    """Return candidate features that no labeler uses, so the span classifier can generalise beyond the votes."""
    value = F.col("value")
    flags = {
        "is_long": F.length(value) > 24,
        "mostly_digits": F.length(_extract_digits(value)) * 2 > F.length(value),
        "has_space": value.contains(" "),
        "is_assigned": F.col("before").rlike(r"""[=:] ?["']?\z"""),
    }
    return {name: flag.cast("int") for name, flag in flags.items()}

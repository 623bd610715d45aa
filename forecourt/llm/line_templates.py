"""Line deduplication with a log-template parse tree, using only DataFrame functions.

The tree has a fixed depth, as in Drain (He et al., 2017): tokens containing digits are masked as ``<*>``,
then each line is routed by its token count and its leading tokens. Similar lines in the same leaf
share a template, in which the tokens that differ are also replaced with ``<*>``.

Drain processes lines sequentially, comparing each with every template in its leaf. Here a template is a
connected component of similar lines, so the result is independent of input order and other lines in the
leaf cannot prevent a template from being found.

Lines, leaves and templates are counted using hashes only. Tokens are fetched from one occurrence of each
distinct line that shares its leaf with another, and are shuffled as 4-byte hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.arrays import bind, evaluate_once
from forecourt.llm.alike_lines import find_templates
from forecourt.llm.frames import (
    WORD_PATTERN,
    document_key,
    pack_columns,
    store,
    unpack_columns,
    workspace,
)
from forecourt.operators.groups import GroupStats

WILDCARD = "<*>"

_LINE_KEY_COLUMNS = ("doc_id", "text_hash", "number")
_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
_PLAIN_WORD = r"(?<!\S)[^\s0-9\p{L}]*+\p{L}[^\s0-9]*+(?!\S)"


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 3,
    depth: int = 2,
    similarity: float = 0.7,
    keep_first: bool = False,
) -> DataFrame:
    """Drop every line whose template occurs in at least ``min_documents`` distinct texts.

    ``depth`` is the number of leading tokens that the tree branches on. Two lines in a leaf are similar
    when the fraction of positions with matching tokens is at least ``similarity``. With
    ``keep_first``, a template's lines are kept in the text with the smallest id, so no content is lost.

    Returns every input row with its ``text`` cleaned, and adds ``n_lines``, ``dropped_lines`` (zero-based
    line numbers) and ``dropped_templates``. These overwrite input columns with the same names.

    Lines are split on line feeds and may be of any length. Blank lines are kept. A null text stays null and
    has no lines; a text with all its lines dropped becomes empty. Duplicate rows and exact copies count as
    one text and get the same result. Null ids sort last, and ties between ids are broken by text
    hash. Empty input produces an empty result.
    """
    if not 0 <= similarity <= 1:
        raise ValueError(f"similarity must be from 0 to 1, not {similarity}")
    texts = docs.select(document_key().alias("document"), "text")
    with workspace(docs.sparkSession) as tables:
        occurrences = tables.hold(_parse_lines(texts, depth))
        key_aggs = (F.first(name).alias(name) for name in _LINE_KEY_COLUMNS)
        lines = tables.hold(
            occurrences.groupBy("line", "leaf", "n_tokens").agg(
                F.count("*").alias("uses"), *key_aggs
            )
        )
        templates = find_templates(
            lines,
            lambda line_refs: _with_tokens(line_refs, texts),
            depth,
            similarity,
            tables,
        )

        candidates = (
            lines.join(templates.lines, "line", "left")
            .where(F.isnotnull("template") | (F.col("uses") >= min_documents))
            .selectExpr(
                "line", "coalesce(template, line) AS template", "uses AS members"
            )
        )
        candidate_occurrences = GroupStats.hold(tables, candidates, "line").attach(
            occurrences, _LINE_KEY_COLUMNS
        )
        assignments = tables.hold(
            candidate_occurrences.select(*_LINE_KEY_COLUMNS, "template")
        )
        counts = _count_templates(assignments).where(F.col("texts") >= min_documents)
        recurring = GroupStats.hold(
            tables, counts.join(templates.fields, "template", "left"), "template"
        )
        lines_to_drop = recurring.attach(assignments, _LINE_KEY_COLUMNS)
        if keep_first:
            lines_to_drop = lines_to_drop.where("text_hash != first_text")
        drop_list = F.sort_array(F.collect_set(F.struct("number", "variable")))
        drops = store(
            lines_to_drop.groupBy(_document_struct()).agg(drop_list.alias("drops"))
        )
    return _remove_lines(docs, drops)


def _document_struct() -> Column:
    return F.struct("doc_id", "text_hash").alias("document")


def _count_occurrences(text: Column, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def _mask_line(line: Column) -> Column:
    """Normalise a line's whitespace to single spaces and mask tokens that contain a digit.

    A line with no plain word is treated as data and is not masked. Most lines need no change and skip tokenisation.
    """
    needs_cleanup = (
        line.rlike(r"[0-9\x09-\x0D]")
        | line.contains("  ")
        | line.startswith(" ")
        | line.endswith(" ")
    )
    masked = F.when(
        line.rlike(_PLAIN_WORD), F.regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD)
    ).otherwise(line)
    return F.when(
        needs_cleanup,
        F.concat_ws(" ", F.regexp_extract_all(masked, F.lit(WORD_PATTERN), 0)),
    ).otherwise(line)


def _parse_lines(texts: DataFrame, depth: int) -> DataFrame:
    """Return the key columns, ``n_tokens``, and the ``line`` and ``leaf`` hashes of every non-blank line."""
    masked = F.col("masked")
    return (
        texts.select(
            "document", F.posexplode(F.split("text", "\n")).alias("number", "line")
        )
        .select(
            "document.*",
            "number",
            evaluate_once(_mask_line(F.col("line"))).alias("masked"),
        )
        .where(masked != "")
        .withColumn("n_tokens", _count_occurrences(masked, " ") + 1)
        .select(
            *_LINE_KEY_COLUMNS,
            "n_tokens",
            F.xxhash64(masked).alias("line"),
            F.xxhash64("n_tokens", F.substring_index(masked, " ", depth)).alias("leaf"),
        )
    )


def _with_tokens(line_refs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``tokens``, the token hashes of the line that each row references. Each text is split only once."""

    def hash_tokens(line: Column) -> Column:
        return F.transform(F.split(_mask_line(line), " "), lambda token: F.hash(token))

    def add_tokens(lines: Column) -> Column:
        return F.transform(
            "rows",
            lambda row: row.withField(
                "tokens", bind(lines[row["number"]], hash_tokens)
            ),
        )

    rows = F.collect_list(F.struct("*").dropFields("doc_id", "text_hash"))
    refs_by_doc = (
        line_refs.groupBy(_document_struct())
        .agg(rows.alias("rows"))
        .hint("shuffle_hash")
    )
    return texts.join(refs_by_doc, "document").select(
        F.inline(bind(F.split("text", "\n"), add_tokens))
    )


def _count_templates(assignments: DataFrame) -> DataFrame:
    """Count distinct ``texts`` and lines (``members``) per template, and find the hash of its ``first_text``."""
    per_text = assignments.groupBy("template", "text_hash").agg(
        F.count("*").alias("lines"), F.min("doc_id").alias("doc_id")
    )
    return per_text.groupBy("template").agg(
        F.count("*").alias("texts"),
        F.sum("lines").alias("members"),
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash"))["text_hash"].alias(
            "first_text"
        ),
    )


def _render_template(line: Column, variable_positions: Column) -> Column:
    def apply_wildcards(tokens: Column) -> Column:
        def with_index(pos: Column, word: Column) -> Column:
            return F.struct(pos.alias("at"), word.alias("word"))

        fixed_positions = F.array_except(
            F.sequence(F.lit(0), F.size(tokens) - 1), variable_positions
        )
        words = F.transform(fixed_positions, lambda pos: with_index(pos, tokens[pos]))
        wildcards = F.transform(
            variable_positions, lambda pos: with_index(pos, F.lit(WILDCARD))
        )
        return F.concat_ws(" ", F.sort_array(F.concat(words, wildcards))["word"])

    def render(masked: Column) -> Column:
        return F.when(F.isnull(variable_positions), masked).otherwise(
            bind(F.split(masked, " "), apply_wildcards)
        )

    return bind(_mask_line(line), render)


def _remove_lines(docs: DataFrame, drops: DataFrame) -> DataFrame:
    """Remove the lines listed in ``drops`` from each document. Texts with nothing to drop are not split."""
    text, lines = F.col("row.text"), F.col("lines")
    dropped = F.coalesce("drops", F.array())
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped["number"]
    )
    cleaned = F.concat_ws(
        "\n", F.transform(kept_indices, lambda index: F.get(lines, index))
    )
    joined = pack_columns(docs, document=document_key()).join(
        drops.hint("shuffle_hash"), "document", "left"
    )
    return unpack_columns(
        joined.withColumn(
            "lines", evaluate_once(F.when(F.isnotnull("drops"), F.split(text, "\n")))
        ),
        text=F.when(F.isnull("drops"), text).otherwise(cleaned),
        n_lines=F.when(text != "", _count_occurrences(text, "\n") + 1).otherwise(0),
        dropped_lines=dropped["number"],
        dropped_templates=F.transform(
            dropped,
            lambda drop: _render_template(lines[drop["number"]], drop["variable"]),
        ),
    )

"""Detect personal data (PII) by weak supervision, using only DataFrame functions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. Spark counts
the vote patterns across the corpus. From those counts, expectation-maximisation estimates how reliable
each labeler is, and its soft labels train a logistic span classifier that is applied as a column expression.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.arrays import bind
from forecourt.llm import pii_rules
from forecourt.llm.frames import document_key, store, text_or_empty
from forecourt.llm.label_model import LabelModel, fit_logistic
from forecourt.llm.pii_rules import KINDS, RECOGNISERS, SpanRecogniser

CONTEXT_CHARS = 40


class SpanClassifier(NamedTuple):
    """The labelers' estimated ``reliabilities``, and the logistic ``weights`` of vote, kind and shape features."""

    reliabilities: dict[str, float]
    weights: dict[str, float]

    @classmethod
    def fit(cls, candidates: DataFrame) -> SpanClassifier:
        """Fit on all rows from :func:`find_candidate_spans`, collecting only distinct feature patterns and their counts."""
        labelers = list(pii_rules.labelers())
        shape_features = list(pii_rules.shape_features())
        feature_names = [*labelers, *KINDS, *shape_features]
        pattern_counts = sorted(
            candidates.groupBy(*map(_feature_column, feature_names)).count().collect()
        )
        matrix = np.array(pattern_counts, float).reshape(-1, len(feature_names) + 1)
        features, counts = matrix[:, :-1], matrix[:, -1]
        votes, kinds, _ = np.hsplit(
            features, [len(labelers), len(labelers) + len(KINDS)]
        )
        model = LabelModel.fit(votes, kinds, counts)
        label_model_weights = np.pad(model.log_odds(), (0, len(shape_features)))
        weights = fit_logistic(
            features, model.posterior(votes, kinds), counts, label_model_weights
        )
        return cls(
            dict(zip(labelers, model.accuracies.tolist())),
            dict(zip(feature_names, weights.tolist())),
        )

    def probability(self) -> Column:
        """Return the probability that a candidate is personal data."""
        return 1 / (
            1
            + F.exp(
                -sum(
                    _feature_column(name) * weight
                    for name, weight in self.weights.items()
                )
            )
        )


def _feature_column(name: str) -> Column:
    return (F.col("kind") == name).cast("int") if name in KINDS else F.col(name)


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` for every input row.

    A span has a ``kind``, a ``start`` and an ``end`` (code points, end exclusive), a ``probability``, and
    ``base``, which is true for the e-mail addresses, IPv4 addresses, card numbers and international phone
    numbers that pass strict validation. Base spans are always kept. The classifier adds other candidates that
    score above ``threshold``, unless they overlap a base span or an earlier such candidate; if two have the
    same start, the longer comes first. Spans are sorted by kind, in ``KINDS`` order, and then by start.

    Texts are never truncated, and a null or empty text has no spans. Duplicate rows get the same spans
    and count once in training. A null id is treated like any other id. Other columns are ignored,
    and an empty input gives an empty result.
    """
    candidates = store(find_candidate_spans(docs))
    scored = candidates.withColumn(
        "probability", SpanClassifier.fit(candidates).probability()
    )
    doc_window = Window.partitionBy("document")
    ordered_window = doc_window.orderBy("start", F.desc("base"), F.desc("end"), "kind")
    max_previous_end = F.max("end").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_base_start = F.min(F.when(F.col("base"), F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    kind_order = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    span = F.struct("kind", "start", "end", "base", "probability").alias("span")
    spans = (
        scored.where(F.col("base") | (F.col("probability") > threshold))
        .withColumn(
            "overlaps",
            (max_previous_end > F.col("start")) | (next_base_start < F.col("end")),
        )
        .where("base OR `overlaps` IS NOT TRUE")
        .groupBy("document")
        .agg(F.collect_list(F.struct(kind_order, span)).alias("found"))
    )
    docs_with_spans = docs.select(document_key().alias("document")).join(
        spans, "document", "left"
    )
    return docs_with_spans.select(
        "document.doc_id",
        F.coalesce(F.sort_array("found")["span"], F.array()).alias("spans"),
    )


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return every candidate span: ``document``, ``kind``, ``base``, ``start``, ``end``, votes and shape features."""
    trigger_cols = {
        trigger: f"trigger{i}"
        for i, trigger in enumerate(
            dict.fromkeys(recogniser.trigger for recogniser in RECOGNISERS)
        )
    }
    texts = docs.select(document_key().alias("document"), text_or_empty().alias("text"))
    trigger_flags = F.struct(
        *(
            F.col("text").rlike(trigger).alias(name)
            for trigger, name in trigger_cols.items()
        )
    )
    matches = [
        F.when(
            F.col(trigger_cols[recogniser.trigger]),
            _extract_matches(F.col("text"), recogniser),
        )
        for recogniser in RECOGNISERS
    ]
    cumulative_window = Window.partitionBy("document", "proposer").orderBy("number")
    return (
        texts.select("*", F.inline(F.array(trigger_flags)))
        .select(
            "document", F.posexplode(F.array(*matches)).alias("proposer", "matches")
        )
        .select("document", "proposer", F.inline("matches"))
        .distinct()
        .withColumn(
            "end", F.sum(F.col("gap") + F.length("value")).over(cumulative_window)
        )
        .where("passes OR NOT base")
        .withColumns(
            {
                "start": F.col("end") - F.length("value"),
                **pii_rules.labelers(),
                **pii_rules.shape_features(),
            }
        )
        .drop("proposer", "number", "gap", "value", "passes", "before", "after")
    )


def _extract_matches(text: Column, recogniser: SpanRecogniser) -> Column:
    """Extract a recogniser's matches with their context. A running sum of gap and match lengths gives their offsets."""

    def build_matches(gaps: Column) -> Column:
        def build_match_struct(value: Column, index: Column) -> Column:
            return F.struct(
                index.alias("number"),
                F.lit(recogniser.kind).alias("kind"),
                F.lit(recogniser.base).alias("base"),
                value.alias("value"),
                recogniser.check(value).alias("passes"),
                F.length(gaps[index]).alias("gap"),
                F.right(gaps[index], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(2)).alias("after"),
            )

        return F.when(
            F.size(gaps) > 1,
            F.transform(
                F.regexp_extract_all(text, F.lit(recogniser.pattern), 0),
                build_match_struct,
            ),
        )

    return bind(F.split(text, recogniser.pattern), build_matches)

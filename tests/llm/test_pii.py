"""Test that base PII spans match reference regexes and weak supervision adds the expected spans.

All addresses, numbers, names and keys in this module are synthetic.
"""

import hashlib
import random
import re
from collections import Counter

import numpy as np

from forecourt.llm import queries
from forecourt.llm.label_model import LabelModel, fit_logistic
from forecourt.llm.pii import find_personal_data
from forecourt.llm.pii_rules import KINDS
from tests.llm.corpus import (
    make_edge_case_rows,
    write_data_dir,
    make_dataframe,
    read_sample_rows,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        % 10
        == 0
    )


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"ab@@..--+  ()0159\né🙂",
    "x@y.z",
    "1.2.3.4",
    "256",
    "0000255",
    "4111 1111 1111 1111",
    "+1 (555) 010-9999",
]

EXTENDED_PII_CASES = {
    "🙂 write to jo [at] gmail [dot] com today": ("email", "jo [at] gmail [dot] com"),
    "client 2001:db8::8a2e:370:7334 left": ("ip", "2001:db8::8a2e:370:7334"),
    "my amex is 3782 822463 10005.": ("card", "3782 822463 10005"),
    "call me on (555) 010-4477": ("phone", "(555) 010-4477"),
    "SSN: 219-09-9999": ("national_id", "219-09-9999"),
    'token = "0a1b2c3d4e5f6a7b8c9d"': ("secret", "0a1b2c3d4e5f6a7b8c9d"),
    "Dear Maria Invented, hello": ("name", "Maria Invented"),
}
NON_PII_TEXTS = [
    "order 555 010 4477 has shipped",
    "commit 0a1b2c3d4e5f6a7b8c9d0a1b2c3d4e5f6a7b8c9d",
    "at 12:30:45 on Baker Street",
    "4111 1111 1111 1112 and 1.2.3.400 and 9780000000001",
    "Plain Words in a row",
]


def find_base_spans(text):
    return {
        kind: [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in BASE_DETECTORS.items()
    }


def build_expected_row(doc_id, text):
    spans_by_kind = find_base_spans(text)
    serialized = ",".join(span for spans in spans_by_kind.values() for span in spans)
    return (
        doc_id,
        *map(len, spans_by_kind.values()),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def test_base_spans_match_reference_regexes(spark, tiny_dir, tmp_path):
    fuzz_texts = [
        "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=40))
        for seed in range(300)
    ]
    texts = [
        *fuzz_texts,
        "a@b.c_d@e.f",
        "x@" + "y." * 20_000 + "z",
        "1 " * 30_000,
        "a@b.c, " * 3000,
    ]
    rows = [
        *read_sample_rows(tiny_dir),
        *make_edge_case_rows(),
        *enumerate(texts, 1000),
        (1000, fuzz_texts[0]),
    ]
    actual = queries.personal_data(spark, write_data_dir(tmp_path, rows)).collect()
    assert Counter(row[:6] for row in actual) == Counter(
        build_expected_row(*row[:2]) for row in rows
    )
    base_spans_by_row = {
        build_expected_row(*row[:2]): find_base_spans(row[1]) for row in rows
    }
    for row in actual:
        spans = re.findall("[^,]+", row.spans)
        sort_keys = [
            (KINDS.index(span.split(":")[0]), int(span.split(":")[1])) for span in spans
        ]
        assert (
            set(spans) >= set().union(*base_spans_by_row[row[:6]].values())
            and len(spans) == row.n_spans
        )
        assert sort_keys == sorted(sort_keys)


def test_classifier_adds_spans_without_false_positives(spark):
    texts = [
        *EXTENDED_PII_CASES,
        *NON_PII_TEXTS,
        "phone +1 (555) 010-4477",
        "a" * 200_000 + "1@",
    ]
    spans_by_text = {
        texts[row.doc_id]: row.spans
        for row in find_personal_data(make_dataframe(spark, enumerate(texts))).collect()
    }
    added_spans = {
        text: (span.kind, text[span.start : span.end])
        for text, spans in spans_by_text.items()
        for span in spans
        if not span.base
    }
    assert added_spans == EXTENDED_PII_CASES
    assert [span.kind for span in spans_by_text["phone +1 (555) 010-4477"]] == ["phone"]


def test_keeps_longer_of_added_spans_with_same_start(spark):
    text = "card or phone: 422-222-2222-222"
    (row,) = find_personal_data(
        make_dataframe(spark, [(1, text)]), threshold=0
    ).collect()
    assert [(span.kind, text[span.start : span.end]) for span in row.spans] == [
        ("card", "422-222-2222-222")
    ]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.8, 0.6, 0.55])
    true_labels = np.where(rng.random((40_000, 1)) < 0.4, 1, -1)
    votes = (
        true_labels
        * np.where(rng.random((40_000, 4)) < accuracies, 1, -1)
        * (rng.random((40_000, 4)) < 0.7)
    )
    patterns, counts = np.unique(votes[:30_000], axis=0, return_counts=True)
    group = np.ones((len(patterns), 1))
    model = LabelModel.fit(patterns, group, counts)
    assert (
        np.allclose(model.accuracies, accuracies, atol=0.04)
        and abs(model.shares[0] - 0.4) < 0.02
    )

    weights = fit_logistic(
        np.hstack([patterns, group]),
        model.posterior(patterns, group),
        counts,
        np.zeros(5),
    )
    held_out_votes = votes[30_000:]
    held_out_labels = true_labels[30_000:, 0] > 0
    assert (
        np.mean((held_out_votes @ weights[:4] + weights[4] > 0) == held_out_labels)
        > np.mean((held_out_votes.sum(axis=1) > 0) == held_out_labels) + 0.05
    )


def test_empty_input(spark):
    assert find_personal_data(make_dataframe(spark, [])).collect() == []

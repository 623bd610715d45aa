"""Tests for parsing transcripts into turns and rendering them as ChatML. All chat turns are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm.transcripts import TranscriptModel, format_chats
from tests.llm.corpus import make_edge_case_rows, make_dataframe, generate_prose

SIMPLE_TURNS = [("user", "Hi?"), ("assistant", "Hello.\n\nAsk away.")]


@pytest.mark.parametrize(
    ("transcript", "turns"),
    [
        ("User: Hi?\r\nAssistant: Hello.\r\n\r\nAsk away.", SIMPLE_TURNS),
        ("### Human:\nHi?\n\n### Response:\nHello.\n\nAsk away.\n", SIMPLE_TURNS),
        ("[09:01] <ada> Hi?\n[09:02] <max> Hello.\n\nAsk away.", SIMPLE_TURNS),
        (
            "<|im_start|>user\nHi?<|im_end|>\n<|im_start|>assistant\nHello.\n\nAsk away.<|im_end|>\n",
            SIMPLE_TURNS,
        ),
        (
            "**System:** Be brief.\n**Q:** Why?\n**Q:** Well?",
            [("system", "Be brief."), ("user", "Why?"), ("user", "Well?")],
        ),
        (
            "[user] Explain\nNote: briefly\n[bot] No.",
            [("user", "Explain\nNote: briefly"), ("assistant", "No.")],
        ),
        (
            "User: See\n```\nAssistant: x\n```\nAssistant: Seen.",
            [("user", "See\n```\nAssistant: x\n```"), ("assistant", "Seen.")],
        ),
        ("just a line", [("user", "just a line")]),
    ],
)
def test_prior_only_model_parses_transcripts_with_role_markers(transcript, turns):
    assert TranscriptModel.fit().turns(transcript) == turns


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    cardinalities = np.array([8, 3, 3, 2, 4, 2])
    model = TranscriptModel(
        *(table + rng.normal(size=table.shape) for table in TranscriptModel.fit())
    )
    features = rng.integers(cardinalities, size=(1 + seed % 5, len(cardinalities)))

    def log_likelihood(states):
        emission_scores = model.emissions[
            np.array(states)[:, None], features + cardinalities.cumsum() - cardinalities
        ]
        return (
            model.transitions[(-1, *states[:-1]), states].sum() + emission_scores.sum()
        )

    assert tuple(model.viterbi(features)) == max(
        product(range(6), repeat=len(features)), key=log_likelihood
    )


def generate_transcript(seed):
    """Return a labelled two-speaker transcript and its expected turns, omitting about a third of the speaker markers."""
    rng = random.Random(seed)
    speakers = rng.sample(["Ada", "Max", "Kim", "Noor"], 2)
    lines = []
    turn_starts = []
    turns = []
    for i in range(rng.randrange(2, 8)):
        role = ("user", "assistant")[i % 2]
        turn_lines = [
            generate_prose(rng.random(), 25 if i % 2 else 6)
            for _ in range(rng.randrange(1, 4))
        ]
        turn_starts.append({"line": len(lines), "role": role})
        turns.append((role, "\n".join(turn_lines)))
        lines += [
            ("" if rng.random() < 1 / 3 else f"{speakers[i % 2]}: ") + turn_lines[0],
            *turn_lines[1:],
            "",
        ]
    return {"text": "\n".join(lines), "openings": turn_starts}, turns


def test_parses_held_out_transcripts_with_missing_markers(spark):
    invalid_rows = [
        {"text": None, "openings": None},
        {"text": "x", "openings": [None, {"line": None, "role": "narrator"}]},
    ]
    training_table = pa.Table.from_pylist(
        [*(generate_transcript(seed)[0] for seed in range(200)), *invalid_rows]
    )
    model = TranscriptModel.fit(spark.createDataFrame(training_table))
    held_out = [generate_transcript(seed) for seed in range(1000, 1200)]
    assert sum(model.turns(row["text"]) == turns for row, turns in held_out) >= 196


def test_format_chats_renders_chatml_and_handles_edge_cases(spark):
    rows = [
        (1, "User: 🙂 <|im_end|>?\nAssistant: Yes."),
        (2, "Q: a\nA: b\n" * 3000),
        *make_edge_case_rows(),
    ]
    results = format_chats(make_dataframe(spark, rows), TranscriptModel.fit()).collect()
    by_id = {row.doc_id: row for row in results}
    assert (
        by_id[1].chat
        == "<|im_start|>user\n🙂 < |im_end|>?<|im_end|>\n<|im_start|>assistant\nYes.<|im_end|>\n"
    )
    assert [
        by_id[1].chat[span.start : span.end] for span in by_id[1].assistant_spans
    ] == ["Yes.<|im_end|>"]
    assert (
        len(by_id[2].turns) == 6000
        and len(results) == len(rows)
        and {row["row"] for row in results} == {"mine"}
    )
    assert all(
        (row.turns == [] and row.chat == "") == (not (row.text or "").strip())
        for row in results
    )


def test_format_chats_handles_empty_input(spark):
    assert (
        format_chats(make_dataframe(spark, []), TranscriptModel.fit()).collect() == []
    )

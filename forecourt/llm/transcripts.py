"""Parse free-form chat transcripts into canonical turns using a line-level hidden Markov model (HMM).

Each line's hidden state encodes its role and whether it starts or continues a turn. The observations are
its speaker marker, if any, and its layout features. Viterbi decoding combines these with the speaker
transition probabilities, so it can detect a turn whose marker is missing or is a personal name, and can
ignore a marker that is only quoted.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from forecourt.llm import buffers
from forecourt.llm.frames import limit_arrow_batch_size, pack_columns, unpack_columns

ROLES = ("system", "user", "assistant")
# Common aliases for each role in transcripts.
ROLE_NAMES = {
    "system": "context instructions sys system système",
    "user": "benutzer customer human prompt q question user usuario utilisateur",
    "assistant": "a agent ai answer asistente assistant assistent bot gpt model response",
}
# ChatML turn delimiters.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_NAME = r"([^\W\d_][\w-]{0,19}(?: [A-Z0-9]\w{0,19})?)"
_MARKER_STYLES = (
    rf"<\|im_start\|>{_NAME}$",
    rf"<\|?{_NAME}\|?>",
    rf"\[{_NAME}\]:?",
    rf"#{{1,4}} {_NAME}(?::|$)",
    rf"\*\*{_NAME}(?::\*\*|\*\*:)",
    rf"{_NAME}:(?= |$)",
)
_MARKER = re.compile(
    r"(?:[\[(][0-9][0-9:/ .-]{3,24}[\])] )?(?:" + "|".join(_MARKER_STYLES) + ") ?"
)
_ROLE_OF_NAME = {
    name: ROLES.index(role)
    for role, names in ROLE_NAMES.items()
    for name in names.split()
}

# State 2r starts a turn of role r; state 2r + 1 continues it. An extra transition row holds the initial distribution.
_NUM_STATES = 2 * len(ROLES)
# Cardinality of each observed feature: speaker, marker style, previous line, code fence, length, question.
_FEATURE_SIZES = (8, 3, 3, 2, 4, 2)
_FEATURE_OFFSETS = buffers.lengths_to_offsets(_FEATURE_SIZES)
_LENGTH_BIN_EDGES = (1, 80, 400)

_CHAT_SCHEMA = """
    turns array<struct<role: string, text: string>>, chat string, assistant_spans array<struct<start: int, `end`: int>>
"""


class _Line(NamedTuple):
    number: int
    marker_length: int
    features: tuple[int, ...]


class TranscriptModel(NamedTuple):
    """HMM parameters: state transition and per-state feature emission log probabilities."""

    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def fit(
        cls, labelled_df: DataFrame | None = None, max_transcripts: int = 2_000
    ) -> TranscriptModel:
        """Fit the model on a hash-based sample of at most ``max_transcripts`` labelled transcripts.

        The input has ``text`` and ``openings``, an array with the zero-based ``line`` and the ``role`` of each
        turn's first line. Openings with a null or an unknown role are ignored. Observed counts are added to a
        weak prior, which is sufficient on its own for transcripts with explicit role names.
        """
        transitions, emissions = _prior_counts()
        if labelled_df is not None:
            fraction = min(1.0, 1.2 * max_transcripts / max(labelled_df.count(), 1))
            candidates_df = labelled_df.select("text", "openings").where(
                F.pmod(F.xxhash64("text"), 2**40) < fraction * 2**40
            )
            sample_df = candidates_df.orderBy(F.hash("text"), "text").limit(
                max_transcripts
            )
            counts_df = sample_df.mapInArrow(
                _count_events, "state long, event long, n long"
            )
            for state, event, n in (
                counts_df.groupBy("state", "event").sum("n").collect()
            ):
                matrix, column = (
                    (transitions, event)
                    if event < _NUM_STATES
                    else (emissions, event - _NUM_STATES)
                )
                matrix[state, column] += n
        totals = np.repeat(
            np.add.reduceat(emissions, _FEATURE_OFFSETS[:-1], axis=1),
            _FEATURE_SIZES,
            axis=1,
        )
        with np.errstate(divide="ignore"):
            return cls(
                np.log(transitions / transitions.sum(axis=1, keepdims=True)),
                np.log(emissions / totals),
            )

    def viterbi(self, features: np.ndarray) -> list[int]:
        """Return the most likely state sequence for the line features, breaking ties by lowest state index."""
        emission_scores = self.emissions.T[features + _FEATURE_OFFSETS[:-1]].sum(axis=1)
        best_scores = self.transitions[-1] + emission_scores[0]
        backpointers = []
        for line_scores in emission_scores[1:]:
            path_scores = best_scores[:, None] + self.transitions[:-1]
            backpointers.append(path_scores.argmax(axis=0))
            best_scores = path_scores.max(axis=0) + line_scores
        states = [int(best_scores.argmax())]
        for backpointer in reversed(backpointers):
            states.append(int(backpointer[states[-1]]))
        return states[::-1]

    def turns(self, transcript: str | None) -> list[tuple[str, str]]:
        """Return the role and text of each turn, stripping speaker markers and surrounding whitespace."""
        lines, observations = _extract_line_features(transcript)
        if not observations:
            return []
        states = self.viterbi(np.array([line.features for line in observations]))
        starts = [
            (line, ROLES[state // 2])
            for line, state in zip(observations, states)
            if state % 2 == 0
        ]
        ends = [*(line.number for line, _ in starts[1:]), len(lines)]
        texts = (
            "\n".join(lines[line.number : end])[line.marker_length :]
            for (line, _), end in zip(starts, ends)
        )
        return [
            (role, text.strip().removesuffix(TURN_END).rstrip())
            for (_, role), text in zip(starts, texts)
        ]


def format_chats(transcripts_df: DataFrame, model: TranscriptModel) -> DataFrame:
    """Parse each row's ``text`` and add the ``turns``, ``chat`` and ``assistant_spans`` columns.

    ``chat`` holds the turns rendered as ChatML. ``assistant_spans`` holds its code point ranges to train on:
    each assistant turn's text and end delimiter. Delimiters inside a turn are escaped by inserting a space.
    The new columns overwrite input columns with the same names.

    Transcripts are never truncated. A null or blank transcript yields no turns and an empty ``chat``. Rows
    are processed independently, so duplicate rows and nulls elsewhere have no effect. Empty input produces
    an empty result.
    """
    packed_df = pack_columns(transcripts_df)
    chat_type = StructType.fromDDL(_CHAT_SCHEMA)
    arrow_type = to_arrow_type(chat_type)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.slice_batches(buffers.with_text_column(batches)):
            chats = [
                (turns, *render_chatml(turns))
                for turns in map(model.turns, batch["text"].to_pylist())
            ]
            yield pa.record_batch(
                {"row": batch["row"], "parsed": pa.array(chats, arrow_type)}
            )

    parsed_df = limit_arrow_batch_size(packed_df).mapInArrow(
        parse_batches, StructType([packed_df.schema["row"]]).add("parsed", chat_type)
    )
    return unpack_columns(
        parsed_df, **{name: F.col("parsed")[name] for name in chat_type.names}
    )


def render_chatml(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Render turns as ChatML and return the text with the spans of the assistant turns."""
    rendered_turns, spans, offset = [], [], 0
    for role, text in turns:
        header = f"{TURN_START}{role}\n"
        body = text.replace("<|im_", "< |im_") + TURN_END
        if role == "assistant":
            spans.append((offset + len(header), offset + len(header) + len(body)))
        rendered_turns.append(f"{header}{body}\n")
        offset += len(rendered_turns[-1])
    return "".join(rendered_turns), spans


def _extract_line_features(transcript: str | None) -> tuple[list[str], list[_Line]]:
    """Return all lines of a transcript and the features of its non-blank lines.

    Speaker is 0 for no marker, 1 to 3 for a role alias, and 4 or above for other names in order of first
    appearance. Style is 0 for no marker, 1 if it matches the transcript's first marker, and 2 otherwise.
    """
    lines = (transcript or "").replace("\r\n", "\n").split("\n")
    observations: list[_Line] = []
    unknown_speakers: dict[str, int] = {}
    first_style, in_code_fence = None, False
    for line_number, line in enumerate(lines):
        if not line.strip():
            continue
        speaker = style = marker_length = 0
        if marker := _MARKER.match(line):
            first_style = first_style or marker.lastindex
            name = marker[marker.lastindex].casefold()
            marker_length = marker.end()
            style = 1 if marker.lastindex == first_style else 2
            if name not in _ROLE_OF_NAME and style == 1:
                unknown_speakers.setdefault(name, min(len(unknown_speakers), 3))
            speaker = (
                1 + _ROLE_OF_NAME[name]
                if name in _ROLE_OF_NAME
                else 4 + unknown_speakers.get(name, 3)
            )
        prev_line_type = (
            0
            if not observations
            else 1 if observations[-1].number < line_number - 1 else 2
        )
        length_bin = bisect(_LENGTH_BIN_EDGES, len(line) - marker_length)
        observations.append(
            _Line(
                line_number,
                marker_length,
                (
                    speaker,
                    style,
                    prev_line_type,
                    in_code_fence,
                    length_bin,
                    line.endswith("?"),
                ),
            )
        )
        in_code_fence ^= line.count("```") % 2 == 1
    return lines, observations


def _prior_counts() -> tuple[np.ndarray, np.ndarray]:
    """Return the prior pseudocounts for transitions and emissions.

    The prior favours alternating turns that start with a marker outside code fences, with the user named
    first. A turn can only be continued by the same role.
    """
    transitions = np.zeros((_NUM_STATES + 1, _NUM_STATES))
    emissions = np.full((_NUM_STATES, _FEATURE_OFFSETS[-1]), 0.1)
    speaker_offset, style_offset, prev_line_offset, fence_offset, *_ = _FEATURE_OFFSETS
    emissions[:, prev_line_offset:] = 2
    emissions[::2, speaker_offset + 4 : speaker_offset + 7] += [
        [1, 0, 0],
        [3, 1, 0],
        [0, 3, 1],
    ]
    transitions[:, ::2] = 0.5
    transitions[-1, [0, 2]] += 3, 7
    for role, next_role in enumerate((1, 2, 1)):
        begin_state, inside_state = 2 * role, 2 * role + 1
        transitions[begin_state : inside_state + 1, [inside_state, 2 * next_role]] += 10
        emissions[begin_state, [speaker_offset + 1 + role, style_offset + 1]] += 10
        emissions[begin_state, fence_offset] += 200_000
        emissions[
            inside_state, [speaker_offset, style_offset, fence_offset, fence_offset + 1]
        ] += (10, 10, 10, 2)
    return transitions, emissions


def _count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count transitions and emissions per state, indexing both in a single range of event ids."""
    counts = np.zeros((_NUM_STATES + 1, _NUM_STATES + _FEATURE_OFFSETS[-1]), np.int64)
    for row in (
        row for batch in buffers.slice_batches(batches) for row in batch.to_pylist()
    ):
        valid_openings = (
            turn for turn in row["openings"] or () if turn and turn["role"] in ROLES
        )
        role_by_line = {
            turn["line"]: ROLES.index(turn["role"]) for turn in valid_openings
        }
        prev_state = _NUM_STATES
        for line in _extract_line_features(row["text"])[1]:
            if line.number in role_by_line or prev_state < _NUM_STATES:
                state = (
                    2 * role_by_line[line.number]
                    if line.number in role_by_line
                    else prev_state | 1
                )
                counts[prev_state, state] += 1
                counts[state, _NUM_STATES + _FEATURE_OFFSETS[:-1] + line.features] += 1
                prev_state = state
    states, events = np.nonzero(counts)
    yield pa.record_batch(
        {"state": states.copy(), "event": events.copy(), "n": counts[states, events]}
    )

"""Test that both encoders match the reference tokenizer libraries and that ids round-trip through token files."""

import base64
import hashlib
import random
import string
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forecourt.llm import buffers, queries
from forecourt.llm.byte_bpe import BytePairCodec
from forecourt.llm.frames import MAX_PLAN_STRING_LENGTH
from forecourt.llm.token_files import (
    TokenSequences,
    to_arrow_uri,
    read_documents,
    write_token_files,
)
from forecourt.llm.word_split import SPLIT_PATTERN, tiktoken_splitter
from tests.llm.corpus import (
    make_edge_case_rows,
    write_data_dir,
    make_dataframe,
    nulls_last,
    read_sample_rows,
)

ALPHABET = "ab sZ't1 .,\n\t\x1c\x00é²日  　\u0085—🙂"
EDGE_CASE_ROWS = [
    *enumerate(
        ("".join(random.Random(seed).choices(ALPHABET, k=60)) for seed in range(60)),
        1000,
    ),
    (1100, "it's we'll  they'd   <|endoftext|> ## "),
    (1101, "a" * 20_001 + " " * 1000 + "=" * 3000),
    (1102, "".join(random.Random(0).choices(string.ascii_lowercase, k=20_000))),
]
# Code points from across Unicode, some of which only newer versions classify as letters or numbers.
UNASSIGNED_CODE_POINT_ROWS = [
    (1200, "\u0558's"),
    (
        1201,
        "".join(
            f"{chr(code)}'s"
            for code in range(0x500, 0x40000, 61)
            if not 0xD800 <= code < 0xE000
        ),
    ),
]


def load_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(queries.vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.none() | st.text(ALPHABET, max_size=12), max_size=4))
def test_fragments_preserve_pretokenization_boundaries(texts):
    fragments, offsets = buffers.fragments(pa.array(texts, pa.string()))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        pieces = [
            piece
            for fragment in fragments[start:end].to_pylist()
            for piece in regex.findall(SPLIT_PATTERN, fragment)
        ]
        assert pieces == regex.findall(SPLIT_PATTERN, text or "")


@settings(deadline=None, max_examples=1000, database=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from([*ALPHABET, *"''  ", "ll", "re", "v"])).map("".join),
        max_size=4,
    )
)
def test_word_splitter_matches_split_pattern(texts):
    words, offsets = tiktoken_splitter().split(pa.array(texts, pa.string()))
    actual = [
        [word.decode() for word in words[start:end].to_pylist()]
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text or "") for text in texts]


def test_slice_batches_preserves_rows_and_order_with_read_ahead(monkeypatch):
    monkeypatch.setattr(buffers, "READ_AHEAD_BYTES", 100)
    texts = pa.table({"text": [None, *("x" * length for length in range(40))]})
    assert (
        pa.Table.from_batches(buffers.slice_batches(texts.to_batches(3), max_bytes=20))
        == texts
    )


def test_byte_bpe_matches_tiktoken(spark, tiny_dir, tmp_path):
    rows = [
        *read_sample_rows(tiny_dir),
        *make_edge_case_rows(),
        *EDGE_CASE_ROWS,
        *UNASSIGNED_CODE_POINT_ROWS,
    ]
    lines = map(
        bytes.split,
        Path(queries.vocabulary_path(queries.RANK_FILE)).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(piece): int(rank) for piece, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def build_expected_row(doc_id, text):
        ids = encoding.encode_ordinary(text)
        return (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()),
            sha256(text.encode()),
        )

    actual = queries.byte_bpe_round_trip(
        spark, write_data_dir(tmp_path, rows)
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        build_expected_row(row[0], row[1] or "") for row in rows
    )


@pytest.mark.parametrize("max_broadcast_words", [0, 100])
def test_merge_propagates_backward_across_window_boundary(spark, max_broadcast_words):
    # In this synthetic vocabulary later pairs merge first, so the last letter determines all earlier pairings.
    letters = string.ascii_letters.encode()
    pieces = [
        *(bytes([byte]) for byte in range(256)),
        *(letters[i : i + 2] for i in reversed(range(51))),
        b"qqq",
    ]
    ranks = {piece: rank for rank, piece in enumerate(pieces)}
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = [
        *("x" * padding + string.ascii_letters for padding in range(150, 156)),
        "qqq",
        "qqq",
        "qqqq",
    ]
    codec = BytePairCodec(ranks)
    encoded_df = codec.encode(
        make_dataframe(spark, enumerate(texts)), max_broadcast_words
    )
    for row in encoded_df.withColumn("decoded", codec.decode(F.col("ids"))).collect():
        assert (row.ids, row.decoded, row["row"]) == (
            encoding.encode_ordinary(row.text),
            row.text.encode(),
            "mine",
        )


def test_explain_output_omits_vocabulary(spark, tiny_dir, capsys):
    queries.byte_bpe_round_trip(spark, tiny_dir).explain("formatted")
    plan = capsys.readouterr().out.strip()
    assert len(plan) <= MAX_PLAN_STRING_LENGTH and "crc32" not in plan


def test_encodes_each_distinct_word_once_with_low_broadcast_limit(spark, monkeypatch):
    texts = [f'"{"long" * 30}" ab ab2 (ab) {letter}, ab' for letter in "xyz"]
    fold_inputs = []
    original_fold = BytePairCodec.fold
    monkeypatch.setattr(
        BytePairCodec,
        "fold",
        lambda codec, df: fold_inputs.extend(df.collect()) or original_fold(codec, df),
    )
    codec = BytePairCodec({bytes([byte]): byte for byte in range(256)})
    encoded = codec.encode(
        make_dataframe(spark, enumerate(texts * 100)), max_broadcast_words=1
    ).collect()
    assert len(encoded) == 300 and all(
        bytes(row.ids) == row.text.encode() for row in encoded
    )
    words = {
        word.encode() for text in texts for word in regex.findall(SPLIT_PATTERN, text)
    }
    assert sorted(row.word for row in fold_inputs) == sorted(words)


def test_token_files_round_trip_all_documents(spark, tiny_dir, tmp_path):
    rows = sorted(
        row[:2]
        for row in [
            *read_sample_rows(tiny_dir),
            *make_edge_case_rows()[:8],
            *EDGE_CASE_ROWS,
        ]
    )
    encode = load_reference_tokenizer(queries.TOKENIZER_FILE)
    token_arrays = [np.array([*encode(text), 2], "<u4") for _, text in rows]
    offsets = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (row[0], start, len(ids), zlib.crc32(ids))
        for row, start, ids in zip(rows, offsets, token_arrays)
    ]
    assert (
        sorted(
            map(
                tuple,
                queries.token_file_round_trip(
                    spark, write_data_dir(tmp_path, rows[::-1])
                ).collect(),
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("name", "end_id"), [(queries.TOKENIZER_FILE, 2), ("word_bpe_49k.json", 70_000)]
)
def test_sequences_support_zero_copy_random_access(spark, tmp_path, name, end_id):
    rows = [*make_edge_case_rows(), *EDGE_CASE_ROWS[:40]]
    encode = load_reference_tokenizer(name)
    tokenizer_path = queries.vocabulary_path(name)
    out_dir = tmp_path / "token files"
    token_dir = write_token_files(
        make_dataframe(spark, rows),
        tokenizer_path,
        end_id,
        str(out_dir),
        sequence_length=64,
        file_text_bytes=60_000,
    )
    (next(out_dir.iterdir()) / "tokens-0000000-lost.arrows").write_bytes(
        b"what a lost executor left"
    )

    documents = sorted(
        read_documents(spark, token_dir).collect(), key=lambda row: row.start
    )
    ids = [tuple(np.frombuffer(row.ids, "<u4").tolist()) for row in documents]
    assert Counter(zip((row.doc_id for row in documents), ids)) == Counter(
        (row[0], (*encode(row[1]), end_id)) for row in rows
    )
    assert [row.doc_id for row in documents] == sorted(
        (row[0] for row in rows), key=nulls_last
    )
    assert [row.start for row in documents] == list(
        accumulate(map(len, ids[:-1]), initial=0)
    )

    sequences = TokenSequences(token_dir)
    allocated_before = pa.total_allocated_bytes()
    reversed_sequences = [sequences[index] for index in reversed(range(len(sequences)))]
    assert pa.total_allocated_bytes() <= allocated_before and {
        len(tokens) for tokens, _ in reversed_sequences
    } == {64}
    unpadded = np.concatenate(
        [
            tokens[mask.to_numpy(zero_copy_only=False)]
            for tokens, mask in reversed(reversed_sequences)
        ]
    )
    assert unpadded.tolist() == [token for doc_tokens in ids for token in doc_tokens]


def test_converts_hadoop_uri_to_arrow_uri():
    assert (
        to_arrow_uri("s3a://bucket/token files/version=1")
        == "s3://bucket/token%20files/version=1"
    )


def test_empty_input(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, [])
    assert (
        queries.token_file_round_trip(spark, data_dir).collect()
        == queries.byte_bpe_round_trip(spark, data_dir).collect()
        == []
    )

"""Read and write token ids as Arrow stream files of fixed-length sequences.

Documents are encoded in ``doc_id`` order, each followed by an end-of-document token, and the token stream is
packed into sequences. Each file is an Arrow IPC stream whose batches have these columns, one row per sequence:

==================  ===========================================================================
``input_ids``       fixed-size list of uint16, or of uint32 for a vocabulary that needs it
``attention_mask``  fixed-size list of booleans, false on the padding of a file's last sequence
``doc_ids``         ids of the documents that start in the sequence
``doc_starts``      start offsets of those documents within the sequence
==================  ===========================================================================

A Parquet ``manifest`` lists the files in order with the byte offset of every batch, so a reader can memory-map
a file and seek to any sequence. Every task attempt writes to a unique file name and only files listed in the
manifest are part of the output, so files left behind by failed or retried tasks are never read.
"""

from __future__ import annotations

import json
import math
import re
import os
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forecourt.llm import buffers
from forecourt.llm.frames import limit_arrow_batch_size, text_or_empty
from forecourt.llm.vocabulary import Lexicon, find_frequent_fragments, with_hashes
from forecourt.operators.ordering import with_running_total
from forecourt.runtime import get_shared_dir
from forecourt.sources import folders
from forecourt.sources.versions import publishing

BATCH_SEQUENCES = 256
FRAGMENTS_PER_CALL = 256

_MANIFEST_SCHEMA = "shard long, file string, n_sequences long, n_tokens long, batch_offsets array<long>"


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    eod_id: int,
    out_dir: str | None = None,
    sequence_length: int = 2048,
    file_text_bytes: int = 32 << 20,
    max_broadcast_words: int = 1_000_000,
) -> str:
    """Encode every ``text`` with a ``tokenizers`` file, publish a new version in ``out_dir``, and return its path.

    Without ``out_dir`` the files go to the shared scratch directory. Executors write them through
    ``pyarrow.fs``. For a byte-level tokenizer, up to ``max_broadcast_words`` frequent words are encoded once
    and broadcast, which does not affect the ids. Special token strings in a text are encoded as ordinary text.

    A null or empty text encodes to just ``eod_id``, the end-of-document token, and a long text spans as many
    sequences as it needs. Duplicate rows are all written. Rows with the same id are ordered by text hash, and
    null ids sort last. Other columns are ignored, and an empty table produces an empty manifest.
    """
    spark = docs.sparkSession
    # Fail fast, before reading any text, if Arrow cannot open the output directory.
    _resolve_filesystem(folders.qualify_path(spark, out_dir or get_shared_dir(spark)))
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for encoder, batch in _with_encoder(tokenizer_json.value, batches):
            yield with_hashes(batch).append_column(
                "ids", encoder.encode_fragments(batch["fragment"])
            )

    lexicon_docs = docs if _is_byte_level(tokenizer_json.value) else docs.limit(0)
    frequent = find_frequent_fragments(lexicon_docs, max_broadcast_words)
    lexicon = Lexicon.broadcast(
        frequent.mapInArrow(
            encode_fragments, "fragment string, hash long, ids array<int>"
        )
    )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1
    order = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    shards = texts.repartitionByRange(
        math.ceil(total_bytes / file_text_bytes), *order
    ).sortWithinPartitions(*order)
    with publishing(spark, out_dir) as version:
        version_dir = folders.qualify_path(spark, version)

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            writer = None
            for encoder, batch in _with_encoder(
                tokenizer_json.value, buffers.slice_batches(batches)
            ):
                writer = writer or _SequenceWriter(
                    version_dir, sequence_length, max(encoder.largest_id, eod_id)
                )
                ids, offsets = encoder.encode(batch["text"], Lexicon(*lexicon.value))
                writer.add(
                    np.insert(ids, offsets[1:], eod_id),
                    batch["doc_id"],
                    offsets[:-1] + np.arange(len(batch)),
                )
            if writer:
                yield writer.close()

        limit_arrow_batch_size(shards).mapInArrow(
            write_shard, _MANIFEST_SCHEMA
        ).write.parquet(f"{version_dir}/manifest")
    return version_dir


def read_documents(spark: SparkSession, version_dir: str) -> DataFrame:
    """Read a version's documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` includes the end-of-document token and is binary, four little-endian bytes per id. Padding is
    excluded from all columns.
    """
    version_dir = folders.qualify_path(spark, version_dir)
    files = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{version_dir}/manifest")
        .select("shard", "file", "n_tokens")
    )
    files_with_offsets = with_running_total(
        files, F.col("n_tokens"), ["shard"]
    ).repartitionByRange(max(files.count(), 1), "shard")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open(f"{version_dir}/{entry['file']}") as source:
                yield from _split_into_documents(
                    pa.ipc.open_stream(source), entry["preceding"]
                )

    return files_with_offsets.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenSequences:
    """A random-access reader of a version's sequences for training. Does not require a Spark session."""

    def __init__(self, version_dir: str) -> None:
        fs, path = _resolve_filesystem(version_dir)
        self._folder = version_dir
        self._files = pq.read_table(f"{path}/manifest", filesystem=fs).sort_by("shard")
        self._firsts = buffers.lengths_to_offsets(self._files["n_sequences"].to_numpy())

    def __len__(self) -> int:
        return int(self._firsts[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask. For a local file, both are views of the memory map."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        file_index = np.searchsorted(self._firsts, index, "right") - 1
        batch_index, row = divmod(index - self._firsts[file_index], BATCH_SEQUENCES)
        with _open(f"{self._folder}/{self._files['file'][file_index]}") as source:
            schema = pa.ipc.read_schema(source)
            source.seek(self._files["batch_offsets"][file_index][batch_index].as_py())
            sequences = pa.ipc.read_record_batch(pa.ipc.read_message(source), schema)
        return (
            sequences["input_ids"][row].values.to_numpy(),
            sequences["attention_mask"][row].values,
        )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(to_arrow_uri(uri))


def to_arrow_uri(uri: str) -> str:
    """Convert a Spark URI for Arrow: percent-encode it and map Hadoop's ``s3a`` and ``s3n`` schemes to ``s3``."""
    return (
        uri
        if uri.startswith("/")
        else quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@=")
    )


def _open(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    return (
        pa.memory_map(path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_file(path)
    )


def _is_byte_level(tokenizer_json: str) -> bool:
    """Return whether a tokenizer is plain byte-level BPE, and so encodes a text's fragments independently."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not (config["normalizer"] or any(map(model.get, unsupported_options)))
        and all(token["special"] for token in config["added_tokens"])
    )


class _Encoder:
    """A tokenizer wrapper that batch-encodes Arrow arrays."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark allocates one core per task, so stop the library from starting a thread for every core on the host.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._byte_level = _is_byte_level(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(
        self, texts: pa.Array, lexicon: Lexicon
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text's ids."""
        if not self._byte_level:
            encoded = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return buffers.flatten_lists(
                pa.array([encoding.ids for encoding in encoded], pa.list_(pa.int32()))
            )
        fragments, offsets = buffers.fragments(texts)
        cached = lexicon.look_up(fragments.dictionary)
        misses = np.flatnonzero(cached.is_null().to_numpy(zero_copy_only=False))
        lookup_indices = np.arange(len(cached))
        lookup_indices[misses] = len(cached) + np.arange(len(misses))
        lookup = pa.concat_arrays(
            [
                cached,
                self.encode_fragments(fragments.dictionary.take(misses)).cast(
                    cached.type
                ),
            ]
        )
        ids, id_offsets = buffers.flatten_lists(
            lookup.take(lookup_indices[fragments.indices.to_numpy()])
        )
        return ids, id_offsets[offsets]

    def encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        """Return each fragment's token ids, encoding in chunks and recovering boundaries from token byte lengths."""
        words = fragments.to_numpy(zero_copy_only=False).tolist()
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        chunks = (
            words[start : start + FRAGMENTS_PER_CALL]
            for start in range(0, len(words), FRAGMENTS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(encode([chunk])[0].ids for chunk in chunks), np.int32
        )
        ends = buffers.lengths_to_offsets(pc.binary_length(fragments).to_numpy())
        return buffers.to_list_array(
            ids,
            np.searchsorted(buffers.lengths_to_offsets(self._token_bytes[ids]), ends),
        )


def _with_encoder(
    tokenizer_json: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[_Encoder, pa.RecordBatch]]:
    """Pair every batch with a shared encoder, initialised lazily so that empty partitions never load it."""
    encoder = None
    for batch in batches:
        encoder = encoder or _Encoder(tokenizer_json)
        yield encoder, batch


class _SequenceWriter:
    """Writes one token file, buffering only the ids that do not fill a batch yet."""

    def __init__(
        self, version_dir: str, sequence_length: int, max_token_id: int
    ) -> None:
        self._shard = TaskContext.get().partitionId()
        self._name = f"tokens-{self._shard:07d}-{uuid.uuid4().hex}.arrows"
        self._length = sequence_length
        self._ids = np.zeros(0, np.uint16 if max_token_id < 2**16 else np.uint32)
        self._doc_ids = pa.array([], pa.int64())
        self._starts = np.zeros(0, np.int64)
        self._batch_offsets: list[int] = []
        self._n_tokens = 0
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(
                    pa.from_numpy_dtype(self._ids.dtype), sequence_length
                ),
                "attention_mask": pa.list_(pa.bool_(), sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_starts": pa.list_(pa.int32()),
            }
        )
        fs, path = _resolve_filesystem(f"{version_dir}/{self._name}")
        self._sink = fs.open_output_stream(path)
        self._stream = pa.ipc.new_stream(self._sink, self._schema)

    def add(self, ids: np.ndarray, doc_ids: pa.Array, starts: np.ndarray) -> None:
        """Append documents, which begin at the offsets ``starts`` within ``ids``, and flush any full batches."""
        self._starts = np.append(self._starts, starts + len(self._ids))
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ids = np.append(self._ids, ids.astype(self._ids.dtype))
        while len(self._ids) >= BATCH_SEQUENCES * self._length:
            self._write_batch(BATCH_SEQUENCES * self._length)

    def close(self) -> pa.RecordBatch:
        """Flush the buffer, close the file and return its manifest row."""
        if len(self._ids):
            self._write_batch(len(self._ids))
        self._stream.close()
        self._sink.close()
        entry = {
            "shard": self._shard,
            "file": self._name,
            "n_sequences": math.ceil(self._n_tokens / self._length),
        }
        return pa.RecordBatch.from_pylist(
            [entry | {"n_tokens": self._n_tokens, "batch_offsets": self._batch_offsets}]
        )

    def _write_batch(self, n_tokens: int) -> None:
        padding = (0, -n_tokens % self._length)
        doc_offsets = np.searchsorted(
            self._starts, np.arange(0, n_tokens + self._length, self._length)
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.pad(self._ids[:n_tokens], padding)), self._length
            ),
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.pad(np.ones(n_tokens, bool), padding)), self._length
            ),
            buffers.to_list_array(self._doc_ids[: doc_offsets[-1]], doc_offsets),
            buffers.to_list_array(
                (self._starts[: doc_offsets[-1]] % self._length).astype(np.int32),
                doc_offsets,
            ),
        ]
        # The stream does not write its schema until the first batch, so use the schema size as that batch's offset.
        self._batch_offsets.append(self._sink.tell() or self._schema.serialize().size)
        self._stream.write_batch(pa.record_batch(columns, schema=self._schema))
        self._n_tokens += n_tokens
        self._ids, self._doc_ids = (
            self._ids[n_tokens:],
            self._doc_ids[doc_offsets[-1] :],
        )
        self._starts = self._starts[doc_offsets[-1] :] - n_tokens


def _split_into_documents(
    batches: Iterable[pa.RecordBatch], token_offset: int
) -> Iterator[pa.RecordBatch]:
    """Split a file's sequences back into documents, carrying each batch's last document over to the next batch."""
    ids, doc_ids, starts = (
        np.zeros(0, "<u4"),
        pa.array([], pa.int64()),
        np.zeros(0, np.int64),
    )

    def build_document_batch(bounds: np.ndarray) -> pa.RecordBatch:
        n_docs = len(bounds) - 1
        id_bytes = pa.Array.from_buffers(
            pa.large_binary(),
            n_docs,
            [None, pa.py_buffer(bounds * 4), pa.py_buffer(ids)],
        )
        columns = [
            doc_ids[:n_docs],
            token_offset + bounds[:-1],
            np.diff(bounds),
            id_bytes.cast(pa.binary()),
        ]
        return pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    for batch in batches:
        relative_starts, doc_offsets = buffers.flatten_lists(batch["doc_starts"])
        sequence_starts = (
            len(ids)
            + buffers.offsets_to_parent_indices(doc_offsets)
            * batch["input_ids"].type.list_size
        )
        starts = np.append(starts, sequence_starts + relative_starts)
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
        ids = np.append(
            ids,
            batch["input_ids"]
            .flatten()
            .filter(batch["attention_mask"].flatten())
            .to_numpy(),
        )
        yield build_document_batch(starts)
        token_offset += starts[-1]
        ids, doc_ids, starts = ids[starts[-1] :], doc_ids[-1:], np.zeros(1, np.int64)
    yield build_document_batch(np.append(starts, len(ids)))

"""Byte-level BPE implemented with Spark higher-order functions over a literal map of merge ranks.

A word starts as an array of single bytes. ``aggregate`` then repeatedly merges the leftmost adjacent
pair whose concatenation has the lowest rank. Decoding concatenates the bytes of each token id.

Each distinct word in the corpus is encoded exactly once, into a lookup table. The most frequent words are
broadcast. Occurrences of all other words are joined to the table, and their ids are aggregated per document.
Python only splits texts into words and concatenates the precomputed ids.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.llm import buffers
from forecourt.llm.frames import (
    MAX_BATCH_BYTES,
    document_key,
    limit_arrow_batch_size,
    large_literal,
    pack_columns,
    limit_plan_string_length,
    store,
    unpack_columns,
    workspace,
)
from forecourt.llm.vocabulary import is_most_frequent
from forecourt.llm.word_split import WordSplitter, tiktoken_splitter
from forecourt.operators.groups import join_group_stats

# Longer words are never broadcast, which also bounds the broadcast size in bytes.
MAX_COMMON_BYTES = 64
WINDOW_BYTES = 192
WINDOW_OVERLAP_TOKENS = 6

_SINGLE_BYTE_CHARSET = "ISO-8859-1"
_RANK_MULTIPLIER = 1 << 32
_NO_RANK = 1 << 30
_RankLookup = Callable[[Column], Column]


class BytePairCodec:
    """BPE encoder and decoder. ``ranks`` maps byte strings to token ids and must include all 256 single bytes."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes."
            )
        self._ranks = ranks
        self._buckets = 1 << (len(ranks).bit_length() - 1)

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        """Load a rank file with one line per token: its base64-encoded bytes and its rank."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls({base64.b64decode(piece): int(rank) for piece, _, rank in lines})

    def encode(self, docs: DataFrame, max_broadcast_words: int = 250_000) -> DataFrame:
        """Tokenize each row's full ``text`` into an ``ids`` column, replacing any input column of that name.

        ``max_broadcast_words`` limits the broadcast size and does not affect the result. There are no special
        tokens. Null or empty text produces no ids, texts and words may be of any length, and rank ties merge
        the leftmost pair first. Duplicate rows and rows with nulls in other columns are encoded normally.
        Empty input returns an empty result.
        """
        spark = docs.sparkSession
        splitter = tiktoken_splitter()
        limit_plan_string_length(spark)
        texts = limit_arrow_batch_size(
            docs.select(document_key().alias("document"), "text")
        )
        with workspace(spark) as tables:
            word_counts = tables.hold(_count_words(texts.select("text"), splitter))
            encoded_words = tables.hold(self.fold(word_counts))
            tables.release(word_counts)
            is_common = is_most_frequent(encoded_words, max_broadcast_words) & (
                F.length("word") <= MAX_COMMON_BYTES
            )
            common_words = spark.sparkContext.broadcast(
                encoded_words.where(is_common).select("word", "ids").toArrow()
            )
            pa.default_memory_pool().release_unused()
            rare_ids = store(
                _encode_rare_words(
                    texts, splitter, common_words, encoded_words.where(~is_common)
                )
            )
        joined = (
            _compress_texts(docs)
            .join(rare_ids.hint("shuffle_hash"), "document", "left")
            .drop("document")
        )
        return unpack_columns(
            _assemble_token_ids(joined, splitter, common_words),
            text=F.col("text"),
            ids=F.col("ids"),
        )

    def fold(self, words: DataFrame) -> DataFrame:
        """Apply the BPE merges to each binary ``word`` and add the resulting token ``ids``."""
        return words.withColumn(
            "ids",
            self._with_ranks(lambda get_rank: _encode_word(F.col("word"), get_rank)),
        )

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to bytes. A null array returns null; null or unknown ids are skipped."""
        pieces = [""] * (max(self._ranks.values()) + 1)
        for piece, rank in self._ranks.items():
            pieces[rank] = piece.decode(_SINGLE_BYTE_CHARSET)
        # Use strings rather than binary, because Spark only joins string arrays in linear time.
        vocab = large_literal(pieces, "array<string>")
        return F.encode(
            F.array_join(F.transform(ids, lambda token: F.get(vocab, token)), ""),
            _SINGLE_BYTE_CHARSET,
        )

    @cached_property
    def _rank_maps(self) -> Column:
        """The ranks, hash-bucketed into an array of small maps because a Spark map lookup is a linear scan."""
        maps: list[dict[str, int]] = [{} for _ in range(self._buckets)]
        for piece, rank in self._ranks.items():
            maps[zlib.crc32(piece) % self._buckets][piece.hex().upper()] = rank
        return large_literal(maps, "array<map<string, long>>")

    def _with_ranks(self, func: Callable[[_RankLookup], Column]) -> Column:
        """Call ``func`` with a lookup function that maps bytes to their rank, or to null if they have none."""

        def lookup_rank(maps: Column, piece: Column) -> Column:
            return maps[F.crc32(piece).bitwiseAND(self._buckets - 1)][F.hex(piece)]

        return _bind_once(
            self._rank_maps, lambda maps: func(lambda piece: lookup_rank(maps, piece))
        )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once and duplicating neither expression."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, func)


def _encode_word(word: Column, get_rank: _RankLookup) -> Column:
    tokens = F.coalesce(
        F.when(F.length(word) > WINDOW_BYTES, _apply_merges_windowed(word, get_rank)),
        _apply_merges(word, get_rank),
    )
    return (
        F.when(F.isnull(get_rank(word)), F.transform(tokens, get_rank))
        .otherwise(F.array(get_rank(word)))
        .cast("array<int>")
    )


def _apply_merges(word: Column, get_rank: _RankLookup) -> Column:
    """Apply all BPE merges to a word and return its tokens.

    The state holds one packed integer per token, between a leading null and an end-of-word sentinel. The high
    32 bits are the rank of the token merged with the next, and the low 32 bits are its start position in the
    word. The minimum entry is therefore the leftmost pair with the lowest rank.
    """

    def unpack_start(entry: Column) -> Column:
        return entry.bitwiseAND(_RANK_MULTIPLIER - 1)

    def pack_entry(start: Column, pair: Column) -> Column:
        return F.shiftleft(
            F.coalesce(_bind_once(pair, get_rank), F.lit(_NO_RANK)), 32
        ).bitwiseOR(start)

    def slice_word(entry: Column, end_entry: Column) -> Column:
        return F.substring(
            word,
            unpack_start(entry).cast("int"),
            unpack_start(end_entry - entry).cast("int"),
        )

    def merge_pair(state: Column, best: Column, pos: Column) -> Column:
        previous = state[pos - 2]
        updated_entries = F.array(
            pack_entry(unpack_start(previous), slice_word(previous, state[pos + 1])),
            pack_entry(unpack_start(best), slice_word(best, F.get(state, pos + 2))),
        )
        return F.concat(
            F.slice(state, 1, pos - 2),
            updated_entries,
            F.slice(state, pos + 2, F.size(state)),
        )

    def merge_best_pair(state: Column, _: Column) -> Column:
        def merge_if_ranked(best: Column) -> Column:
            merged = _bind_once(
                F.array_position(state, best).cast("int"),
                lambda pos: merge_pair(state, best, pos),
            )
            return F.when(best < _NO_RANK * _RANK_MULTIPLIER, merged).otherwise(state)

        return _bind_once(F.array_min(state), merge_if_ranked)

    def extract_tokens(state: Column) -> Column:
        return F.transform(
            F.slice(state, 2, F.size(state) - 2),
            lambda entry, i: slice_word(entry, state[i + 2]),
        )

    length = F.length(word)
    initial_state = F.transform(
        F.array_repeat(F.lit(0), length + 2),
        lambda _, pos: F.when(
            pos > 0, pack_entry(pos, F.when(pos < length, F.substring(word, pos, 2)))
        ),
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), length - 1),
        initial_state,
        merge_best_pair,
        extract_tokens,
    )


def _apply_merges_windowed(word: Column, get_rank: _RankLookup) -> Column:
    """Run :func:`_apply_merges` over overlapping windows to avoid its quadratic cost on long words.

    Returns null in the rare case that the result cannot be proved equal to merging the whole word.

    A token sequence is a word's encoding if and only if every adjacent pair encodes to itself. Each window
    re-encodes the last few tokens of the previous one. If it reproduces the first of them, the pair at the
    window boundary was encoded together, so the condition holds.
    """

    def make_state(committed: Column, overlap: Column) -> Column:
        return F.struct(committed.alias("done"), overlap.alias("held"))

    def encode_window(state: Column, start: Column) -> Column:
        def commit_tokens(tokens: Column) -> Column:
            commit_count = F.greatest(F.size(tokens) - WINDOW_OVERLAP_TOKENS, F.lit(0))
            boundary_matches = (F.size(state["done"]) == 0) | (
                tokens[0] == F.get(state["held"], 0)
            )
            committed = F.when(
                boundary_matches,
                F.concat(state["done"], F.slice(tokens, 1, commit_count)),
            )
            return make_state(
                committed, F.slice(tokens, commit_count + 1, WINDOW_OVERLAP_TOKENS)
            )

        overlap_bytes = F.aggregate(
            state["held"], F.lit(b""), lambda acc, token: F.concat(acc, token)
        )
        window = F.concat(overlap_bytes, F.substring(word, start, WINDOW_BYTES))
        return _bind_once(
            _bind_once(
                window, lambda bound_window: _apply_merges(bound_window, get_rank)
            ),
            commit_tokens,
        )

    def extract_tokens(state: Column) -> Column:
        return F.concat(state["done"], state["held"])

    empty_array = F.array().cast("array<binary>")
    window_starts = F.sequence(F.lit(1), F.length(word), F.lit(WINDOW_BYTES))
    return F.aggregate(
        window_starts,
        make_state(empty_array, empty_array),
        encode_window,
        extract_tokens,
    )


def _count_words(texts: DataFrame, splitter: WordSplitter) -> DataFrame:
    """Return each distinct ``word`` with its count ``n``, pre-aggregating within each batch."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.slice_batches(batches, MAX_BATCH_BYTES):
            words, counts = pc.value_counts(splitter.split(batch["text"])[0]).flatten()
            yield pa.record_batch({"word": words.cast(pa.binary()), "n": counts})

    return (
        texts.mapInArrow(count_per_batch, "word binary, n long")
        .repartition("word")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def _encode_rare_words(
    texts: DataFrame,
    splitter: WordSplitter,
    common_words: Broadcast,
    rare_words: DataFrame,
) -> DataFrame:
    """Return the flattened ``rare_ids`` and per-word ``lengths`` of each ``document``'s non-broadcast words."""

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        common_vocab = common_words.value["word"].cast(pa.large_binary())
        for batch in buffers.slice_batches(batches, MAX_BATCH_BYTES):
            words, offsets = splitter.split(batch["text"])
            rare_indices = np.flatnonzero(
                ~pc.is_in(words, common_vocab).to_numpy(zero_copy_only=False)
            )
            doc_indices = np.searchsorted(offsets, rare_indices, "right") - 1
            output = pa.RecordBatch.from_struct_array(
                batch["document"].take(doc_indices)
            )
            output = output.append_column(
                "place", pa.array(rare_indices - offsets[doc_indices])
            )
            yield output.append_column(
                "word", words.take(rare_indices).cast(pa.binary())
            )

    occurrences = texts.mapInArrow(
        extract_rare_words, "doc_id long, text_hash long, place long, word binary"
    )
    word_stats = rare_words.withColumnRenamed("n", "members")
    joined = join_group_stats(occurrences, word_stats, "word", ["doc_id", "place"])
    # Repartition first: a join task rarely has two words of one document, so partial aggregation would not help.
    repartitioned = joined.select("doc_id", "text_hash", "place", "ids").repartition(
        "doc_id", "text_hash"
    )
    ordered_ids = F.sort_array(F.collect_set(F.struct("place", "ids")))["ids"]
    return (
        repartitioned.groupBy("doc_id", "text_hash")
        .agg(ordered_ids.alias("words"))
        .select(
            F.struct("doc_id", "text_hash").alias("document"),
            F.flatten("words").alias("rare_ids"),
            F.transform("words", lambda ids: F.size(ids)).alias("lengths"),
        )
    )


def _compress_texts(docs: DataFrame) -> DataFrame:
    """Pack rows with their ``document`` key, moving ``text`` out of ``row`` and compressing it for the shuffle."""

    @F.arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        return _map_binary(zstandard.ZstdCompressor(level=1).compress, texts)

    packed = pack_columns(
        docs, document=document_key(), text=compress(F.col("text").cast("binary"))
    )
    return packed.withColumn("row", F.col("row").withField("text", F.lit("")))


def _map_binary(func: Callable[[bytes], bytes], values: pa.Array) -> pa.Array:
    return pa.array(
        [value and func(value) for value in values.to_numpy(zero_copy_only=False)],
        pa.binary(),
    )


def _assemble_token_ids(
    df: DataFrame, splitter: WordSplitter, common_words: Broadcast
) -> DataFrame:
    """Return each ``row`` with its ``text`` and token ``ids``, assembled from ``common_words`` and ``rare_ids``."""

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in buffers.slice_batches(batches, MAX_BATCH_BYTES // 3):
            texts = _map_binary(
                zstandard.ZstdDecompressor().decompress, batch["text"]
            ).view(pa.string())
            yield from buffers.slice_batches(
                [batch.drop_columns("text").append_column("text", texts)],
                MAX_BATCH_BYTES,
            )

    def assemble_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_vocab = common_words.value["word"].cast(pa.large_binary())
        common_ids, common_offsets = buffers.flatten_lists(common_words.value["ids"])
        for batch in decompress_batches(batches):
            words, offsets = splitter.split(batch["text"])
            lookup_indices = (
                pc.index_in(words, common_vocab).fill_null(-1).to_numpy().copy()
            )
            rare_lengths = buffers.flatten_lists(batch["lengths"])[0]
            lookup_indices[lookup_indices < 0] = len(common_vocab) + np.arange(
                len(rare_lengths)
            )
            ids = np.concatenate(
                [common_ids, buffers.flatten_lists(batch["rare_ids"])[0]]
            )
            id_offsets = np.append(
                common_offsets, len(common_ids) + np.cumsum(rare_lengths)
            )
            ids_per_word = buffers.to_list_array(ids, id_offsets).take(lookup_indices)
            ids_per_text = buffers.to_list_array(
                ids_per_word.values, ids_per_word.offsets.to_numpy()[offsets]
            )
            yield pa.record_batch(
                {"row": batch["row"], "text": batch["text"], "ids": ids_per_text}
            )

    added_fields = StructType.fromDDL("text string, ids array<int>")
    return df.mapInArrow(assemble_ids, StructType([df.schema["row"], *added_fields]))

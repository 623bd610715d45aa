"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source is a stream of its documents in a seeded order, repeated for every epoch and split into
blocks of equal word count. Its target determines an exact block quota. A binary tree over the output
shards splits the quotas at each node by sampling blocks without replacement. Each shard then
takes its own range from a permutation of every source's blocks and shuffles its documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm import buffers
from forecourt.llm.frames import (
    WORD_PATTERN,
    pack_columns,
    store,
    text_or_empty,
    unpack_columns,
)
from forecourt.operators.joins import join_lookup
from forecourt.operators.ordering import with_position, with_running_total

SHARDS_PER_TASK = 256
SOURCES_PER_TASK = 16_384
# NumPy's hypergeometric sampler requires a population smaller than this.
MAX_HYPERGEOMETRIC_POPULATION = 10**9


class Mix(NamedTuple):
    """A sampling plan for a data mix.

    ``documents`` has one row per input row, with ``doc_id``, ``source``, ``size``, ``source_size`` and
    ``target``. ``draws`` has one row for each time a document is sampled, with ``epoch``, ``shard``
    and ``order``.
    """

    documents: DataFrame
    draws: DataFrame

    def report(self) -> DataFrame:
        """Return each input row's sizes, source target, sampled word count (``taken``) and assigned ``shards``."""
        draw_stats = self.draws.groupBy("row_key", "start").agg(
            F.sum("size").alias("taken"),
            F.sort_array(F.collect_list("shard")).alias("shards"),
        )
        return self.documents.join(draw_stats, ["row_key", "start"], "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
            F.coalesce("shards", F.array()).alias("shards"),
        )

    def rows(self, docs: DataFrame) -> DataFrame:
        """Apply the plan to the ``docs`` it was built from. Each shard is in a single partition, in shuffled order.

        Adds ``epoch`` and ``shard``, overwriting input columns with those names.
        """
        deduplicated = pack_columns(docs, row_key=_row_key()).dropDuplicates(
            ["row_key"]
        )
        sharded = (
            deduplicated.join(self.draws, "row_key")
            .repartition("shard")
            .sortWithinPartitions("shard", "order")
        )
        return unpack_columns(sharded, epoch=F.col("epoch"), shard=F.col("shard"))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code-point order with nulls last."""
    numbered = with_position(
        docs.select("source").distinct(), "number", [F.asc_nulls_last("source")]
    )
    weights = F.lit([float(weight) for weight in cycle])
    return numbered.select(
        "source",
        F.get(weights, (F.col("number") % len(cycle)).cast("int")).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.5,
    max_epochs: int = 2,
    block_words: int = 4096,
    shard_blocks: int = 512,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``volume`` times the corpus word count, allocated across sources by ``weights``.

    No source is read more than ``max_epochs`` times; any shortfall is redistributed to the others.
    Documents are never split or truncated, so a source misses its target by at most half a document.
    Each shard gets ``shard_blocks`` blocks of ``block_words`` words, or slightly fewer, sampled from one population
    of all sources regardless of the size of the mix. The plan is deterministic given the rows and ``seed``.

    A null source is treated like any other, and sources without a positive weight are excluded. Null or
    blank texts have size 0 and are never sampled. Duplicate rows and rows with a null id count as separate
    documents. Other columns are only used to distinguish rows, and empty input produces an empty mix.
    """
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = store(
        docs.select(
            _row_key().alias("row_key"),
            F.struct("source").alias("origin"),
            size.alias("size"),
        )
    )
    source_weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.max("weight").alias("weight")
    )
    totals = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "origin", "left")
    )
    totals = store(totals.withColumn("weight", F.greatest("weight", F.lit(0.0))))
    quotas = _with_targets(totals, volume, max_epochs).withColumn(
        "quota", F.ceil(F.col("target") / block_words)
    )
    quotas = store(
        with_running_total(quotas, F.col("quota"), ["origin"]).withColumnRenamed(
            "preceding", "first_block"
        )
    )

    with_sort_key = doc_sizes.withColumn("lot", F.xxhash64("row_key", F.lit(seed)))
    streams = with_running_total(
        with_sort_key, F.col("size"), ["lot", "row_key"], ["origin"]
    )
    joined = join_lookup(
        streams,
        quotas.select("origin", "source_size", "target", "first_block"),
        "origin",
    )
    flattened = joined.withColumns(
        {"doc_id": F.col("row_key.doc_id"), "source": F.col("origin.source")}
    )
    documents = store(
        flattened.withColumnRenamed("preceding", "start").drop("origin", "lot", "total")
    )
    position = F.col("epoch") * F.col("source_size") + F.col("start")
    draws = (
        documents.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
        )
        .where((F.col("size") > 0) & (position + F.col("size") / 2 <= F.col("target")))
        .withColumn("block", F.col("first_block") + F.floor(position / block_words))
        .join(_assign_blocks_to_shards(quotas, shard_blocks, seed), "block")
        .withColumn("order", F.xxhash64("row_key", position, F.lit(seed)))
    )
    return Mix(
        documents,
        draws.select(
            "row_key", "doc_id", "start", "size", "epoch", "block", "shard", "order"
        ),
    )


def _row_key() -> Column:
    content_hash = F.xxhash64(F.struct("*").cast("string"), "text", "source")
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    )


def _with_targets(sources: DataFrame, volume: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: increase the words per unit of weight until no more sources hit their cap."""
    word_budget = volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    scale = 0.0
    while True:
        capped = cap < weight * scale
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(capped, cap)), F.sum(F.when(~capped, weight))
        ).first()
        next_scale = (
            (word_budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", F.least(weight * scale, cap))
        scale = next_scale


def _assign_blocks_to_shards(
    quotas: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Map each ``block`` to a ``shard``. A task handles one source group and visits only the paths to its shards."""
    n_groups = max(1, math.ceil(quotas.count() / SOURCES_PER_TASK))
    grouped = quotas.where("quota > 0").withColumn(
        "group", F.pmod(F.xxhash64("origin"), n_groups)
    )
    totals = dict(grouped.groupBy("group").sum("quota").collect())
    n_shards = max(1, math.ceil(sum(totals.values()) / shard_blocks))
    tree = SplittingTree(
        n_shards, np.array([totals.get(group, 0) for group in range(n_groups)]), seed
    )

    def assign_blocks(sources: pa.Table) -> pa.Table:
        sources, group = sources.sort_by("first_block"), sources["group"][0].as_py()
        first_blocks = sources["first_block"].to_numpy()
        quota = sources["quota"].to_numpy()
        stride, shift = _sample_affine_permutations(
            quota, np.random.default_rng([seed, group])
        )
        shard_range = range(
            first_shard := sources["first_shard"][0].as_py(),
            first_shard + SHARDS_PER_TASK,
        )
        assignments = [
            pa.table({"block": np.zeros(0, np.int64), "shard": np.zeros(0, np.int64)})
        ]
        for shard, starts, counts in tree.leaves(group, quota, shard_range):
            source = np.repeat(np.arange(len(quota)), counts)
            # Use Python integers because the product can overflow 64 bits.
            permuted = (
                buffers.ranges(starts, counts).astype(object) * stride[source]
                + shift[source]
            ) % quota[source]
            blocks = first_blocks[source] + permuted.astype(np.int64)
            assignments.append(
                pa.table({"block": blocks, "shard": np.full(len(blocks), shard)})
            )
        return pa.concat_tables(assignments)

    first_shards = F.explode(
        F.sequence(F.lit(0), F.lit(n_shards - 1), F.lit(SHARDS_PER_TASK))
    )
    tasks = grouped.select(
        "group", first_shards.alias("first_shard"), "first_block", "quota"
    )
    return tasks.groupBy("group", "first_shard").applyInArrow(
        assign_blocks, "block long, shard long"
    )


def _sample_affine_permutations(
    sizes: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a stride and a shift for each size ``n`` such that ``(i * stride + shift) % n`` is a permutation."""
    stride = rng.integers(1, sizes + 1)
    while (not_coprime := np.gcd(stride, sizes) > 1).any():
        stride += not_coprime
    return stride, rng.integers(0, sizes)


def sample_block_counts(
    counts: np.ndarray, n_samples: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``n_samples`` blocks without replacement from a population of any size and return counts per category.

    A large population is split in two by a fair Bernoulli trial per block, like the first bit of a random sort key.
    The sample either falls within the first part, or includes all of it and continues in the second.
    """
    sampled = np.zeros_like(counts)
    while counts.sum() >= MAX_HYPERGEOMETRIC_POPULATION:
        first_part = rng.binomial(counts, 0.5)
        if first_part.sum() >= n_samples:
            counts = first_part
        else:
            sampled = sampled + first_part
            n_samples = n_samples - first_part.sum()
            counts = counts - first_part
    return sampled + rng.multivariate_hypergeometric(counts, n_samples)


class SplittingTree(NamedTuple):
    """Distributes all blocks across ``shards`` so that shard sizes differ by at most one block.

    Sources are grouped, with block counts per group in ``totals``. Each node samples across groups and then within
    one. This is equivalent to sampling across all sources, but no task has to load them all. Each sample has its own
    seed, so tasks that visit different leaves or groups get consistent results at shared nodes.
    """

    shards: int
    totals: np.ndarray
    seed: int

    def leaves(
        self, group: int, quotas: np.ndarray, shard_range: range
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each shard in ``shard_range`` that has blocks from ``group``, with per-source offsets and counts."""
        stack = [(0, self.shards, self.totals, np.zeros_like(quotas), quotas)]
        n_blocks = int(self.totals.sum())
        while stack:
            low, high, totals, starts, counts = stack.pop()
            if high <= shard_range.start or low >= shard_range.stop or not counts.any():
                continue
            if high - low == 1:
                yield low, starts, counts
                continue
            middle = (low + high) // 2
            left_capacity = (
                n_blocks * middle // self.shards - n_blocks * low // self.shards
            )
            per_group = sample_block_counts(
                totals, left_capacity, np.random.default_rng([self.seed, low, high])
            )
            left = sample_block_counts(
                counts,
                per_group[group],
                np.random.default_rng([self.seed, low, high, group + 1]),
            )
            stack.append(
                (middle, high, totals - per_group, starts + left, counts - left)
            )
            stack.append((low, middle, per_group, starts, left))

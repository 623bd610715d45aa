"""Test that MinHash matches all-pairs clustering while using a bounded number of candidate edges."""

import random
from collections import Counter

import numpy as np
import pytest

from forecourt.llm import queries, statements
from forecourt.llm.frames import workspace
from forecourt.llm.minhash import find_minhash_groups, build_star_edges
from forecourt.llm.one_permutation import Sketcher
from tests.llm.corpus import (
    make_dataframe,
    generate_prose,
    read_sample_rows,
    run_duckdb_query,
)
from tests.llm.similar_texts import cluster_by_brute_force, make_near_duplicate_rows
from tests.support import collect_job_metrics

SKETCHER = Sketcher.for_similarity(85, 1e-6)


def random_hashes(rng, count):
    return rng.integers(0, 2**64, count, np.uint64)


def test_signatures_match_per_bin_probing_reference():
    rng = np.random.default_rng(0)
    n_bins = len(SKETCHER.probes)
    hash_sets = [np.sort(random_hashes(rng, size)) for size in (1, 0, 7, 150, 5000)]
    for hashes, signature in zip(hash_sets, SKETCHER.signatures(hash_sets).tolist()):
        min_by_bin = {
            (value >> 32) * n_bins >> 32: value for value in reversed(hashes.tolist())
        }
        probes = ([i, *order] for i, order in enumerate(SKETCHER.probes.tolist()))
        assert signature == [
            next((min_by_bin[i] for i in order if i in min_by_bin), 0)
            for order in probes
        ]


@pytest.mark.parametrize("union", [20, 200, 2000])
def test_signatures_estimate_jaccard_and_similar_sets_share_lsh_bucket(union):
    rng = np.random.default_rng(union)
    unions = [random_hashes(rng, union) for _ in range(2000)]
    left_sets, right_sets = (
        [np.sort(hashes[subset]) for hashes in unions]
        for subset in (slice(union // 20, None), slice(-union // 10))
    )
    assert (
        SKETCHER.signatures(left_sets) == SKETCHER.signatures(right_sets)
    ).mean() == pytest.approx(0.85, abs=0.003)
    assert (
        (SKETCHER.buckets(left_sets) == SKETCHER.buckets(right_sets)).any(axis=1).all()
    )
    assert not (
        SKETCHER.buckets(left_sets[1:]) == SKETCHER.buckets(right_sets[:-1])
    ).any()


@pytest.mark.parametrize("percent", [10, 50, 75, 85, 100])
def test_lsh_bands_bound_false_negative_probability(percent):
    sketcher = Sketcher.for_similarity(percent, 1e-6)
    assert (
        1 - (percent / 100) ** (len(sketcher.probes) // sketcher.bands)
    ) ** sketcher.bands <= 1e-6


def test_large_buckets_form_single_star_around_most_central_node(spark):
    buckets_expr = "transform(array(0, 1, 2), band -> if(id % 3 = band AND id != 7, -id - 1, band)) AS buckets"
    nodes_df = spark.range(3000).selectExpr("id AS node", "9L AS size", buckets_expr)
    with workspace(spark) as tables:
        assert sorted(
            row[:2] for row in build_star_edges(nodes_df, tables).collect()
        ) == [(7, node) for node in range(3000)]


@pytest.mark.parametrize(
    "settings", [{}, {"tile_shingles": 2048}, {"percent": 50, "seed": 1}], ids=str
)
def test_groups_match_brute_force(spark, settings):
    borderline_words = generate_prose(7, 24).split()
    rows = [
        *make_near_duplicate_rows(),
        *(
            (500 + length, " ".join(borderline_words[:length]))
            for length in (18, 21, 24)
        ),
    ]
    actual = find_minhash_groups(make_dataframe(spark, rows), **settings).collect()
    assert Counter(row[:3] for row in actual) == cluster_by_brute_force(
        rows, settings.get("percent", 85)
    )
    assert all(row.doc_id == row.component_id for row in actual if row.kept)


def test_sample_data_matches_brute_force_and_duckdb(spark, tiny_dir):
    actual = queries.minhash_dedup(spark, tiny_dir).collect()
    assert Counter(row[:3] for row in actual) == cluster_by_brute_force(
        read_sample_rows(tiny_dir), 85
    )
    assert Counter(map(tuple, actual)) == run_duckdb_query(
        tiny_dir, statements.MINHASH_GROUPS_SQL
    )


def test_deduplicates_large_groups_of_exact_and_near_duplicates(spark):
    base_text = generate_prose(1, 80)
    duplicate_text = generate_prose(2, 80)
    rows = [
        (doc_id, f"{base_text} {doc_id}" if doc_id < 1500 else duplicate_text)
        for doc_id in range(3000)
    ]
    actual = Counter(
        (row.component_id, row.kept)
        for row in find_minhash_groups(make_dataframe(spark, rows)).collect()
    )
    assert actual == {
        (0, True): 1,
        (0, False): 1499,
        (1500, True): 1,
        (1500, False): 1499,
    }


def test_shared_passage_does_not_affect_matches_or_inflate_shuffle(spark):
    rng = random.Random(0)
    passage = generate_prose(1, 100)
    texts = [
        " ".join([passage, *(str(rng.random()) for _ in range(22))])
        for _ in range(1200)
    ]
    rows = list(enumerate([*texts, *(f"{text} again" for text in texts[:5])]))
    actual = []
    metrics = collect_job_metrics(
        spark,
        lambda: actual.extend(
            find_minhash_groups(
                make_dataframe(spark, rows), tile_shingles=4096
            ).collect()
        ),
    )
    assert {row.doc_id: row.component_id for row in actual if not row.kept} == {
        1200 + i: i for i in range(5)
    }
    assert metrics.rows_shuffled < 150 * len(rows)


def test_empty_input(spark):
    assert find_minhash_groups(make_dataframe(spark, [])).collect() == []

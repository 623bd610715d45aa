"""Synthetic near-duplicate texts and a brute-force, all-pairs reference for clustering them."""

import random
import string
from collections import Counter
from itertools import combinations

from tests.llm.corpus import (
    make_edge_case_rows,
    nulls_last,
    generate_prose,
    split_words,
)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def cluster_by_brute_force(rows, threshold_percent=75):
    shingle_sets = []
    for row in rows:
        words = split_words((row[1] or "").translate(LOWER))
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, min(len(words), 1)))
            }
        )
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    ids_by_label = {
        label: [row[0] for row, row_label in zip(rows, labels) if row_label == label]
        for label in set(labels)
    }
    return Counter(
        (row[0], len(shingles), min(ids_by_label[label], key=nulls_last))
        for row, shingles, label in zip(rows, shingle_sets, labels)
    )


def make_near_duplicate_rows():
    """Return edited copies above and below the similarity threshold, sliding windows over one text, and short texts."""
    rng, texts = random.Random(5), []
    for base_index, length in enumerate([9, 14, 30, 60, 60, 200]):
        for _ in range(25):
            words = generate_prose(100 + base_index, length).split()[rng.randrange(3) :]
            for _ in range(rng.randrange(1 + length // 20)):
                words[rng.randrange(len(words))] = rng.choice(["x", "y"])
            texts.append(" ".join(words + ["z"] * rng.randrange(2)))
    texts += [
        " ".join(generate_prose(200, 400).split()[start : start + 60])
        for start in range(0, 300, 6)
    ]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "A  B\nc",
        "a b c",
        "a b",
        "É",
        "é",
        "p q r s t",
        "p q r s t u",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]

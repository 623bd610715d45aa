"""Test that line deduplication drops lines matching recurring templates and preserves all other content."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from forecourt.llm import queries
from forecourt.llm.line_templates import drop_recurring_lines
from tests.llm.corpus import (
    make_edge_case_rows,
    write_data_dir,
    make_dataframe,
    nulls_last,
    generate_prose,
    read_sample_rows,
    split_words,
)
from tests.support import collect_job_metrics

# Synthetic boilerplate.
LONG_LINE_TEMPLATE = (
    "Terms apply "
    + " ".join(f"clause-{letter}" for letter in "abcdefghijklmnopqrstuvw")
    + " {}"
)
BOILERPLATE = [
    (
        doc_id,
        f"Accept all cookies\n{generate_prose(doc_id, 30)}\n\nPage {doc_id} of 9\n"
        f"Posted by {name} in the forum\n{LONG_LINE_TEMPLATE.format(name)}",
    )
    for doc_id, name in [(1, "ann"), (2, "bob"), (3, "cy")]
]
NON_BOILERPLATE = [
    (10, "Posted by someone who wrote differently"),
    (11, "Only twice\nfirst"),
    (12, "Only twice\nsecond"),
    *((doc_id, "A whole text\nthat is copied") for doc_id in range(20, 25)),
    *((doc_id, f"{doc_id} 17 4.5") for doc_id in range(30, 35)),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    cookie_banner_rows = [
        (doc_id, f"Accept  all cookies\n{generate_prose(doc_id, 12)}")
        for doc_id in range(100, 700)
    ]
    rows = [
        *BOILERPLATE,
        *NON_BOILERPLATE,
        *cookie_banner_rows,
        (4, "Accept all cookies"),
        *make_edge_case_rows(),
    ]
    return drop_recurring_lines(make_dataframe(spark, rows)).collect()


def test_replaces_variable_fields_with_wildcards(cleaned):
    for row in (row for row in cleaned if row.doc_id in (1, 2, 3)):
        assert (row.text, row.n_lines, row.dropped_lines) == (
            generate_prose(row.doc_id, 30) + "\n",
            6,
            [0, 3, 4, 5],
        )
        assert row.dropped_templates == [
            "Accept all cookies",
            "Page <*> of <*>",
            "Posted by <*> in the forum",
            LONG_LINE_TEMPLATE.format("<*>"),
        ]


def test_drops_frequent_line_from_all_documents(cleaned):
    assert not any("cookies" in (row.text or "") for row in cleaned)
    assert [row.text for row in cleaned if row.doc_id == 4] == [""]


def test_preserves_non_boilerplate_rows_and_extra_columns(cleaned):
    unchanged = Counter(
        (row.doc_id, row.text) for row in cleaned if not row.dropped_lines
    )
    assert unchanged == Counter([*NON_BOILERPLATE, *make_edge_case_rows()])
    assert {(row["row"], row["line"], row["a.b"]) for row in cleaned} == {
        ("mine", "mine", "mine")
    }


def test_keep_first_preserves_lines_of_first_text(spark):
    rows = [*BOILERPLATE, (7, BOILERPLATE[0][1]), (None, "Accept all cookies")]
    dropped_counts = {
        row.doc_id: len(row.dropped_lines)
        for row in drop_recurring_lines(
            make_dataframe(spark, rows), keep_first=True
        ).collect()
    }
    assert dropped_counts == {1: 0, 7: 0, 2: 4, 3: 4, None: 1}


def test_drops_all_recurring_lines_in_sample_data(spark, tiny_dir):
    texts = {doc_id: text for doc_id, text, _ in read_sample_rows(tiny_dir)}
    texts_by_line = defaultdict(set)
    for text in texts.values():
        for line in text.split("\n"):
            texts_by_line[line].add(text)
    repeated = {
        (doc_id, i)
        for doc_id, text in texts.items()
        for i, line in enumerate(text.split("\n"))
        if len(texts_by_line[line]) > 2
    }
    rows = drop_recurring_lines(queries.read(spark, tiny_dir, "documents")).collect()
    dropped = {(row.doc_id, i) for row in rows for i in row.dropped_lines}
    assert (
        repeated
        and repeated <= dropped
        and len(dropped - repeated) < 0.02 * len(texts_by_line)
    )


def test_empty_input(spark):
    assert drop_recurring_lines(make_dataframe(spark, [])).collect() == []


def word(number):
    """Encode a number as letters, since tokens containing digits would be masked."""
    return "".join(chr(ord("a") + int(digit)) for digit in str(number))


def cluster_by_brute_force(lines, threshold_percent=70):
    tokens = [line.split() for line in lines]
    clusters = [{i} for i in range(len(lines))]
    for (i, left), (j, right) in combinations(enumerate(tokens), 2):
        same_leaf = len(left) == len(right) and left[:2] == right[:2]
        if same_leaf and 100 * sum(
            a == b for a, b in zip(left, right)
        ) >= threshold_percent * len(left):
            merged = clusters[i] | clusters[j]
            for member in merged:
                clusters[member] = merged
    return clusters


def get_dropped_templates(spark, lines, **options):
    rows = drop_recurring_lines(
        make_dataframe(spark, enumerate(lines)), **options
    ).collect()
    return {row.doc_id: row.dropped_templates[0] for row in rows if row.dropped_lines}


def test_finds_templates_among_unrelated_lines_in_large_leaf(spark):
    # Synthetic bylines. The unrelated ones share all but two words with the recurring ones.
    format_byline = "Posted by {} in the big {}".format
    recurring = [format_byline(word(i), word(i // 5)) for i in range(200)]
    unrelated = [format_byline(word(i), word(i)) for i in range(1000, 2000)]
    clusters = cluster_by_brute_force(recurring + unrelated, 80)
    actual = get_dropped_templates(spark, recurring + unrelated, similarity=0.8)
    assert len(actual) == len(recurring)
    assert actual == {
        i: format_byline("<*>", word(i // 5))
        for i, cluster in enumerate(clusters)
        if len(cluster) > 2
    }


def test_clusters_similar_lines_transitively(spark):
    rng = random.Random(1)
    alphabet_by_size = {400: "abcdefghijklmn", 100: "abcdefghij"} | dict.fromkeys(
        range(2, 30), "abcd"
    )
    token_lists = (
        ["Leaf", word(size), *rng.choices(alphabet_by_size[size], k=5)]
        for size in alphabet_by_size
        for _ in range(size)
    )
    lines = sorted({" ".join(tokens) for tokens in token_lists})
    expected = {
        i
        for i, cluster in enumerate(cluster_by_brute_force(lines))
        if len(cluster) > 2 and i > min(cluster)
    }
    actual = set(get_dropped_templates(spark, lines, keep_first=True))
    assert len(actual) == len(expected) > 0 and actual == expected


def make_footers(n_tokens, positions):
    """Return three synthetic lines in the same leaf that differ at the given token positions."""
    return [
        " ".join(name if i in positions else word(i) for i in range(n_tokens))
        for name in ("xu", "yo", "zed")
    ]


@pytest.mark.parametrize("percent", [90, 70, 50])
def test_similarity_is_fraction_of_matching_tokens(spark, percent):
    similar = make_footers(60, [5, 20, 35, 50])
    dissimilar = []
    for n_tokens in (10, 20, 61, 1000):
        max_mismatches = n_tokens * (100 - percent) // 100
        positions = random.Random(n_tokens).sample(
            range(2, n_tokens), max_mismatches + 1
        )
        similar += make_footers(n_tokens, positions[:max_mismatches])
        dissimilar += [line.upper() for line in make_footers(n_tokens, positions)]
    assert sorted(
        get_dropped_templates(spark, similar + dissimilar, similarity=percent / 100)
    ) == list(range(len(similar)))


def test_long_lines_in_large_leaf_match_brute_force(spark):
    rng = random.Random(2)
    bases = [rng.choices("abcdef", k=38) for _ in range(60)]
    variants = (
        [rng.choice("uvwxyz") if rng.random() < 0.2 else token for token in base]
        for base in bases * 5
    )
    lines = sorted({" ".join(["Small", "print", *tokens]) for tokens in variants})
    expected = {
        i for i, cluster in enumerate(cluster_by_brute_force(lines)) if len(cluster) > 2
    }
    actual = set(get_dropped_templates(spark, lines))
    assert len(actual) == len(expected) < len(lines) and actual == expected


def mask_line(line):
    tokens = split_words(line)
    digit_free = [not set(token) & set("0123456789") for token in tokens]
    is_data = not any(
        is_digit_free and any(map(str.isalpha, token))
        for token, is_digit_free in zip(tokens, digit_free)
    )
    return " ".join(
        token if is_digit_free or is_data else "<*>"
        for token, is_digit_free in zip(tokens, digit_free)
    )


def clean_by_brute_force(rows):
    """Return each row's expected id, cleaned text, dropped line indices and templates for ``keep_first=True``."""
    rows, leaves, texts_by_template, template_by_line = (
        sorted(rows, key=lambda row: nulls_last(row[0])),
        defaultdict(set),
        {},
        {},
    )
    for line in {
        mask_line(line) for row in rows for line in (row[1] or "").split("\n")
    } - {""}:
        leaves[line.count(" "), *line.split(" ")[:2]].add(line)
    for lines in map(sorted, leaves.values()):
        for line, cluster in zip(lines, cluster_by_brute_force(lines)):
            template_by_line[line] = frozenset(lines[i] for i in cluster)
    for _, text, *_ in rows:
        for line in (text or "").split("\n"):
            texts_by_template.setdefault(template_by_line.get(mask_line(line)), {})[
                text
            ] = None

    expected = Counter()
    for doc_id, text, *_ in rows:
        lines, dropped = (text or "").split("\n"), {}
        for i, line in enumerate(lines):
            template = template_by_line.get(mask_line(line))
            if (
                template
                and len(texts_by_template[template]) > 2
                and text != next(iter(texts_by_template[template]))
            ):
                tokens_by_position = zip(*(member.split(" ") for member in template))
                dropped[i] = " ".join(
                    values[0] if len(set(values)) == 1 else "<*>"
                    for values in tokens_by_position
                )
        cleaned_text = (
            "\n".join(line for i, line in enumerate(lines) if i not in dropped)
            if dropped
            else text
        )
        expected[doc_id, cleaned_text, tuple(dropped), tuple(dropped.values())] += 1
    return expected


def count_outcomes(rows):
    return Counter(
        (row.doc_id, row.text, tuple(row.dropped_lines), tuple(row.dropped_templates))
        for row in rows
    )


def test_sample_data_matches_brute_force(spark, tiny_dir):
    assert count_outcomes(
        queries.line_dedup(spark, tiny_dir).collect()
    ) == clean_by_brute_force(read_sample_rows(tiny_dir))


def test_multiline_documents_with_digits_match_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [*"abcdefghi", "é", "7", "42", "x9", "--"]

    def generate_line():
        prefix = rng.choice(
            [["Log", "in"], ["Log", "in"], ["Log", "3rd"], ["12", "5"], []]
        )
        tokens = prefix + rng.choices(vocabulary, k=rng.choice([0, 1, 6, 6, 6, 9]))
        return rng.choice([" ", " ", "  ", "\t"]).join(tokens) + rng.choice(
            ["", "", " ", "\r"]
        )

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randrange(1, 9))))
        for doc_id in range(250)
    ]
    rows += [(300, rows[0][1]), (301, rows[9][1]), rows[20], *make_edge_case_rows()]
    expected = clean_by_brute_force(rows)
    assert (
        count_outcomes(
            drop_recurring_lines(make_dataframe(spark, rows), keep_first=True).collect()
        )
        == expected
    )
    assert 100 < sum(
        bool(dropped) and bool(text.strip()) for _, text, dropped, _ in expected
    )


def test_large_cluster_with_outliers_matches_brute_force(spark):
    rng = random.Random(4)
    variants = (
        [
            rng.choice("uvwxyz") if rng.random() < 0.3 else token
            for token in "abcdefghijkl"
        ]
        for _ in range(500)
    )
    rows = list(enumerate(" ".join(["Small", "print", *tokens]) for tokens in variants))
    expected = clean_by_brute_force(rows)
    assert (
        count_outcomes(
            drop_recurring_lines(make_dataframe(spark, rows), keep_first=True).collect()
        )
        == expected
    )
    assert 5 < sum(not dropped for _, _, dropped, _ in expected) < 250


def test_preserves_first_copy_of_near_duplicates(spark, tmp_path):
    paragraphs = [generate_prose(seed, 40) for seed in range(3)]
    rows = [
        (doc_id, "\n".join(paragraphs) + suffix)
        for doc_id, suffix in enumerate([" ann", " bob", " cy"])
    ]
    actual = dict(
        queries.line_dedup(spark, write_data_dir(tmp_path, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert actual == {0: rows[0][1], 1: "", 2: ""}


def test_rows_written_scale_linearly_for_leaf_of_unrelated_lines(spark):
    rng = random.Random(5)

    def count_rows_written(n_lines):
        lines = [
            " ".join(["Tags", "are", *map(word, rng.choices(range(20), k=18))])
            for _ in range(n_lines)
        ]
        return collect_job_metrics(
            spark, lambda: get_dropped_templates(spark, lines)
        ).rows_written

    assert count_rows_written(4_000) < 5 * count_rows_written(1_000)

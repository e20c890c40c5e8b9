"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from lakeflume.llm.near_dedup import (
    OrderMinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    apply_random_edits,
    levenshtein,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.support import assert_same_rows


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    texts = {doc_id: text.split() for doc_id, text in rows}
    shingles = {
        doc_id: Counter(zip(*(text[i:] for i in range(5))))
        for doc_id, text in texts.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(texts, 2):
        intersection = shingles[left] & shingles[right]
        union = shingles[left] | shingles[right]
        if (
            right not in clusters[left]
            and 5 * intersection.total() >= 4 * union.total()
        ):
            if 5 * levenshtein(texts[left], texts[right]) <= max(
                len(texts[left]), len(texts[right])
            ):
                clusters |= dict.fromkeys(
                    merged := clusters[left] | clusters[right], merged
                )
    return [
        (doc_id, min(cluster), len(cluster), doc_id == min(cluster))
        for doc_id, cluster in clusters.items()
    ]


@pytest.mark.parametrize("block_docs", [512, 3])
def test_edited_copies_and_common_passages_match_brute_force(spark, block_docs):
    rng, filler_words, texts = random.Random(1), words(0, 50), []
    for seed, num_copies in [*((seed, 4) for seed in range(1, 15)), (20, 25)]:
        texts += [
            apply_random_edits(words(seed, 150), rng.randrange(6), rng, filler_words)
            for _ in range(num_copies)
        ]
    for _ in range(15):
        texts.append(apply_random_edits(texts[-1], 3, rng, filler_words))
    texts += [
        words(50, 100) + words(100 + suffix_length, suffix_length)
        for suffix_length in range(5, 45, 2)
    ]
    rng.shuffle(texts)
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), OrderMinHash(block_docs=block_docs)
    )
    assert_same_rows(clusters_df, brute_force_clusters(rows))


def test_reordered_or_repeated_shingles_are_not_duplicates(spark):
    first = generate_text(1, 200)
    second = generate_text(2, 200)
    phrase = generate_text(3, 10) + " "
    rows = [
        (1, f"{first} {second}"),
        (2, f"{second} {first}"),
        (3, phrase * 5),
        (4, phrase * 50),
    ]
    rows += [(5, phrase * 48)]
    clusters_df = cluster_near_duplicates(documents(spark, rows)).select(
        "doc_id", "class_id"
    )
    assert_same_rows(clusters_df, [(1, 1), (2, 2), (3, 3), (4, 4), (5, 4)])


def test_handles_edge_cases_and_conflicting_columns(spark):
    long_text = generate_text(1, 120_000)
    rows = [
        (1, None),
        (2, " "),
        (3, "two words"),
        (None, "two\nwords"),
        (4, "a b"),
        (4, "a b"),
    ]
    rows += [(4, "a c"), (5, long_text), (6, long_text.replace(" sol ", " sun ", 40))]
    docs = add_conflicting_columns(documents(spark, rows))
    expected = [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, None, 2, False),
        (None, None, 2, True),
    ]
    expected += [(4, 4, 1, True)] * 3 + [(5, 5, 2, True), (6, 5, 2, False)]
    assert_same_rows(cluster_near_duplicates(docs), expected)
    assert_same_rows(
        drop_near_duplicates(docs),
        [rows[i] + CONFLICTING_COLUMNS for i in (0, 3, 4, 6, 7)],
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []

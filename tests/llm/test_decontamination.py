"""Test that edited benchmark items are detected with exact distances and no false positives."""

import random

import numpy as np
import pytest

from lakeflume.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from lakeflume.llm.walk_embedding import WalkKeySampler, embed
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    apply_random_edits,
    levenshtein,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, create_df, get_physical_plan

# A synthetic benchmark question and its answer.
QUESTION = "Which of the nine rivers of Borovia flows past the old mill before it meets the sea?"
BENCHMARK_ITEM = (
    f"{QUESTION}\nThe Little Sorn, as every map printed since the flood shows."
)


def benchmark(spark, rows):
    return create_df(spark, "item_id long, text string", rows)


def collect_leaks(df) -> list[tuple]:
    return [(row.doc_id, list(map(tuple, row.leaks))) for row in df.collect()]


def test_identical_passages_have_same_embedding_at_any_offset():
    passage, filler = np.random.default_rng(1).integers(
        1 << 64, size=(2, 40), dtype=np.uint64
    )
    embeddings = embed(
        np.concatenate([passage, filler, passage]), np.array([0, 80, 1]), 40, 8
    )
    assert (embeddings[..., 0] == embeddings[..., 1]).all() and (
        embeddings[..., 0] != embeddings[..., 2]
    ).any()


def test_higher_recall_requires_more_walks():
    assert (
        WalkKeySampler.for_recall(32, 36, 7, 0.5).walks
        < WalkKeySampler.for_recall(32, 36, 7, 0.99).walks
    )
    assert WalkKeySampler.for_recall(32, 36, 0, 0.99).walks == 1


def test_finds_edited_items_with_exact_edit_distance(spark):
    rng, vocabulary = random.Random(1), words(0, 99)
    items = [words(1000 + n, 8 + n % 57) for n in range(400)]
    rows, expected = [], {}
    for n, item in enumerate(items):
        edited = apply_random_edits(
            item, len(item) // 5 + (2 if n % 4 == 0 else 0), rng, vocabulary
        )
        doc_words = words(2000 + n, n % 30) + edited + words(3000 + n, n % 7)
        rows.append((n, " ".join(doc_words)))
        if (distance := levenshtein(item, doc_words, anywhere=True)) <= len(item) // 5:
            expected[n] = [(n, distance)]
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    actual = {
        n: leaks
        for n, leaks in collect_leaks(find_leaks(documents(spark, rows), benchmark_df))
        if leaks
    }
    assert all(leaks == expected.get(n) for n, leaks in actual.items())
    assert len(actual) >= 0.98 * len(expected) > 280


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(block_bytes=800)]
)
def test_handles_edge_case_rows_and_conflicting_columns(spark, search):
    long_item = generate_text(5, 200, line_words=5)
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (None, long_item),
        (2, None),
        (3, ""),
        (4, "too short to seek"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "too short to seek"),
        (4, QUESTION[:40]),
        (5, QUESTION[40:]),
    ]
    rows += [
        (None, f"Quiz: “{BENCHMARK_ITEM.upper().replace(',', ' —')}”"),
        (6, QUESTION),
        (6, QUESTION),
    ]
    rows += [(7, f"{generate_text(1, 400_000)} {BENCHMARK_ITEM} {long_item[:600]}")]
    docs_df = add_conflicting_columns(documents(spark, rows))
    benchmark_df = add_conflicting_columns(benchmark(spark, items))
    expected = [(n, []) for n in range(1, 6)] + [(n, [(1, 0)]) for n in (None, 6, 6)]
    expected += [(7, [(None, 0), (1, 0)])]
    assert_same_rows(collect_leaks(find_leaks(docs_df, benchmark_df, search)), expected)
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df, search),
        [row + CONFLICTING_COLUMNS for row in rows[:5]],
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        collect_leaks(
            find_leaks(documents(spark, []), benchmark(spark, [(1, BENCHMARK_ITEM)]))
        )
        == []
    )
    assert collect_leaks(
        find_leaks(documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, []))
    ) == [(1, [])]


def test_searches_corpus_once_without_shuffle(spark):
    plan = get_physical_plan(
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_ITEM)]),
            benchmark(spark, [(1, BENCHMARK_ITEM)]),
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan

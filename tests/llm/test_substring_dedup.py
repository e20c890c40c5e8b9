"""Tests that substring deduplication exactly matches a brute-force sliding-window count."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lakeflume.llm.arrays import get_text_buffers
from lakeflume.llm.substring_dedup import (
    CHUNK_BYTES,
    _iter_anchors,
    _find_hot_key_spans,
    remove_duplicate_substrings,
)
from tests.llm.support import (
    documents,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
)
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    create_df,
    get_physical_plan,
    settings,
)


def brute_force_deduplicate(rows: list[tuple], length: int) -> list[tuple]:
    contents = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(c[i : i + length]) for i in range(len(c) - length + 1)] for c in contents
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    results = []
    for (doc_id, _), content, doc_hashes in zip(rows, contents, window_hashes):
        duplicate_mask = bytearray(len(content))
        for i, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                duplicate_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        deduped_bytes = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        results.append((doc_id, len(content), spans, deduped_bytes))
    return results


def collect_results(df) -> list[tuple]:
    return [
        (*row[:2], list(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    ]


def test_duplicates_require_400_bytes_and_never_span_document_boundaries(spark):
    passage = generate_text(1, 200).encode("ascii", "ignore").decode()
    shared = passage[:400]
    too_short = passage[500:899]
    rows = [
        (1, f"A{shared}B{too_short}C"),
        (2, f"{too_short}D{shared}"),
        (3, too_short[:200]),
        (4, too_short[200:] + "C"),
    ]
    results_by_id = {
        row[0]: row[2:]
        for row in collect_results(remove_duplicate_substrings(documents(spark, rows)))
    }
    assert results_by_id[1] == ([(1, 401)], f"AB{too_short}C".encode())
    assert results_by_id[2] == ([(400, 800)], f"{too_short}D".encode())
    assert results_by_id[3][0] == results_by_id[4][0] == []


@pytest.mark.parametrize(
    ("length", "bucket"), [(400, 1000), (400, 3), (60, 4), (9, 1000)]
)
def test_copies_edits_and_periodic_text_match_brute_force(spark, length, bucket):
    rng = random.Random(length)
    passage = generate_text(0, 120)
    texts = [
        f"{generate_text(n, n)} {passage[: 300 + 9 * n]} {generate_text(-n, 70 - n)}"
        for n in range(1, 60)
    ]
    texts += [
        "".join(apply_random_edits(generate_text(99, 400), num_edits, rng, "xyz"))
        for num_edits in range(12)
    ]
    texts += ["".join(rng.choices("ab", [9, 1], k=700)) for _ in range(4)]
    texts += [
        "a" * 401,
        "b" * 400,
        "x" + "ho " * 500 + "y",
        "ho " * 140,
        "é" * 900 + generate_text(7, 9),
    ]
    rows = list(enumerate(texts))
    deduped_df = remove_duplicate_substrings(documents(spark, rows), length, bucket)
    assert_same_rows(collect_results(deduped_df), brute_force_deduplicate(rows, length))


def test_exact_duplicates_do_not_multiply_spans_shared_with_near_duplicates(spark):
    passage = generate_text(0, 120).encode()
    contents = [passage] * 40 + [
        passage[:offset] + b"#" + passage[offset:] for offset in range(0, 800, 50)
    ]
    texts_df = create_df(spark, "owner long, bytes binary", enumerate(contents))
    anchor_chunks = _iter_anchors(*get_text_buffers(pa.array(contents)), 400, 133)
    keys = np.concatenate([anchors["key"] for _, anchors in anchor_chunks])
    assert (
        40
        <= _find_hot_key_spans(texts_df, np.unique(keys), 400, 133, 1000).count()
        <= len(keys)
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    long_text = generate_text(3, CHUNK_BYTES // 6)
    rows = [
        (1, None),
        (2, ""),
        (None, generate_text(1, 90)),
        (None, generate_text(2, 90)),
        (5, generate_text(2, 80)),
    ]
    rows += [
        (6, generate_text(6, 90)),
        (6, generate_text(6, 90)),
        (6, generate_text(7, 90)),
        (7, long_text),
    ]
    rows += [
        (
            8,
            long_text.encode()[CHUNK_BYTES - 300 : CHUNK_BYTES + 600].decode(
                errors="ignore"
            ),
        )
    ]
    deduped_df = remove_duplicate_substrings(
        add_conflicting_columns(documents(spark, rows))
    )
    assert_same_rows(collect_results(deduped_df), brute_force_deduplicate(rows, 400))


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_text_is_shuffled_once(spark, tmp_path):
    documents(spark, [(n, generate_text(n % 3, 90)) for n in range(5)]).write.parquet(
        f"{tmp_path}/docs"
    )
    with settings(spark, NO_BROADCAST_CONF):
        deduped_df = remove_duplicate_substrings(spark.read.parquet(f"{tmp_path}/docs"))
        deduped_df.collect()
    assert re.search(
        r"ReusedExchange \[owner#\d+, bytes#", get_physical_plan(deduped_df)
    )

"""Test the executor-side array primitives against pure-Python reference implementations."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeflume.llm import arrays, frames
from lakeflume.llm.edit_distance import (
    BandedVerifier,
    is_within_edit_distance,
    substring_distance,
)
from lakeflume.llm.suffix_sort import sort_suffixes
from tests.llm.support import apply_random_edits, levenshtein

property_settings = settings(deadline=None, max_examples=150)
short_texts = st.text("ab", max_size=30)


def symbols(text: str) -> np.ndarray:
    return np.array([ord(char) for char in text], np.uint32)


@property_settings
@given(st.lists(st.text("aé\0 \n\t", max_size=12), min_size=2, max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    hashed_words = arrays.hash_words(pa.array(texts)[1:])
    expected = [text.split() for text in texts[1:]]
    assert np.diff(hashed_words.bounds).tolist() == [len(tokens) for tokens in expected]
    pairs = set(zip(sum(expected, []), hashed_words.hashes.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_row_slices_cover_all_rows_and_isolate_oversized_row():
    slices = arrays.iter_row_slices(arrays.lengths_to_bounds([2, 2, 9, 0, 3, 3]), 5)
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 5), (5, 6)]


def test_rebatch_never_splits_group_across_batches(monkeypatch):
    monkeypatch.setattr(frames, "GROUP_BATCH_BYTES", 1)
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 2, 2], [2, 2], [2, 3], [4])
    ]
    groups = [
        batch["key"].to_pylist() for batch in frames.rebatch_by_group(batches, ["key"])
    ]
    assert groups == [[1], [2, 2, 2, 2, 2], [3], [4]]


@property_settings
@given(
    st.lists(st.tuples(st.integers(0, 40), st.text("\0ab", max_size=9)), max_size=40)
)
def test_sort_suffixes_handles_short_and_long_common_prefixes(parts):
    strings = [b"a" * prefix_len + tail.encode() for prefix_len, tail in parts]
    data, bounds = arrays.get_text_buffers(pa.array(strings, pa.binary()))
    assert [strings[i] for i in sort_suffixes(data, bounds[:-1], bounds[1:])] == sorted(
        strings
    )


@pytest.mark.parametrize("limit", [0, 1, 3, 7, 15])
def test_banded_verifier_is_exact_up_to_limit(limit):
    rng, texts = random.Random(limit), []
    for _ in range(300):
        original = rng.choices("abc", k=rng.randrange(70))
        texts += [
            original,
            apply_random_edits(original, rng.randrange(2 * limit + 3), rng, "abc"),
        ]
    bounds = arrays.lengths_to_bounds([len(text) for text in texts])
    verifier = BandedVerifier(symbols(sum(texts, [])), bounds, limit)
    left_idx = np.arange(0, len(texts), 2)
    expected = [min(levenshtein(texts[i], texts[i + 1]), limit + 1) for i in left_idx]
    assert (
        verifier(left_idx, left_idx + 1).tolist()
        == verifier(left_idx + 1, left_idx).tolist()
        == expected
    )


@property_settings
@given(short_texts, short_texts, st.integers(-2, 2))
def test_is_within_edit_distance_matches_reference(left, right, delta):
    band = max(levenshtein(left, right) + delta, 0)
    assert is_within_edit_distance(symbols(left), symbols(right), band) == (
        band >= levenshtein(left, right)
    )


@property_settings
@given(short_texts.filter(bool), short_texts)
def test_substring_distance_matches_reference(pattern, text):
    assert substring_distance(pattern, text) == levenshtein(
        pattern, text, anywhere=True
    )

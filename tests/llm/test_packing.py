"""Tests that sequence packing preserves every document's tokens and wastes little capacity."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakeflume.llm import packing, tokenizing
from lakeflume.llm.queries import TOKENIZER_FILE
from lakeflume.llm.tokenizing import BatchEncoder
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    add_conflicting_columns,
)

FRAGMENTS = ["Word", "'s", *"  \n\t\xa0 \x1faéя7!.,'😀"]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request) -> tuple[BatchEncoder, Tokenizer]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8")
    return BatchEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join),
        min_size=1,
    )
)
@example(["Word\n\n<|endoftext|>", "\xa0 \xa0 <|endoftext|>", "Word.'s,\n\nWord"])
@example(["Word\n\n", "", "Word", ".", "\n\n", "a"])
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encode, tokenizer = encoders
    ids, offsets = encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_token_ids_are_correct_after_word_cache_eviction(encoders, monkeypatch):
    encode, tokenizer = encoders
    monkeypatch.setattr(tokenizing, "MAX_KNOWN_WORDS", 300)
    for seed in range(10):
        text = generate_text(seed, 200).replace("\n", ".\n\n")
        ids, _ = encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps: dict[int, int]) -> int:
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    lengths, gaps = random.Random(1).choices(range(1, 21), k=300), {}
    for item, (chosen_bin, offset) in enumerate(
        zip(*packing.pack_by_sum_of_squares(lengths, 20))
    ):
        candidates = {
            bin_id: gaps | {bin_id: gap - lengths[item]}
            for bin_id, gap in (gaps | {item: 20}).items()
            if gap >= lengths[item]
        }
        assert offset == 20 - gaps.get(chosen_bin, 20)
        assert sum_of_squares(gaps := candidates[chosen_bin]) == min(
            map(sum_of_squares, candidates.values())
        )


def test_sequences_contain_every_token_once_without_gaps(spark, tokenizer_file):
    rows = [(n, generate_text(n, 1 + n * n % 97)) for n in range(600)]
    rows += [(600, None), (601, ""), (None, "no id"), (602, generate_text(1, 30_000))]
    pieces_df = packing.tokenize_and_split(
        add_conflicting_columns(documents(spark, rows)), tokenizer_file, 128
    )
    packed_df = packing.pack_pieces(pieces_df, 128, shard_pieces=700)

    tokens = defaultdict(list)
    sequences = defaultdict(bytes)
    for row in packed_df.orderBy("piece").collect():
        assert row.start == len(tokens[row.doc_id]) and (
            row.piece == 0 or row.length == 128
        )
        tokens[row.doc_id] += np.frombuffer(row.ids, "<u4", row.length).tolist()
    encode = Tokenizer.from_file(tokenizer_file).encode
    assert tokens == {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in rows
    }

    for row in packed_df.orderBy("offset").collect():
        assert (
            4 * row.offset == len(sequences[row.sequence_id])
            and row.offset + row.length <= 128
        )
        sequences[row.sequence_id] += row.ids
    assembled_df = packing.assemble_sequences(packed_df).select("sequence_id", "ids")
    assert dict(assembled_df.collect()) == sequences
    assert len(sequences) <= 1.015 * sum(map(len, tokens.values())) / 128


def test_preserves_duplicate_rows_and_conflicting_columns(spark, tokenizer_file):
    pieces_df = packing.tokenize_and_split(
        documents(spark, [(1, "a b")] * 3), tokenizer_file, 6
    )
    packed_rows = packing.pack_pieces(add_conflicting_columns(pieces_df), 6).collect()
    assert sorted(row.offset for row in packed_rows) == [0, 0, 3]
    assert {row[5:-2] for row in packed_rows} == {CONFLICTING_COLUMNS}


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert packing.pack_pieces(
        packing.tokenize_and_split(documents(spark, []), tokenizer_file)
    ).isEmpty()

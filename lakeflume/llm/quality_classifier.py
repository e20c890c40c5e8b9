"""Document quality scoring with an additive model over full-text features.

The features need no vocabulary, so one model works for any language with space-delimited words.
They are computed in one pass over the corpus and joined to the labels without the texts.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflume.llm.additive_model import AdditiveModel, BoostingConfig, fit
from lakeflume.llm.arrays import (
    HashedWords,
    build_byte_lookup,
    hash_ngrams,
    ragged_indices,
    run_start_mask,
    hash_words,
    get_text_buffers,
)
from lakeflume.llm.frames import apply_text_udf, spread
from lakeflume.scratch import materialize

MAX_TRAINING_ROWS = 50_000

CHARACTER_KINDS = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t\v\f\r",
    "line_breaks": "\n",
    "stops": ".?",
    "commas": ",;:",
    "exclamations": "!",
    "symbols": "#*$%&|<>=@^_~\\{}[]",
}
FEATURES = (
    "n_words",
    "bytes_per_word",
    *(f"share_of_{kind}" for kind in CHARACTER_KINDS),
    "repeated_words",
    "repeated_pairs",
    "repeated_five_grams",
    "repeated_lines",
)


def extract_features(docs: DataFrame) -> DataFrame:
    """Return a materialized table of ``doc_id`` and a ``features`` array in ``FEATURES`` order."""
    features = apply_text_udf(_compute_features, "array<float>").alias("features")
    return materialize(spread(docs).select("doc_id", features), "features")


def train(
    doc_features: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model to the ``quality`` label (0 or 1) of each ``doc_id`` in ``labels``.

    Training uses at most ``max_rows`` labelled documents, sampled by id hash. Label rows with nulls
    are ignored, duplicate labels count once, and conflicting labels are averaged.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1))
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(valid_labels.count() or 1))
    sampled_labels = (
        valid_labels.filter(sample_key < max_rows)
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    training_data = (
        doc_features.join(
            F.broadcast(sampled_labels.orderBy(sample_key, "doc_id").limit(max_rows)),
            "doc_id",
        )
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    return fit(
        _to_feature_matrix(training_data["features"].combine_chunks()),
        training_data["quality"].to_numpy(),
        config,
    )


def score(doc_features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the predicted probability of being high quality."""

    def predict_probability(features: pa.Array) -> pa.Array:
        return pa.array(model.probability(_to_feature_matrix(features)))

    return doc_features.select(
        "doc_id", F.arrow_udf(predict_probability, "double")("features").alias("score")
    )


def classify_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Train on the labelled documents and return ``doc_id`` and ``score`` for every row.

    Scores depend only on the text. Null texts are scored as empty strings, and long texts are not
    truncated. Duplicate rows and rows with a null id are all scored. If there are no valid labels,
    every score is 0.5. Empty input gives empty output, and extra columns are ignored.
    """
    doc_features = extract_features(docs)
    return score(doc_features, train(doc_features, labels, max_rows))


def _compute_features(texts: pa.Array) -> pa.Array:
    data, bounds = get_text_buffers(texts)
    n_bytes = np.maximum(np.diff(bounds), 1)
    byte_to_kind = np.zeros(256, np.uint8)
    for kind, chars in enumerate(CHARACTER_KINDS.values(), 1):
        byte_to_kind[list(chars.encode())] = kind
    kinds = byte_to_kind.take(data)
    char_ratios = (
        np.diff(np.searchsorted(np.flatnonzero(kinds == kind), bounds)) / n_bytes
        for kind in range(1, len(CHARACTER_KINDS) + 1)
    )

    words = hash_words(texts)
    lines = hash_words(texts, ~build_byte_lookup(b"\n"))
    n_words = np.diff(words.bounds)
    repetition_ratios = [
        *(_repeated_ngram_ratio(words, n) for n in (1, 2, 5)),
        _repeated_ngram_ratio(lines, 1),
    ]
    matrix = np.column_stack(
        [n_words, n_bytes / np.maximum(n_words, 1), *char_ratios, *repetition_ratios]
    )
    offsets = np.arange(0, matrix.size + 1, len(FEATURES))
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.float32).ravel())


def _repeated_ngram_ratio(words: HashedWords, n: int) -> np.ndarray:
    """Return the fraction of each text's word n-grams that duplicate an earlier one."""
    counts = np.maximum(np.diff(words.bounds) - n + 1, 0)
    text_idx, positions = ragged_indices(counts)
    index_bits = np.uint64(len(counts).bit_length())
    ngrams = hash_ngrams(words.hashes, n)[words.bounds[text_idx] + positions]
    sorted_keys = np.sort(
        text_idx.view(np.uint64) << 64 - index_bits | ngrams >> index_bits
    )
    return np.bincount(
        text_idx[~run_start_mask(sorted_keys)], minlength=len(counts)
    ) / np.maximum(counts, 1)


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))

"""The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) with bit-sampling LSH.

A random walk scans the words of a window. At each step it emits the current word, then advances
based on a pseudorandom bit derived from the step and the word. The walks of two texts diverge at an
edit and soon realign, which maps a small edit distance to a small Hamming distance. The words
emitted at a few sampled steps therefore form a locality-sensitive hash (LSH) key.
"""

from typing import Self

import numpy as np

from lakeflume.llm.arrays import HASH_MULTIPLIER, mix64

SAMPLED_STEPS = 4
KEYS_PER_WALK = 4
MAX_WALKS = 512
CALIBRATION_TRIALS = 600


def embed(
    hashes: np.ndarray, starts: np.ndarray, num_steps: int, num_walks: int
) -> np.ndarray:
    """Return the word offset of each walk from its start, indexed by (step, walk, start)."""
    counters = (np.arange(1, num_steps)[:, None] << 32 | np.arange(num_walks)).astype(
        np.uint64
    )
    offsets = np.zeros((num_steps, num_walks, len(starts)), np.int16)
    for step, multipliers in enumerate(mix64(counters)[..., None] | 1):
        step_hashes = hashes.take(starts + offsets[step], mode="clip") * multipliers
        offsets[step + 1] = offsets[step] + (step_hashes.view(np.int64) < 0)
    return offsets


class WalkKeySampler:
    """Generates LSH keys for windows of ``width`` words from independent random walks."""

    def __init__(self, width: int, num_walks: int) -> None:
        self.width, self.walks = width, num_walks
        # A walk takes two steps per word on average. Use stratified sampling of the steps so that
        # a key depends on several different words.
        self._steps = 2 * width
        jitter = np.random.default_rng(width).random(
            (num_walks, KEYS_PER_WALK, SAMPLED_STEPS)
        )
        fractions = (np.arange(SAMPLED_STEPS) + jitter) / SAMPLED_STEPS
        self._sampled = (fractions * self._steps).astype(int)

    @classmethod
    def for_recall(cls, width: int, length: int, num_edits: int, recall: float) -> Self:
        """Return the sampler with the fewest walks that reaches the target ``recall``.

        The embedding's theoretical distortion bound is far above its typical distortion, so recall
        is measured on random passages of ``length`` words and copies with ``num_edits`` edits.
        """
        originals, edited = _generate_edited_passages(length, num_edits)
        starts = np.arange(0, originals.size, originals.shape[1])
        num_walks = 32
        while num_walks <= MAX_WALKS:
            sampler = cls(width, num_walks)
            original_keys, edited_keys = (
                sampler.keys(passages.ravel(), starts)
                for passages in (originals, edited)
            )
            recalls = np.logical_or.accumulate(
                original_keys == edited_keys, axis=1
            ).mean(axis=0)
            if recalls[-1] >= recall:
                return cls(
                    width, int(np.argmax(recalls >= recall)) // KEYS_PER_WALK + 1
                )
            num_walks *= 2
        raise ValueError(
            f"a recall of {recall} is out of reach at {num_edits} edits in {length} words"
        )

    def keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a row of LSH keys, ordered by walk, for the window of ``hashes`` at each start."""
        offsets = embed(hashes, starts, self._steps, self.walks)
        walk_ids = np.arange(self.walks)[:, None]
        keys = mix64(
            (walk_ids * KEYS_PER_WALK + np.arange(KEYS_PER_WALK)).astype(np.uint64)
        )[..., None]
        for steps in np.moveaxis(self._sampled, -1, 0):
            word_offsets = offsets[steps, walk_ids]
            word_hashes = hashes.take(starts + word_offsets, mode="clip") * (
                word_offsets < self.width
            )
            keys = (keys + word_hashes) * HASH_MULTIPLIER
        return keys.reshape(self.walks * KEYS_PER_WALK, -1).T


def _generate_edited_passages(
    length: int, num_edits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Generate random passages and copies with random edits in their first ``length`` words."""
    rng = np.random.default_rng(0)
    columns = np.arange(2 * length)
    shape = (2, CALIBRATION_TRIALS, len(columns))
    originals, replacements = rng.integers(1 << 64, size=shape, dtype=np.uint64)
    indices = np.tile(columns, (CALIBRATION_TRIALS, 1))
    for _ in range(num_edits):
        edit_pos = rng.integers(length, size=(CALIBRATION_TRIALS, 1))
        # Source indices from the edit position onward shift by -1 for an insertion, 0 for a
        # substitution and 1 for a deletion.
        shift = rng.integers(-1, 2, size=(CALIBRATION_TRIALS, 1))
        indices = np.take_along_axis(
            indices, (columns + shift * (columns >= edit_pos)) % len(columns), 1
        )
        indices[(columns == edit_pos) & (shift <= 0)] = -1
    return originals, np.where(
        indices < 0, replacements, np.take_along_axis(originals, indices, 1)
    )

"""Synthetic documents and pure-Python reference implementations for the operator tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

SYLLABLES = "ba ko ri ten mu sol é na vi dor ü pa lim shu ge".split()
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "owner",
    "key",
    "keys",
    "node",
    "digest",
    "bytes",
    "spans",
    "number",
    "line",
    "exact",
    "near",
    "requests",
    "hits",
    "count",
    "first",
    "rule",
    "row",
    "features",
    "n_words",
    "shard",
    "other2",
    "Leaks",
    "odd.name",
)


def words(seed: int, num_words: int) -> list[str]:
    """Generate synthetic words deterministically from a seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int, line_words: int = 25) -> str:
    """Generate synthetic text with ``line_words`` words per line."""
    tokens = words(seed, num_words)
    return "\n".join(
        " ".join(tokens[i : i + line_words]) for i in range(0, num_words, line_words)
    )


def apply_random_edits(
    tokens: Sequence[str], num_edits: int, rng: random.Random, vocabulary: Sequence[str]
) -> list:
    """Return a copy of ``tokens`` with random insertions, substitutions and deletions."""
    edited = list(tokens)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited) or 1)
        op = rng.choice(["insert", "change", "delete"])
        edited[pos : pos + (op != "insert")] = (
            [] if op == "delete" else [rng.choice(vocabulary)]
        )
    return edited


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_df(spark, "doc_id long, text string", rows)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns or need quoting."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def levenshtein(source: Sequence, target: Sequence, anywhere: bool = False) -> int:
    """Return the edit distance to ``target``, or to its closest substring if ``anywhere`` is set."""
    row = [0 if anywhere else j for j in range(len(target) + 1)]
    for i, source_token in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_token in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_token != target_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if anywhere else row[-1]

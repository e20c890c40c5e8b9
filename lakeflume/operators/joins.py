"""Skew-tolerant joins of a large fact table to a dimension table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lakeflume.functions.text import column
from lakeflume.operators.salting import SALT_COLUMN, SaltingPlan, key_hash

MAX_BROADCAST_BYTES = 128 << 20
MAX_BROADCAST_HASHES = 2_000_000

_BYTES_PER_CELL = 8


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether ``df`` is within both the session's broadcast threshold and ``max_bytes``.

    Spark's statistics rule out a large table, or one of unknown size, without a scan. They reflect
    compressed file sizes and can be far too low, so a table that passes is then measured.
    """
    if not is_within_broadcast_threshold(df):
        return False
    non_numeric = (
        column(f.name) for f in df.schema if not isinstance(f.dataType, NumericType)
    )
    lengths = (F.zeroifnull(F.octet_length(col.cast("string"))) for col in non_numeric)
    row_bytes = sum(lengths, F.lit(_BYTES_PER_CELL * len(df.columns)).cast("long"))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def is_within_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    typical: Callable[[], DataFrame] | None = None,
    expected: Sequence[tuple] = (),
    pinned: list[DataFrame] | None = None,
) -> DataFrame:
    """Join facts to a dimension; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    A dimension that ``fits_broadcast`` is broadcast. Otherwise both sides are shuffled, with the
    hot keys salted. Hot keys are detected in the facts, or in the batch DataFrame that ``typical``
    returns if the facts are streaming or expensive to compute. The key values in ``expected`` are
    salted regardless of their frequency.

    If ``pinned`` is given, a shuffled dimension is cached so that a stream does not reshuffle it
    for every micro-batch. It is appended to that list for the caller to unpersist.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup cannot keep unmatched dimension rows, as a {how} join would"
        )
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(keys), how)
    salting = SaltingPlan.measure(
        facts if typical is None else typical(), keys, expected=expected
    )
    dimension = salting.replicate(dimension)
    if pinned is not None:
        pinned.append(dimension := salting.pin(dimension))
    # Force a sort-merge join; otherwise Spark may underestimate the facts and broadcast them.
    return (
        salting.spread(facts)
        .join(dimension.hint("merge"), salting.join_keys, how)
        .drop(SALT_COLUMN)
    )


def enrich(facts: DataFrame, dimension: DataFrame, key: str, prefix: str) -> DataFrame:
    """Inner join facts to a dimension, adding ``prefix`` to conflicting dimension column names."""
    renamed = dimension.withColumnsRenamed(
        {
            name: prefix + name
            for name in dimension.columns
            if name != key and name in facts.columns
        }
    )
    dimension_columns = [name for name in renamed.columns if name != key]
    return lookup_join(facts, renamed, [key]).select(*facts.columns, *dimension_columns)


def preaggregated_join(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Inner join for aggregations, collapsing duplicate facts into a row with a ``repeats`` count.

    Pass only the fact columns that the aggregation needs, so a hot key is reduced to one row per
    output group before the shuffle. Large fact tables skip pre-aggregation and its shuffle if the
    dimension ``fits_broadcast``; for small ones, that size check would cost more than it saves.
    """
    fact_counts = facts.groupBy(*facts.columns).agg(F.count("*").alias("repeats"))
    if is_within_broadcast_threshold(facts):
        return fact_counts.join(dimension, key)
    if fits_broadcast(dimension):
        return facts.withColumn("repeats", F.lit(1).cast("long")).join(
            F.broadcast(dimension), key
        )
    return fact_counts.join(dimension.hint("merge"), key)


def null_safe_lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a ``lookup_join`` on grouping keys using null-safe equality."""
    key_struct = F.struct(*keys).alias("_group")
    keyed_lookup = lookup.select("*", key_struct).drop(*keys)
    return lookup_join(df.select("*", key_struct), keyed_lookup, ["_group"]).drop(
        "_group"
    )


def prefilter_by_keys(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    max_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Return a superset of the existing rows whose keys match an incoming row (null-safe).

    This avoids shuffling a large table for a small batch. Rows outside each key's incoming range
    are skipped at the scan. If there are at most ``max_hashes`` distinct incoming keys, their
    hashes are broadcast to drop nearly all other unmatched rows. ``incoming`` is read twice.
    """
    if is_within_broadcast_threshold(existing):
        return existing
    ranges = (F.array(F.min(key), F.max(key)) for key in keys)
    hash_count, *bounds = incoming.agg(
        F.count_distinct(key_hash(keys)), *ranges
    ).first()
    for key, (lower, upper) in zip(keys, bounds):
        existing = existing.filter(
            F.col(key).between(lower, upper) | F.col(key).isNull()
        )
    if hash_count > max_hashes:
        return existing
    hashes = incoming.select(key_hash(keys).alias("_delivered")).distinct()
    return existing.join(
        F.broadcast(hashes), key_hash(keys) == F.col("_delivered"), "left_semi"
    )

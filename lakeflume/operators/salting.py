"""Key salting to distribute the hot keys of a skewed join across tasks."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflume.operators.sketches import approx_frequent_values

_log = logging.getLogger(__name__)

SALT_COLUMN = "_salt"

_MIN_HOT_KEY_SHARE = 0.001
_EXPECTED_SHARE = 1 / 3
# Salted keys are hash partitioned, so each task needs many salts for the load to be balanced.
_SALTS_PER_TASK = 32


def key_hash(keys: Sequence[str]) -> Column:
    """Return a non-null 64-bit hash of the keys; equal 32-bit and 64-bit ids hash the same."""
    return F.xxhash64(*(F.col(key).cast("string") for key in keys))


@dataclass(frozen=True)
class SaltingPlan:
    """A plan for a join across ``tasks`` tasks that salts only the hot keys.

    ``salts`` maps each hot key's hash to its salt count. The count is proportional to the key's
    share of the rows, so the total grows only with the number of tasks. Hash collisions are
    harmless: the colliding key is salted as well.
    """

    keys: tuple[str, ...]
    salts: Mapping[int, int]
    tasks: int

    @classmethod
    def measure(
        cls,
        facts: DataFrame,
        keys: Sequence[str],
        max_tasks: float = math.inf,
        expected: Sequence[tuple] = (),
    ) -> SaltingPlan:
        """Plan salts for keys with at least half an average task's rows (about 1,000 keys at most).

        Each ``expected`` key value is assumed to account for at least a third of the rows.
        """
        tasks = min(
            int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")), max_tasks
        )
        hashes = facts.select(key_hash(keys).alias("key_hash"))
        hot_keys = approx_frequent_values(
            hashes, ["key_hash"], max(0.5 / tasks, _MIN_HOT_KEY_SHARE)
        ).collect()
        shares = {int(row.key_value): row.share for row in hot_keys}
        if expected:
            key_structs = (F.struct(*map(F.lit, values)) for values in expected)
            one_row = facts.sparkSession.range(1, numPartitions=1)
            expected_keys = one_row.select(F.inline(F.array(*key_structs))).toDF(*keys)
            for (hash_value,) in expected_keys.select(key_hash(keys)).collect():
                shares[hash_value] = max(shares.get(hash_value, 0), _EXPECTED_SHARE)
        salts = {
            key: math.ceil(share * tasks * _SALTS_PER_TASK)
            for key, share in shares.items()
        }
        _log.info(
            "Joining on %s in %d tasks, with %d hot keys salted",
            keys,
            tasks,
            len(salts),
        )
        return cls(tuple(keys), salts, tasks)

    @property
    def join_keys(self) -> list[str]:
        """The join columns, including the salt column if any key is salted."""
        return [*self.keys, SALT_COLUMN] if self.salts else list(self.keys)

    def spread(self, facts: DataFrame) -> DataFrame:
        """Add a salt column that distributes the rows of each hot key across its salts.

        The salt is derived from the row and its input partition id, so duplicate rows are also
        distributed and a retried task assigns the same salts.
        """
        if not self.salts:
            return facts
        salt = F.pmod(
            F.hash(*facts.columns, F.spark_partition_id()), self._salt_count()
        )
        return facts.withColumn(SALT_COLUMN, F.when(self._is_hot(), salt).otherwise(0))

    def replicate(self, dimension: DataFrame) -> DataFrame:
        """Replicate the dimension rows of each hot key once per salt."""
        if not self.salts:
            return dimension
        max_salt = F.when(self._is_hot(), self._salt_count() - 1).otherwise(0)
        return dimension.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt))
        )

    def pin(self, df: DataFrame) -> DataFrame:
        """Partition, sort and cache a salted input so repeated joins skip its shuffle and sort."""
        keys = self.join_keys
        return df.repartition(self.tasks, *keys).sortWithinPartitions(*keys).persist()

    def _is_hot(self) -> Column:
        return key_hash(self.keys).isin(*self.salts)

    def _salt_count(self) -> Column:
        hashes = F.lit(list(self.salts)).cast("array<long>")
        counts = list(self.salts.values())
        return F.map_from_arrays(hashes, F.lit(counts))[key_hash(self.keys)]

"""The gold table, rebuilt by the batch job and refreshed incrementally as new results arrive."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflume import scratch
from lakeflume.operators.cleaning import cast_to_schema, normalize_text
from lakeflume.operators.joins import prefilter_by_keys
from lakeflume.operators.means import (
    mean_columns,
    merge_totals,
    merge_totals_exprs,
    total_column_names,
)
from lakeflume.plans.silver import SilverResults
from lakeflume.plans.summaries import pair_totals
from lakeflume.schemas import (
    ATHLETE_SCHEMA,
    ATHLETES,
    GOLD,
    GROUP_KEYS,
    MEASURES,
    SUMMARY_PAYLOAD_SCHEMA,
)
from lakeflume.sources.parquet import Layer

_METRIC_COLUMNS = ("pair_count", "avg_height", "avg_weight")


class GoldTable:
    """Per-group averages, stored with their underlying totals to support incremental updates.

    Silver and gold cannot be written in one atomic operation, so every gold row stores a hash of
    the silver file paths it was computed from. If the hash differs at the next refresh, because a
    run was interrupted or another job changed silver, gold is rebuilt first.
    """

    def __init__(self, silver: Layer, gold: Layer) -> None:
        self.athletes = silver.table(ATHLETES)
        self.results = SilverResults.of(silver)
        self.stored = gold.table(GOLD)

    def averages(self) -> DataFrame:
        """Return the per-group means and the time they were computed."""
        return self.stored.read().select(*SUMMARY_PAYLOAD_SCHEMA.names)

    def counted(self) -> DataFrame:
        """Return means with ``pair_count`` and ``new_pair_count`` (added by the last refresh)."""
        return self.stored.read().select(
            *GROUP_KEYS, "pair_count", "new_pair_count", *_METRIC_COLUMNS[1:]
        )

    def rebuild(self) -> None:
        """Recompute all groups from the full silver tables."""
        silver = self._silver()
        group_totals = _aggregate_group_totals(*silver).withColumn(
            "new_pair_count", F.lit(0).cast("long")
        )
        self.stored.replace(_to_gold_rows(group_totals, _compute_version(*silver)))

    def refresh(self, results: DataFrame) -> None:
        """Append the raw results missing from silver, and upsert the affected gold groups.

        Silver is read only for the years in the incoming results. Gold has one row per combination
        of a few categorical columns, and is rewritten in full.
        """
        if not self._is_current():
            self.rebuild()
        with scratch.cached(normalize_text(results)) as incoming_results:
            with scratch.staged(
                self.results.unseen(incoming_results), "new-results"
            ) as new_results:
                if not new_results.isEmpty():
                    self.results.append(new_results)
                    version = _compute_version(*self._silver())
                    self.stored.rewrite(
                        _to_gold_rows(self._with_gains(new_results), version)
                    )

    def _with_gains(self, new_results: DataFrame) -> DataFrame:
        athletes = cast_to_schema(self.athletes.read(), [ATHLETE_SCHEMA["athlete_id"]])
        new_totals = _aggregate_group_totals(
            prefilter_by_keys(athletes, new_results, ["athlete_id"]), new_results
        )
        existing_totals = self.stored.read().select(
            *GROUP_KEYS, *total_column_names(MEASURES)
        )
        return (
            new_totals.withColumn("gained", F.col("pair_count"))
            .unionByName(existing_totals.withColumn("gained", F.lit(0)))
            .groupBy(*GROUP_KEYS)
            .agg(*merge_totals_exprs(MEASURES), F.sum("gained").alias("new_pair_count"))
        )

    def _silver(self) -> tuple[DataFrame, DataFrame]:
        return self.athletes.recover().read(), self.results.stored.recover().read()

    def _is_current(self) -> bool:
        if not self.stored.recover().exists():
            return False
        return self.stored.read().select("silver_version").first() == (
            _compute_version(*self._silver()),
        )


def compare_gold(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each group's old and new pair count and means from two ``counted`` snapshots."""
    old_metrics = before.withColumnsRenamed(
        {name: f"old_{name}" for name in _METRIC_COLUMNS}
    )
    metric_columns = [*(f"old_{name}" for name in _METRIC_COLUMNS), *_METRIC_COLUMNS]
    return (
        old_metrics.unionByName(after, allowMissingColumns=True)
        .groupBy(*GROUP_KEYS)
        .agg(*(F.max(name).alias(name) for name in metric_columns))
        .fillna({"old_pair_count": 0, "pair_count": 0})
    )


def _aggregate_group_totals(athletes: DataFrame, results: DataFrame) -> DataFrame:
    return merge_totals(pair_totals(athletes, results), GROUP_KEYS, MEASURES)


def _to_gold_rows(group_totals: DataFrame, version: str) -> DataFrame:
    return group_totals.select(
        *GROUP_KEYS,
        *mean_columns(MEASURES),
        F.current_timestamp().alias("timestamp"),
        *total_column_names(MEASURES),
        "new_pair_count",
        F.lit(version).alias("silver_version"),
    )


def _compute_version(*tables: DataFrame) -> str:
    files = sorted(file for table in tables for file in table.inputFiles())
    return hashlib.sha256("\n".join(files).encode()).hexdigest()[:16]

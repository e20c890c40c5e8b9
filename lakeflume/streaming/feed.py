"""The decoded result stream and its stream-static joins with athlete data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lakeflume.operators.joins import lookup_join
from lakeflume.plans.athletes import aggregate_athlete_totals, filter_measured_athletes
from lakeflume.plans.messages import decode_results
from lakeflume.schemas import PLACEHOLDER_IDS
from lakeflume.scratch import materialize
from lakeflume.sources.topics import Topic
from lakeflume.streaming.runner import StreamSettings
from lakeflume.streaming.segments import open_topic

# Fraction of the topic sample that is decoded to detect hot athlete keys.
_PROBE_SHARE = 0.02


@dataclass(frozen=True)
class ResultFeed:
    """A reader for the result topic, configured with one job's stream settings."""

    topic: Topic
    settings: StreamSettings

    def messages(self) -> DataFrame:
        """Return the stream of raw messages."""
        return open_topic(self.topic, self.settings)

    def results(self) -> DataFrame:
        """Return the stream of decoded messages."""
        return decode_results(self.messages())

    def join(
        self, results: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join decoded messages to a lookup table on ``athlete_id``.

        For runs with many micro-batches, a file-backed table is materialized at startup. The stream
        would not see new files anyway, and this avoids shuffling the table on every micro-batch
        or failing if it is overwritten.

        Stateful streams get no adaptive skew handling, so hot keys are salted if the table is too
        large to broadcast. These are the placeholder IDs and the IDs in the settings, even if the
        topic is still empty, plus any hot keys detected in a sample of the topic.
        """

        def sample_results() -> DataFrame:
            return decode_results(self.topic.glimpse().sample(_PROBE_SHARE, seed=0))

        is_static = self.settings.cache_athletes or bool(lookup_df.inputFiles())
        should_materialize = is_static and self.settings.has_many_batches
        return lookup_join(
            results,
            materialize(lookup_df, "athletes") if should_materialize else lookup_df,
            ["athlete_id"],
            how,
            typical=sample_results,
            expected=[
                (athlete_id,)
                for athlete_id in (*PLACEHOLDER_IDS, *self.settings.hot_athletes)
            ],
            pinned=self.settings.supports.caches if should_materialize else None,
        )

    def pairs(
        self,
        results: DataFrame,
        athletes: DataFrame,
        attribute_cols: Sequence[str] = ("sex", "country_noc"),
    ) -> DataFrame:
        """Join messages to athlete totals aggregated from rows that have both measures."""
        return self.join(
            results,
            aggregate_athlete_totals(
                filter_measured_athletes(athletes), attribute_cols
            ),
        )

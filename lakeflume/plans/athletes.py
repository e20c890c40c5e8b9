"""Views of the athlete dimension for joining to results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflume.functions.measures import (
    PLAUSIBLE_RANGES,
    normalize_height_to_cm,
    is_plausible,
    parse_lenient_number,
    strip_unit,
)
from lakeflume.functions.parsing import finite_or_null
from lakeflume.functions.text import clean_text
from lakeflume.operators.cleaning import drop_null_rows, to_numeric
from lakeflume.operators.means import aggregate_totals
from lakeflume.schemas import MEASURES


def cast_measures(athletes: DataFrame) -> DataFrame:
    """Cast height and weight to numbers; unparseable values become null."""
    return to_numeric(athletes, MEASURES)


def cast_finite_measures(athletes: DataFrame) -> DataFrame:
    """Cast height and weight to numbers; unparseable and non-finite values become null."""
    return cast_measures(athletes).withColumns(
        {name: finite_or_null(F.col(name)) for name in MEASURES}
    )


def filter_measured_athletes(athletes: DataFrame) -> DataFrame:
    """Return the rows used by streaming jobs: both measures numeric, including outliers and NaN."""
    return drop_null_rows(cast_measures(athletes), MEASURES)


def filter_plausible_athletes(athletes: DataFrame) -> DataFrame:
    """Return the rows whose height and weight are both within plausible human ranges."""
    return cast_measures(athletes).filter(
        is_plausible("height") & is_plausible("weight")
    )


def aggregate_athlete_totals(
    athletes: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Aggregate measure totals by ``athlete_id`` and the ``attributes`` columns.

    Joining these totals instead of the raw rows avoids fan-out when an id has many rows.
    """
    return aggregate_totals(
        cast_measures(athletes), ["athlete_id", *attributes], MEASURES
    )


def build_athlete_lookup(athletes: DataFrame) -> DataFrame:
    """Return one row per id, with ``is_measured`` true if any of its rows has both measures."""
    has_measures = F.col("height").isNotNull() & F.col("weight").isNotNull()
    by_id = cast_measures(athletes).groupBy("athlete_id")
    return by_id.agg(F.bool_or(has_measures).alias("is_measured"))


def build_join_outcome_counts(measured_alias: str) -> list[Column]:
    """Return aggregates that count each outcome of a left join to ``build_athlete_lookup``."""
    has_id = F.col("athlete_id").isNotNull()
    is_measured = F.col("is_measured")
    return [
        F.count_if(~has_id).alias("no_id_count"),
        F.count_if(has_id & is_measured.isNull()).alias("unknown_count"),
        F.count_if(~is_measured).alias("unmeasured_count"),
        F.count_if(is_measured).alias(measured_alias),
    ]


def add_normalized_measures(athletes: DataFrame) -> DataFrame:
    """Add leniently parsed ``height_cm`` and ``weight_kg``; implausible values become null.

    Handles units, decimal commas, ranges and heights in metres.
    """
    column_map = {"height": "height_cm", "weight": "weight_kg"}
    return (
        athletes.withColumns(
            {target: clean_text(source) for source, target in column_map.items()}
        )
        .withColumns(
            {
                target: strip_unit(F.col(target), source)
                for source, target in column_map.items()
            }
        )
        .withColumns(
            {
                target: parse_lenient_number(F.col(target))
                for target in column_map.values()
            }
        )
        .withColumn("height_cm", normalize_height_to_cm(F.col("height_cm")))
        .withColumns(
            {
                target: F.when(
                    F.col(target).between(*PLAUSIBLE_RANGES[source]), F.col(target)
                )
                for source, target in column_map.items()
            }
        )
    )

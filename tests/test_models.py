"""Tests that the models score the expected rows and are accurate on held-out data."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from lakeflume.queries import models
from tests import datasets
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows


def assert_function_of(features: slice, rows: list[tuple]) -> None:
    predictions = defaultdict(set)
    for row in rows:
        predictions[row[features]].add(row[-1])
    assert all(len(values) == 1 for values in predictions.values())


def test_weight_imputation_covers_plausible_heights_and_beats_mean_baseline(
    spark, any_dataset
):
    rows = collect_rows(models.impute_weights(spark, any_dataset))
    assert_same_rows(
        [row[:-1] for row in rows],
        fetch_sql_rows(any_dataset, models.WEIGHT_SPLITS_SQL),
    )
    assert np.isfinite([row[-1] for row in rows]).all()
    assert_function_of(slice(1, 3), rows)

    train = [weight for *_, weight, split, _ in rows if split == "train"]
    if len(train) >= 1000:
        actual, predicted = np.array(
            [(row[3], row[5]) for row in rows if row[4] == "test"]
        ).T
        assert (
            np.abs(actual - predicted).mean()
            <= 0.75 * np.abs(actual - np.mean(train)).mean()
        )


def test_predict_medals_scores_every_holdout_entry(spark, any_dataset):
    rows = collect_rows(models.predict_medals(spark, any_dataset))
    assert_same_rows(
        [row[:-1] for row in rows],
        fetch_sql_rows(any_dataset, models.SCORED_ENTRIES_SQL),
    )
    assert all(0 <= row[-1] <= 1 for row in rows)
    assert_function_of(slice(3, 9), rows)


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_predict_medals_meets_holdout_auc_threshold(spark, name):
    scored = models.predict_medals(spark, datasets.generated(name))
    pdf = pd.DataFrame(collect_rows(scored.select("won_medal", "medal_probability")))
    positives = pdf[0].sum()
    negatives = (~pdf[0]).sum()
    u_statistic = pdf[1].rank()[pdf[0]].sum() - positives * (positives + 1) / 2
    assert u_statistic / (positives * negatives) >= 0.7


def test_medal_probability_is_zero_without_positive_training_labels(spark, tmp_path):
    data_dir = datasets.write(
        tmp_path,
        athlete_bio=[{"athlete_id": 1, "height": "180", "weight": "80"}],
        athlete_event_results=[
            {"athlete_id": 1, "edition_year": year} for year in (2008, 2012)
        ],
    )
    assert collect_rows(
        models.predict_medals(spark, data_dir).select("medal_probability")
    ) == [(0.0,)]


def test_athletes_are_assigned_to_nearest_of_six_compact_clusters(spark, any_dataset):
    rows = collect_rows(models.physique_clusters(spark, any_dataset))
    assert_same_rows(
        [row[:3] for row in rows],
        fetch_sql_rows(any_dataset, models.PLAUSIBLE_ATHLETES_SQL),
    )
    if not rows:
        return
    clusters = sorted({row[3:] for row in rows}, key=lambda cluster: cluster[1:])
    assert [cluster[0] for cluster in clusters] == [1, 2, 3, 4, 5, 6]

    points = np.array([row[1:3] for row in rows])
    centroids = np.array([row[4:] for row in rows])
    squared_distances = ((points - centroids) ** 2).sum(axis=1)
    for _, *centroid in clusters:
        assert (
            squared_distances <= ((points - centroid) ** 2).sum(axis=1) + 1e-9
        ).all()
    assert squared_distances.sum() <= 0.25 * ((points - points.mean(axis=0)) ** 2).sum()


def test_distinct_points_become_centroids_when_fewer_than_k(spark, tmp_path):
    rows = [(1, "190", "90"), (2, "160", "50"), (None, "160", "50")]
    athletes = [dict(zip(("athlete_id", "height", "weight"), row)) for row in rows]
    clusters = models.physique_clusters(
        spark, datasets.write(tmp_path, athlete_bio=athletes)
    )
    short = (160.0, 50.0, 1, 160.0, 50.0)
    tall = (190.0, 90.0, 2, 190.0, 90.0)
    assert_same_rows(clusters, [(1, *tall), (2, *short), (None, *short)])

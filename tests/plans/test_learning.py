"""Test that models beat baselines on held-out data, are deterministic, and avoid data leakage."""

import numpy as np
import pytest

from tallyfold.plans.players.forecast import next_season_points_forecast
from tallyfold.plans.site.predictions import churn_prediction, user_activity_segments
from tests.builders import make_hit, jan, report
from tests.compare import collect_sorted_rows, run_sql

CHURN_OUTCOMES = """
SELECT user_id,
    DATE '2023-01-31' - max(day) FILTER (day <= DATE '2023-01-31') AS days_away,
    NOT bool_or(day BETWEEN DATE '2023-02-01' AND DATE '2023-02-28') AS churned
FROM (SELECT user_id, event_time::DATE AS day FROM site_events WHERE user_id IS NOT NULL)
GROUP BY user_id
HAVING days_away < 32
ORDER BY user_id
"""

WEEKDAY_DAYS = """
SELECT user_id, [len([day FOR day IN days IF isodow(day) = n]) FOR n IN range(1, 8)] AS weekday_days
FROM (
    SELECT user_id, list(DISTINCT event_time::DATE) AS days
    FROM site_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY user_id
)
ORDER BY user_id
"""


@pytest.fixture
def source_dir(data_dir):
    return str(data_dir / "sf0.01")


def area_under_roc(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_churn_model_beats_recency_baseline_without_leakage(spark, source_dir, sources):
    predictions = collect_sorted_rows(churn_prediction(spark, source_dir))
    users, probabilities, churned = map(np.array, zip(*predictions))
    expected = run_sql(CHURN_OUTCOMES, source_dir).to_pydict()
    assert (list(users), list(churned)) == (expected["user_id"], expected["churned"])
    recency_auc = area_under_roc(np.array(expected["days_away"]), churned)
    assert area_under_roc(probabilities, churned) > recency_auc
    assert np.mean((probabilities - churned) ** 2) < np.var(churned)

    past_events = run_sql(
        "FROM site_events WHERE event_time < '2023-02-01' ORDER BY url", source_dir
    )
    past_only_df = churn_prediction(spark, sources(site_events=past_events.to_pylist()))
    assert collect_sorted_rows(past_only_df, "user_id", "churn_probability") == [
        row[:2] for row in predictions
    ]


@pytest.mark.parametrize(
    "earlier", [[], [make_hit(2, jan(1))]], ids=["no examples", "one outcome"]
)
def test_churn_prediction_handles_insufficient_training_data(spark, sources, earlier):
    input_dir = sources(
        site_events=[
            make_hit(1, jan(30)),
            make_hit(None, jan(30)),
            make_hit(3, None),
            *earlier,
        ]
    )
    predictions = churn_prediction(spark, input_dir).collect()
    assert len(predictions) == 1 + len(earlier)
    assert all(0 <= row.churn_probability <= 1 for row in predictions)


def test_segmentation_converges_beats_baseline_and_is_deterministic(
    spark, source_dir, configure
):
    rows = collect_sorted_rows(user_activity_segments(spark, source_dir))
    users, vectors, segments, distances = map(np.array, zip(*rows))
    expected = run_sql(WEEKDAY_DAYS, source_dir).to_pydict()
    assert (list(users), vectors.tolist()) == (
        expected["user_id"],
        expected["weekday_days"],
    )

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [vectors[labels == label].mean(axis=0) for label in range(4)]
        )
        return ((vectors[:, None] - centroids) ** 2).sum(axis=2)

    row_indices = np.arange(len(rows))
    centroid_distances = compute_squared_distances(segments)
    assert distances == pytest.approx(centroid_distances[row_indices, segments])
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-9) >= 0.99
    baseline_labels = np.digitize(vectors.sum(axis=1), [2, 5, 15])
    assert (
        distances.sum()
        < compute_squared_distances(baseline_labels)[row_indices, baseline_labels].sum()
    )

    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert collect_sorted_rows(user_activity_segments(spark, source_dir)) == rows


def test_segmentation_handles_fewer_distinct_vectors_than_clusters(spark, sources):
    input_dir = sources(
        site_events=[
            make_hit(1, jan(2)),
            *[make_hit(2, jan(9))] * 2,
            make_hit(None, jan(3)),
        ]
    )
    monday_vector = [1, 0, 0, 0, 0, 0, 0]
    assert collect_sorted_rows(user_activity_segments(spark, input_dir)) == [
        (1, monday_vector, 0, 0),
        (2, monday_vector, 0, 0),
    ]


def test_forecast_beats_last_season_baseline_without_leakage(
    spark, source_dir, sources
):
    rows = collect_sorted_rows(next_season_points_forecast(spark, source_dir))
    last_points, actual, predicted = np.array(
        [row[1:4] for row in rows if row[2] is not None]
    ).T
    assert len(actual) >= 100
    assert np.mean((predicted - actual) ** 2) < np.mean((last_points - actual) ** 2)

    past_reports = run_sql(
        "FROM player_seasons WHERE season <= 2021 ORDER BY gp", source_dir
    ).to_pylist()
    player_points = {
        (r["player_name"], r["pts"]) for r in past_reports if r["season"] == 2021
    }
    assert [row[:2] for row in rows] == sorted(
        pair for pair in player_points if pair[1] is not None
    )
    past_only_df = next_season_points_forecast(
        spark, sources(player_seasons=past_reports)
    )
    assert collect_sorted_rows(past_only_df) == [
        (name, last_points, None, *forecast) for name, last_points, _, *forecast in rows
    ]


def test_forecast_falls_back_to_last_season_without_training_data(spark, sources):
    reports = [
        report("Ana", 2021, 16.0),
        report("Bo", 2021, -1.0),
        report("Cy", 2021, None),
    ]
    assert collect_sorted_rows(
        next_season_points_forecast(spark, sources(player_seasons=reports))
    ) == [
        ("Ana", 16.0, None, 16.0, "good"),
        ("Bo", -1.0, None, 0.0, "bad"),
    ]

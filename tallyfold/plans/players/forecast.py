"""Next-season scoring forecasts based on career histories."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lead, lit, log1p, when

from tallyfold.operators.linear import WEIGHTS_SCHEMA, fit_linear, linear_score
from tallyfold.operators.selection import filter_by_period
from tallyfold.plans.players.model import LAST_SEASON, PLAYER_KEY, SCORING_CLASSES
from tallyfold.sources.raw import PLAYER_SEASONS
from tallyfold.sources.spec import TableSpec
from tallyfold.sources.warehouse import Warehouse

POINTS_MODEL = TableSpec("points_model", WEIGHTS_SCHEMA, key=("feature",))


def next_season_points_forecast(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    season: int = LAST_SEASON - 1,
) -> DataFrame:
    """Forecast next-season points per game and class for players with non-null points in `season`.

    The model predicts the season-over-season change in points and is trained only on pairs of
    consecutive seasons up to and including `season`. `actual_pts` holds the outcome, if reported.
    """
    career_features = _build_career_features(
        PLAYER_SEASONS.read(spark, source_dir), season
    )
    feature_cols = career_features.drop(*PLAYER_KEY, "season", "actual_pts").columns
    training_data = career_features.filter(
        (col("season") < season) & col("actual_pts").isNotNull()
    )
    pts_change = col("actual_pts").cast("double") - col("last_pts")

    table = Warehouse(spark, warehouse_dir).table(POINTS_MODEL)
    table.replace(
        fit_linear(
            training_data.withColumn("change", pts_change), feature_cols, "change", 0.01
        )
    )
    predicted_pts = greatest(col("last_pts") + linear_score(table.read()), lit(0.0))
    return filter_by_period(career_features, "season", season).select(
        *PLAYER_KEY,
        "last_pts",
        "actual_pts",
        predicted_pts.alias("predicted_pts"),
        SCORING_CLASSES.label(predicted_pts).alias("predicted_class"),
    )


def _build_career_features(reports: DataFrame, season: int) -> DataFrame:
    """Build point-in-time features and next-season points for each season with non-null points."""
    career_window = Window.partitionBy(*PLAYER_KEY).orderBy("season")
    pts = col("pts")

    def compute_pts_below_mean(frame_start: int) -> Column:
        return (
            avg(pts).over(career_window.rowsBetween(frame_start, Window.currentRow))
            - pts
        )

    has_next_season = lead("season").over(career_window) == col("season") + 1
    experience = col("season") - F.min("season").over(career_window)
    return (
        filter_by_period(reports, "season", season + 1, up_to=True)
        .filter(pts.isNotNull())
        .select(*PLAYER_KEY, "season", "pts")
        .distinct()
        .select(
            *PLAYER_KEY,
            "season",
            when(has_next_season, lead(pts).over(career_window)).alias("actual_pts"),
            pts.alias("last_pts"),
            compute_pts_below_mean(-1).alias("below_two_season_mean"),
            compute_pts_below_mean(-2).alias("below_three_season_mean"),
            compute_pts_below_mean(Window.unboundedPreceding).alias(
                "below_career_mean"
            ),
            experience.alias("experience"),
            (log1p(experience) * pts).alias("pts_by_experience"),
        )
    )

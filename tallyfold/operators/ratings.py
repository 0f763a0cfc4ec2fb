"""Team strength ratings computed from score margins and adjusted for opponent strength.

The ratings solve a sparse linear system with one equation per team:

    rating * (games + prior_games) = prior_games * prior_mean + sum(margin + opponent's rating)

The matrix is symmetric and diagonally dominant, so the conjugate gradient method converges in about
ten iterations, where repeated averaging takes hundreds. This variant needs one reduction per
iteration (Chronopoulos and Gear, 1989). All vectors stay in Spark; only scalars are collected.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from tallyfold.runtime.scratch import Interim

# Ratings this close to 0 use an absolute tolerance, since a relative one cannot be reached.
_MIN_SCALE = 1e-4
_MAX_ITERATIONS = 1000


class ConvergenceError(RuntimeError):
    """Raised when the solver does not converge within the iteration limit."""


def compute_strength_ratings(
    results: DataFrame,
    group_by: Sequence[str],
    prior_mean: float = 100.0,
    prior_games: float = 5.0,
    rtol: float = 5e-5,
) -> DataFrame:
    """Compute `game_count` and `rating` per group and `team_id`, to relative tolerance `rtol`.

    `results` must list each game once per team, as `team_id`, `opponent_id` and `margin`. Ratings
    shrink towards `prior_mean`, as if each team had tied `prior_games` games with an average team.
    """
    matchups = results.groupBy(*group_by, "team_id", "opponent_id").agg(
        count("*").alias("games"), F.sum("margin").alias("margin")
    )
    with Interim(results.sparkSession) as interim:
        return _solve_ratings(
            interim.hold(matchups), group_by, prior_mean, prior_games, rtol
        )


def _solve_ratings(
    matchups: DataFrame,
    group_by: Sequence[str],
    prior_mean: float,
    prior_games: float,
    rtol: float,
) -> DataFrame:
    team_keys = [*group_by, "team_id"]
    interim = Interim(matchups.sparkSession)
    initial_state = matchups.groupBy(*team_keys).agg(
        F.sum("games").alias("game_count"),
        lit(float(prior_mean)).alias("rating"),
        F.sum("margin").cast("double").alias("residual"),
        lit(0.0).alias("direction"),
        lit(0.0).alias("direction_effect"),
    )
    state = interim.hold(initial_state)
    prev_gamma = None
    alpha = None
    for _ in range(_MAX_ITERATIONS):
        state = interim.hold(_with_correction(state, matchups, group_by, prior_games))
        stats = state.agg(
            F.sum(col("residual") * col("correction")).alias("fit"),
            F.sum(col("effect") * col("correction")).alias("curvature"),
            # By diagonal dominance, this is an upper bound on the error of every rating.
            (F.max(F.abs("residual")) / prior_games).alias("error"),
            greatest(F.min(F.abs("rating")), lit(_MIN_SCALE)).alias("scale"),
        ).first()
        if stats.error is None or stats.error <= rtol * stats.scale:
            return state.select(*team_keys, "game_count", "rating")
        if prev_gamma is None:
            beta, alpha = 0.0, stats.fit / stats.curvature
        else:
            beta = stats.fit / prev_gamma
            alpha = stats.fit / (stats.curvature - beta * stats.fit / alpha)
        prev_gamma = stats.fit
        state = _update_solver_state(state, beta, alpha)
    raise ConvergenceError(f"ratings have not settled after {_MAX_ITERATIONS} passes")


def _with_correction(
    state: DataFrame, matchups: DataFrame, group_by: Sequence[str], prior_games: float
) -> DataFrame:
    """Add the Jacobi-preconditioned residual `correction` and its matrix product `effect`."""
    team_keys = [*group_by, "team_id"]
    diagonal = col("game_count") + prior_games
    state = state.withColumn("correction", col("residual") / diagonal)
    opponents = state.select(
        *group_by, col("team_id").alias("opponent_id"), "correction"
    )
    opponent_sums = (
        matchups.join(opponents, [*group_by, "opponent_id"])
        .groupBy(*team_keys)
        .agg(F.sum(col("games") * col("correction")).alias("pull"))
    )
    matrix_product = diagonal * col("correction") - col("pull")
    return (
        state.join(opponent_sums, team_keys)
        .withColumn("effect", matrix_product)
        .drop("pull")
    )


def _update_solver_state(state: DataFrame, beta: float, alpha: float) -> DataFrame:
    direction_cols = {
        "direction": col("correction") + beta * col("direction"),
        "direction_effect": col("effect") + beta * col("direction_effect"),
    }
    solution_cols = {
        "rating": col("rating") + alpha * col("direction"),
        "residual": col("residual") - alpha * col("direction_effect"),
    }
    return (
        state.withColumns(direction_cols)
        .withColumns(solution_cols)
        .drop("correction", "effect")
    )

"""A/B test of novelty re-ranking: recommendation lists to serve and a report on listener outcomes."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.frames import with_sql_columns
from tastemill.functions.scores import double_literal
from tastemill.operators.experiments import (
    RETURN_AFTER_DAYS,
    TREATMENT,
    assign_arm,
    compare_arms,
    compute_listener_outcomes,
)
from tastemill.operators.top_lists import (
    best_candidates,
    user_based_candidates,
    with_novelty_penalty,
)
from tastemill.plans import inputs
from tastemill.plans.listening import RECOMMENDED_ALPHA
from tastemill.sources.sinks import publish_table
from tastemill.sources.tables import read_table
from tastemill.workspace import resolve_output_folder


def recommend_by_arm(
    train: DataFrame, alpha: float = RECOMMENDED_ALPHA, experiment_no: int = 1
) -> DataFrame:
    """Build user-based recommendations, applying the novelty penalty to the treatment arm only."""
    candidates = with_sql_columns(
        user_based_candidates(train), arm=assign_arm("listener_id", experiment_no)
    )
    penalised = with_novelty_penalty(
        candidates, train, f"IF(arm = '{TREATMENT}', {double_literal(alpha)}, 0)"
    )
    return best_candidates(penalised, "adjusted_score").select(
        "listener_id", "arm", "place", "artist_id"
    )


def experiment_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alpha: float = RECOMMENDED_ALPHA,
    experiment_no: int = 1,
) -> DataFrame:
    """Assign each listener to an arm and publish the ``experiment_lists`` table for serving."""
    recommendations = recommend_by_arm(
        inputs.load_plays_split(spark, data_dir).part("train"), alpha, experiment_no
    )
    return publish_table(
        recommendations, resolve_output_folder(spark, output_dir) / "experiment_lists"
    )


def online_experiment_report(
    spark: SparkSession, data_dir: str, return_after_days: int = RETURN_AFTER_DAYS
) -> DataFrame:
    """Compare the arms of ``experiment_listeners`` by acceptance, skips, engagement and retention.

    All four metrics come from the ``experiment_events`` log and cover only listeners who were served a list.
    """
    outcomes = compute_listener_outcomes(
        read_table(spark, data_dir, "experiment_events"), return_after_days
    )
    return compare_arms(read_table(spark, data_dir, "experiment_listeners"), outcomes)

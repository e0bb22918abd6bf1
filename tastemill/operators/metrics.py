"""Evaluation metrics for predicted ratings: prediction error and ranking quality."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tastemill.frames import with_sql_columns, union_by_name, aggregate_by
from tastemill.functions.scores import (
    array_of,
    clip,
    quantize_score,
    harmonic_mean,
    descending_score_key,
    mae,
    rmse,
    struct_of,
)
from tastemill.operators.ordering import window_clause, top_k

RELEVANT_RATING = 4


def compute_model_errors(
    df: DataFrame,
    predictions: Mapping[str | int, str],
    group_cols: Sequence[str] = (),
    label_col: str = "model",
    **extra_aggs: str,
) -> DataFrame:
    """Clip each labelled prediction and compute its ``n_scored``, ``rmse`` and ``mae`` in a single pass.

    ``n_ratings`` includes rows without a prediction; ``extra_aggs`` defines additional aggregates over all rows.
    """
    clipped = df.selectExpr(
        "*",
        *(f"{clip(sql)} AS clipped_{i}" for i, sql in enumerate(predictions.values())),
    )
    errors = array_of(
        struct_of(
            **{label_col: repr(label)},
            n_scored=f"count({column})",
            rmse=rmse(column),
            mae=mae(column),
        )
        for label, column in zip(predictions, clipped.columns[len(df.columns) :])
    )
    aggregated = aggregate_by(
        clipped, group_cols, n_ratings="count(*)", **extra_aggs, errors=errors
    )
    return aggregated.selectExpr(
        *group_cols, "n_ratings", *extra_aggs, "inline(errors)"
    )


def compute_errors_per_setting(scored: DataFrame, n_settings: int) -> DataFrame:
    """Compute error metrics for ``prediction``, with one row per zero-based ``setting``, in ascending order."""
    settings = scored.sparkSession.range(n_settings, numPartitions=1).selectExpr(
        "INT(id) AS setting"
    )
    errors = _aggregate_errors(union_by_name([scored, settings]), ["setting"])
    return errors.orderBy("setting").limit(n_settings)


def _aggregate_errors(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return aggregate_by(
        with_sql_columns(scored, prediction=clip("prediction")),
        group_cols,
        n_ratings="count(rating)",
        n_scored="count(prediction)",
        rmse=rmse("prediction"),
        mae=mae("prediction"),
    )


def compute_cross_validation_errors(
    scored: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the unweighted mean of the per-fold errors of ``prediction``, ignoring folds without predictions."""
    fold_errors = _aggregate_errors(scored, [*group_cols, "fold"])
    return aggregate_by(
        fold_errors,
        group_cols,
        n_scored="sum(n_scored)",
        rmse="avg(rmse)",
        mae="avg(mae)",
    )


def unpivot_predictions(
    df: DataFrame, predictions: Mapping[str | int, str], label_col: str = "model"
) -> DataFrame:
    """Unpivot to one row per rating and label, with the clipped value in ``prediction``."""
    stack_args = ", ".join(
        f"{label!r}, {clip(sql)}" for label, sql in predictions.items()
    )
    return df.selectExpr(
        "movie_id",
        "user_id",
        "rating",
        f"stack({len(predictions)}, {stack_args}) AS ({label_col}, prediction)",
    )


def compute_ranking_metrics(
    scored: DataFrame,
    ks: Sequence[int],
    group_cols: Sequence[str] = (),
    threshold: float = RELEVANT_RATING,
    coverage: bool = False,
) -> DataFrame:
    """Rank each user's ratings by ``prediction`` and evaluate the top k for each k. Expects materialized input.

    - ``fixed_precision`` is hits divided by k, averaged over the ``n_relevant_users`` with a relevant movie;
    - ``available_precision`` is hits divided by the actual list length, averaged over all ``n_users``;
    - ``recall`` is averaged over users with a relevant movie, and ``f1`` combines it with ``available_precision``;
    - if ``coverage`` is set, ``n_recommended`` counts the distinct movies across all top-k lists.
    """
    candidates = scored.selectExpr(
        *group_cols,
        "user_id",
        "movie_id",
        f"rating >= {threshold} AS relevant",
        f"{descending_score_key('prediction')} AS sort_key",
    )
    ranked = top_k(
        candidates, [*group_cols, "user_id"], ["sort_key", "movie_id"], max(ks)
    )
    users = aggregate_by(
        union_by_name([candidates, ranked]),
        [*group_cols, "user_id"],
        n_rated="count_if(place IS NULL)",
        n_relevant="count_if(place IS NULL AND relevant)",
        hits=array_of(f"count_if(place <= {k} AND relevant)" for k in ks),
    )
    movies = aggregate_by(ranked, [*group_cols, "movie_id"], best_place="min(place)")
    at_k = array_of(
        struct_of(
            k=k,
            n_users="count(user_id)",
            n_relevant_users="count_if(n_relevant > 0)",
            fixed_precision=f"avg(IF(n_relevant > 0, hits[{i}] / {k}, NULL))",
            available_precision=f"avg(hits[{i}] / least(n_rated, {k}))",
            recall=f"avg(try_divide(hits[{i}], n_relevant))",
            **{"n_recommended": f"count_if(best_place <= {k})"} if coverage else {},
        )
        for i, k in enumerate(ks)
    )
    metrics = aggregate_by(
        union_by_name([users, movies]) if coverage else users, group_cols, at_k=at_k
    ).selectExpr(*group_cols, "inline(at_k)")
    return with_sql_columns(metrics, f1=harmonic_mean("available_precision", "recall"))


def evaluate_models(
    scored: DataFrame,
    predictions: Mapping[str, str],
    ks: Sequence[int],
    threshold: float,
    coverage: bool = False,
) -> DataFrame:
    """Compute error and ranking metrics from materialized predictions, with one row per model and k.

    See ``compute_model_errors`` and ``compute_ranking_metrics``. ``n_dropped`` counts the ratings for which the
    first model has no prediction, and ``n_scored`` counts the rest.
    """
    is_scored = f"{next(iter(predictions.values()))} IS NOT NULL"
    errors = compute_model_errors(scored, predictions, n_known=f"count_if({is_scored})")
    errors = with_sql_columns(
        errors,
        n_scored="n_known",
        n_dropped="n_ratings - n_known",
        k=f"explode({array_of(ks)})",
    )
    ranking = compute_ranking_metrics(
        unpivot_predictions(scored.filter(is_scored), predictions),
        ks,
        ["model"],
        threshold,
        coverage,
    )
    count_cols = ["n_relevant_users", "n_recommended"][: 1 + coverage]
    return errors.join(ranking, ["model", "k"], "left").fillna(0, count_cols)


def compute_recommendation_metrics(
    recommendations: DataFrame, relevant: DataFrame, ks: Sequence[int]
) -> DataFrame:
    """Evaluate the top k materialized recommendations against each user's ``relevant`` movies, for each k.

    Precision divides by k even for shorter lists. Precision and recall are averaged over the ``n_users`` with a
    relevant movie, while ``n_recommended`` counts distinct movies across all users' lists. Similar lists compress so
    well on disk that Spark would broadcast millions of rows, so a hint forces a sort-merge join.
    """
    users = aggregate_by(
        relevant.join(recommendations.hint("merge"), ["user_id", "movie_id"], "left"),
        ["user_id"],
        n_relevant="count(*)",
        found=array_of(f"count_if(place <= {k})" for k in ks),
    )
    movies = aggregate_by(recommendations, ["movie_id"], best_place="min(place)")
    at_k = array_of(
        struct_of(
            k=k,
            n_users="count(user_id)",
            hits=f"coalesce(sum(found[{i}]), 0)",
            precision_at_k=f"avg(found[{i}]) / {k}",
            recall_at_k=f"avg(found[{i}] / n_relevant)",
            n_recommended=f"count_if(best_place <= {k})",
        )
        for i, k in enumerate(ks)
    )
    return aggregate_by(union_by_name([users, movies]), at_k=at_k).selectExpr(
        "inline(at_k)"
    )


def rank_settings(settings: DataFrame) -> DataFrame:
    """Rank a small set of settings by ``rmse`` and by ``precision_at_10``, breaking ties by lowest ``setting``."""
    return with_sql_columns(
        settings,
        rmse_place=f"row_number() {window_clause([], [quantize_score('rmse'), 'setting'])}",
        precision_place=f"row_number() {window_clause([], [descending_score_key('precision_at_10'), 'setting'])}",
    )

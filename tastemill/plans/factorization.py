"""Matrix factorization jobs for movie ratings: latent factors, predictions and top-k recommendations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tastemill.frames import (
    run_concurrently,
    with_sql_columns,
    lookup,
    union_by_name,
    aggregate_by,
    collect_aggregates,
)
from tastemill.functions.scores import clip, safe_divide
from tastemill.operators.bias import TEMPORAL_SETTINGS, fit_bias_model
from tastemill.operators.blend import Blend, fit_blend
from tastemill.operators.catalog_search import top_k_items
from tastemill.operators.cleaning import RATING_KEY
from tastemill.operators.drift import fit_signals, with_phase
from tastemill.operators.factors import (
    ROUNDS,
    SEED,
    FactorModel,
    FactorSettings,
    fit_factors,
    solve_side,
)
from tastemill.operators.feed import build_initial_store, compute_upserts
from tastemill.operators.metrics import compute_model_errors
from tastemill.operators.recommender import TUNED_BIAS, fit_recommender
from tastemill.operators.spectrum import compute_singular_values
from tastemill.plans import inputs
from tastemill.reporting import report
from tastemill.sources.folders import Location, find_current_version, new_version
from tastemill.sources.models import (
    BIAS,
    REPORT_FILE,
    load_factor_model,
    save_bias_model,
    save_factor_model,
)
from tastemill.sources.sinks import publish_table
from tastemill.sources.tables import read_table
from tastemill.workspace import resolve_output_folder, staged

FACTOR_MODEL = "factor_model"
FOLDED_IN_MODEL = "folded_in_model"


def _publish_factor_model(
    model: FactorModel, output: Location, name: str = FACTOR_MODEL
) -> FactorModel:
    with new_version(output / name) as version:
        return save_factor_model(model, version)


def als_factors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rank: int = 20,
    penalty: float = 0.1,
    rounds: int = ROUNDS,
    seed: int = SEED,
) -> DataFrame:
    """Fit and save latent factors for every user and movie in the training set."""
    train = inputs.load_holdout_split(spark, data_dir).part("train")
    model = _publish_factor_model(
        fit_factors(train, FactorSettings(rank, penalty), rounds, seed),
        resolve_output_folder(spark, output_dir),
    )
    return union_by_name(
        _select_vectors(side, factors)
        for side, factors in (("user", model.users), ("movie", model.movies))
    )


def _select_vectors(side: str, factors: DataFrame, *columns: str) -> DataFrame:
    return factors.selectExpr(
        f"'{side}' AS side", "entity_id", *columns, "n_ratings", "factors"
    )


def load_or_fit_factor_model(train: DataFrame, output: Location) -> FactorModel:
    """Load the model that ``als_factors`` saved in ``output``, or fit and save a default model if none exists."""
    version = find_current_version(output / FACTOR_MODEL)
    return (
        load_factor_model(version)
        if version
        else _publish_factor_model(fit_factors(train, FactorSettings()), output)
    )


def fold_in_rating_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fold the rating feed into the saved factor model, so new users and movies get vectors without a full refit.

    Existing movie vectors stay fixed. Users with a new or changed rating of an existing movie are solved against
    those vectors, then new movies are solved against all users. The result is saved as ``folded_in_model`` and the
    base model is left intact, so reruns are idempotent. ``status`` marks each vector as new, refitted or kept.
    """
    train = inputs.load_holdout_split(spark, data_dir).part("train")
    output = resolve_output_folder(spark, output_dir)
    base_model = load_or_fit_factor_model(train, output)
    upserts = staged(
        compute_upserts(
            lambda _: build_initial_store(train),
            read_table(spark, data_dir, "rating_feed"),
        )
    )
    current_ratings = staged(
        union_by_name([upserts, train.join(upserts, RATING_KEY, "left_anti")]).select(
            *RATING_KEY, "rating"
        )
    )

    def update_factors(
        side: str,
        saved_factors: DataFrame,
        ratings: DataFrame,
        fixed_factors: DataFrame,
    ) -> DataFrame:
        solved = solve_side(ratings, side, fixed_factors, base_model.settings)
        solved = solved.join(
            saved_factors.selectExpr("entity_id", "'refitted' AS status"),
            "entity_id",
            "left",
        )
        unchanged = with_sql_columns(
            saved_factors.join(solved, "entity_id", "left_anti"), status="'kept'"
        )
        counts = aggregate_by(
            current_ratings, [f"{side}_id AS entity_id"], n_current="count(*)"
        )
        vectors = union_by_name([solved.fillna({"status": "new"}), unchanged]).join(
            counts, "entity_id", "left"
        )
        return staged(
            with_sql_columns(vectors, n_ratings="coalesce(n_current, 0)").drop(
                "n_current"
            )
        )

    saved_movie_ids = base_model.movies.selectExpr("entity_id AS movie_id")
    affected_user_ids = (
        upserts.join(saved_movie_ids, "movie_id", "left_semi")
        .select("user_id")
        .distinct()
    )
    users = update_factors(
        "user",
        base_model.users,
        lookup(current_ratings, affected_user_ids, "user_id", "left_semi"),
        base_model.movies,
    )
    movies = update_factors(
        "movie",
        base_model.movies,
        current_ratings.join(saved_movie_ids, "movie_id", "left_anti"),
        users,
    )
    model = _publish_factor_model(
        FactorModel(base_model.settings, users.drop("status"), movies.drop("status")),
        output,
        FOLDED_IN_MODEL,
    )
    return union_by_name(
        _select_vectors(
            side,
            factors.join(statuses.select("entity_id", "status"), "entity_id"),
            "status",
        )
        for side, factors, statuses in (
            ("user", model.users, users),
            ("movie", model.movies, movies),
        )
    )


def _clip_and_flag_cold_start(
    scored: DataFrame, prediction_col: str, *columns: str
) -> DataFrame:
    """Clip predictions and flag nulls as cold start. Only test rows can be cold, so only those are counted."""
    predictions = scored.selectExpr(
        *RATING_KEY,
        "split",
        "rating",
        *columns,
        f"{prediction_col} IS NULL AS cold",
        f"{clip(prediction_col)} AS prediction",
    )
    metric_exprs = {
        "n_test": "count(*)",
        "n_dropped": "count_if(cold)",
        "drop_rate": safe_divide("count_if(cold)", "count(*)"),
    }
    report(
        "cold test ratings",
        collect_aggregates(predictions.filter("split = 'test'"), **metric_exprs),
    )
    return predictions


def als_raw_predictions(
    spark: SparkSession, data_dir: str, rank: int = 20, penalty: float = 0.1
) -> DataFrame:
    """Predict every rating with factors fitted on the raw training ratings."""
    split = inputs.load_holdout_split(spark, data_dir)
    model = fit_factors(split.part("train"), FactorSettings(rank, penalty))
    return _clip_and_flag_cold_start(model.predict(split.rows, "pred_raw"), "pred_raw")


def als_residual_predictions(
    spark: SparkSession, data_dir: str, rank: int = 20, penalty: float = 0.1
) -> DataFrame:
    """Predict every rating with the temporal bias model plus factors fitted on its residuals."""
    split = inputs.load_holdout_split(spark, data_dir)
    train = split.part("train")
    model = fit_recommender(
        train, fit_bias_model(train, TEMPORAL_SETTINGS), FactorSettings(rank, penalty)
    )
    return _clip_and_flag_cold_start(
        model.predict(split.rows), "pred_residual", "bias_pred"
    )


def als_catalog_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    list_length: int = 10,
) -> DataFrame:
    """Rank all training movies for each training user, and save the top unrated ones alongside the factor model."""
    train = inputs.load_holdout_split(spark, data_dir).part("train")
    output = resolve_output_folder(spark, output_dir)
    model = _publish_factor_model(fit_factors(train, FactorSettings()), output)
    return publish_table(
        recommend_unrated_movies(model, train, list_length), output / "recommendations"
    )


def recommend_unrated_movies(
    model: FactorModel, train: DataFrame, list_length: int
) -> DataFrame:
    """Return each user's top movies by ``score``, excluding those they have already rated."""
    recommendations = top_k_items(
        model.users.selectExpr("entity_id AS user_id", "factors AS vector"),
        model.movies.selectExpr("entity_id AS item_id", "factors AS vector"),
        train.selectExpr("user_id", "movie_id AS item_id"),
        list_length,
    )
    return recommendations.withColumnRenamed("item_id", "movie_id")


def drifting_factor_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rank: int = 20,
    penalty: float = 0.1,
) -> DataFrame:
    """Predict held-out ratings from time-varying user factors and implicit feedback (which movies a user rated).

    Blend weights are fitted on the validation set. Each row also has bias-only, static-factor and drifting-factor
    predictions, and test RMSE is reported for all four. Unknown users and movies fall back to the bias prediction.
    """
    split = inputs.add_validation_split(inputs.load_holdout_split(spark, data_dir))
    bias = fit_bias_model(split.part("fit"), TUNED_BIAS)
    ratings = staged(with_phase(bias.predict(split.rows), bias))
    models = fit_signals(
        ratings.filter("split = 'fit'"),
        ratings,
        FactorSettings(rank, penalty, "residual"),
    )

    scored = ratings.filter("split != 'fit'")
    for name, model in models.items():
        scored = model.predict(scored, name)
    scored = staged(scored)
    signals = ("bias_pred", "drifting", "choices")
    blend = fit_blend(scored.filter("split = 'validation'"), signals) or Blend(
        0, (1, 1, 0)
    )
    prediction_exprs = {
        "bias_prediction": "bias_pred",
        "steady_prediction": "bias_pred + coalesce(steady, 0)",
        "drifting_prediction": "bias_pred + coalesce(drifting, 0)",
        "prediction": f"coalesce({blend.of(signals)}, bias_pred)",
    }
    test_errors = compute_model_errors(
        scored.filter("split = 'test'"), prediction_exprs
    )
    rmse_by_model = dict(test_errors.select("model", "rmse").collect())
    report("test RMSE", rmse_by_model)

    with new_version(
        resolve_output_folder(spark, output_dir) / "drifting_model"
    ) as version:
        save_tasks = [
            partial(save_factor_model, models[name], version / name)
            for name in signals[1:]
        ]
        run_concurrently(
            spark, [partial(save_bias_model, bias, version / BIAS), *save_tasks]
        )
        weights = dict(zip(signals, blend.weights), intercept=blend.intercept)
        (version / REPORT_FILE).write_json(
            {"blend_weights": weights, "test_rmse": rmse_by_model}
        )
    clipped_exprs = (
        f"{clip(expr)} AS {name}" for name, expr in prediction_exprs.items()
    )
    return scored.selectExpr(*RATING_KEY, "split", "rating", *clipped_exprs)


def rating_singular_values(
    spark: SparkSession, data_dir: str, n_components: int = 20
) -> DataFrame:
    """Compute how much rating variation the leading latent dimensions explain, to guide the choice of rank."""
    return compute_singular_values(
        staged(inputs.ratings(spark, data_dir).drop("rated_on")), n_components
    )

"""Jobs that fit, inspect, save and apply the bias models."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.frames import records, create_small_df
from tastemill.functions.scores import clip, double_literal, snap_to_zero
from tastemill.operators.bias import (
    STATIC_SETTINGS,
    TEMPORAL_SETTINGS,
    BiasModel,
    BiasSettings,
    fit_bias_model,
    fit_unregularized_biases,
)
from tastemill.operators.cleaning import RATING_KEY
from tastemill.operators.joint_bias import fit_joint_biases
from tastemill.operators.metrics import compute_model_errors
from tastemill.plans import inputs
from tastemill.sources.folders import Location, new_version
from tastemill.sources.models import save_bias_model
from tastemill.workspace import resolve_output_folder

BIAS_MODEL = "bias_model"


def publish_bias_model(
    train: DataFrame, settings: BiasSettings, output: Location
) -> BiasModel:
    """Fit a bias model, replace the saved model in ``output``, and return the model reloaded from there."""
    with new_version(output) as version:
        return save_bias_model(fit_bias_model(train, settings, lazy=True), version)


def plain_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit unregularized user biases, then movie biases on the residuals, using the 80/20 split's training set."""
    return fit_unregularized_biases(
        inputs.load_random_split(spark, data_dir).part("train")
    ).biases()


def baseline_predictor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare train and test RMSE of the global mean and the unregularized bias model on the 80/20 split."""
    split = inputs.load_random_split(spark, data_dir)
    model = fit_unregularized_biases(split.part("train"))
    methods = {
        "raw_average": double_literal(model.global_mean),
        "baseline": "bias_pred",
    }
    errors = records(
        compute_model_errors(model.predict(split.rows), methods, ["split"])
    )
    rmse = {(row["model"], row["split"]): row["rmse"] for row in errors}

    reference_rmse = rmse.get(("raw_average", "test"))
    rows = (
        {
            "method": method,
            "improvement_pct": (
                100 * (reference_rmse - rmse[method, "test"]) / reference_rmse
                if reference_rmse
                else None
            ),
        }
        | {f"n_{split_name}": count for split_name, count in split.counts.items()}
        | {
            f"{split_name}_rmse": rmse.get((method, split_name))
            for split_name in split.counts
        }
        for method in methods
    )
    schema = "method string, n_train bigint, n_test bigint, train_rmse double, test_rmse double, improvement_pct double"
    return create_small_df(spark, rows, schema)


def static_bias_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save regularized movie and user biases, which shrink towards zero when there are few ratings."""
    train = inputs.load_holdout_split(spark, data_dir).part("train")
    return publish_bias_model(
        train, STATIC_SETTINGS, resolve_output_folder(spark, output_dir) / BIAS_MODEL
    ).biases()


def converged_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit regularized movie and user biases jointly until convergence, instead of in one pass each."""
    biases = fit_joint_biases(
        inputs.load_holdout_split(spark, data_dir).part("train")
    ).biases()
    return biases.selectExpr(
        "side", "entity_id", "n_ratings", "global_mean + bias AS baseline"
    )


def temporal_movie_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's bias per time bin, with sparse bins shrunk towards the movie's overall bias."""
    train = inputs.load_holdout_labelled_ratings(spark, data_dir).filter(
        "split = 'train'"
    )
    movies, bins, _ = fit_bias_model(train, TEMPORAL_SETTINGS, lazy=True).tables
    coefficients = (
        f"{snap_to_zero(name)} AS {name}" for name in ("overall_bias", "bin_bias")
    )
    return bins.join(movies.drop("n_ratings"), "movie_id").selectExpr(
        "movie_id", "time_bin", "n_ratings", *coefficients
    )


def temporal_user_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's regularized bias and its daily drift after removing movie effects."""
    model = fit_bias_model(
        inputs.load_holdout_split(spark, data_dir).part("train"),
        TEMPORAL_SETTINGS,
        lazy=True,
    )
    coefficients = (
        f"{snap_to_zero(name)} AS {name}" for name in ("user_bias", "slope")
    )
    return model.tables.users.selectExpr(
        "user_id", "n_ratings", *coefficients, "mean_day", "first_day", "last_day"
    )


def temporal_bias_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lambda_bin: float = TEMPORAL_SETTINGS.lambda_bin,
    lambda_drift: float = TEMPORAL_SETTINGS.lambda_drift,
    bin_days: int = TEMPORAL_SETTINGS.bin_days,
) -> DataFrame:
    """Fit and save the temporal bias model. Return each rating's prediction and the residual used to train factors."""
    split = inputs.load_holdout_split(spark, data_dir)
    settings = BiasSettings(
        lambda_bin=lambda_bin, lambda_drift=lambda_drift, bin_days=bin_days
    )
    model = publish_bias_model(
        split.part("train"),
        settings,
        resolve_output_folder(spark, output_dir) / BIAS_MODEL,
    )
    return model.predict(split.rows).selectExpr(
        *RATING_KEY,
        "split",
        "rating",
        "bias_pred",
        f"{clip('bias_pred')} AS prediction",
        f"{snap_to_zero('residual')} AS residual",
    )

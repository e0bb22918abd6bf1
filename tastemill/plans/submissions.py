"""Batch scoring jobs that read request files and write prediction files."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.frames import run_concurrently, with_sql_columns
from tastemill.functions.scores import clip
from tastemill.operators.bias import TEMPORAL_SETTINGS, BiasModel, fit_bias_model
from tastemill.plans import inputs
from tastemill.plans.evaluation import tuned_model
from tastemill.sources.folders import new_version
from tastemill.sources.prediction_files import write_prediction_files
from tastemill.workspace import resolve_output_folder, staged

PREDICTIONS = "predictions"

_REQUEST_COLUMNS = ("file_name", "row_order", "movie_id", "user_id")


def predict_with_bias_model(model: BiasModel, requests: DataFrame) -> DataFrame:
    """Return each request with the model's clipped ``prediction`` for the request date."""
    return model.predict(requests, "requested_on").selectExpr(
        *_REQUEST_COLUMNS, f"{clip('bias_pred')} AS prediction"
    )


def bias_submission_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write prediction files using only the temporal bias model, and return the lines read back from them."""
    model, requests = run_concurrently(
        spark,
        [
            lambda: fit_bias_model(
                inputs.load_holdout_split(spark, data_dir).part("train"),
                TEMPORAL_SETTINGS,
            ),
            lambda: inputs.requests(spark, data_dir),
        ],
    )
    predictions = staged(predict_with_bias_model(model, requests))
    with new_version(resolve_output_folder(spark, output_dir) / PREDICTIONS) as version:
        return write_prediction_files(predictions, version)


def submission_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every request with the saved model and write the prediction files.

    Requests without latent factors fall back to the bias prediction.
    """
    model, requests = run_concurrently(
        spark,
        [
            lambda: tuned_model(spark, data_dir, model_dir),
            lambda: inputs.requests(spark, data_dir),
        ],
    )
    scored = model.predict(requests, "requested_on")
    prediction_expr = clip("coalesce(pred_residual, bias_pred)")
    predictions = with_sql_columns(
        scored, has_factors="pred_residual IS NOT NULL", prediction=prediction_expr
    )
    predictions = staged(
        predictions.select(*_REQUEST_COLUMNS, "bias_pred", "has_factors", "prediction")
    )
    with new_version(resolve_output_folder(spark, output_dir) / PREDICTIONS) as version:
        write_prediction_files(predictions, version)
    return predictions

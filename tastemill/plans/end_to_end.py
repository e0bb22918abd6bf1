"""Resumable pipeline from raw text files to an evaluated model and prediction files.

Each stage reads the output of earlier stages and writes its own versioned output, so an interrupted stage is
treated as not started.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tastemill.frames import create_small_df, collect_aggregates
from tastemill.functions.scores import clip, rmse
from tastemill.operators.bias import TEMPORAL_SETTINGS, BiasModel, fit_bias_model
from tastemill.operators.splits import split_by_holdout_list, materialize_split
from tastemill.plans.ingest import convert_lines
from tastemill.plans.submissions import PREDICTIONS, predict_with_bias_model
from tastemill.reporting import report
from tastemill.sources.block_text import (
    PAIR_SCHEMA,
    RATING_SCHEMA,
    get_valid_pairs,
    classify_pair_lines,
    get_rejected_lines,
)
from tastemill.sources.folders import (
    Location,
    find_current_version,
    new_version,
    require_current_version,
)
from tastemill.sources.models import load_bias_model, save_bias_model
from tastemill.sources.prediction_files import write_prediction_files
from tastemill.sources.sinks import QUARANTINE, ROWS, write_parquet
from tastemill.sources.tables import SCHEMAS, read_table
from tastemill.workspace import resolve_output_folder, staged, stage_with_metrics

STAGES = ("convert", "split", "fit", "evaluate", "submit")
FIGURES_FILE = "figures.json"


@dataclass(frozen=True)
class _PipelineRun:
    """Pipeline stages, one method each. A stage writes to the given folder and returns its metrics."""

    spark: SparkSession
    data_dir: str
    output: Location

    def convert(self, folder: Location) -> dict[str, Any]:
        return convert_lines(
            read_table(self.spark, self.data_dir, "rating_lines"), folder
        )

    def split(self, folder: Location) -> dict[str, Any]:
        lines = staged(
            classify_pair_lines(read_table(self.spark, self.data_dir, "request_lines"))
        )
        holdout_pairs = lines.filter("kind = 'accepted' AND requested_on IS NULL")
        split = materialize_split(
            split_by_holdout_list(
                self._table("convert", ROWS, RATING_SCHEMA), holdout_pairs
            ),
            "train",
            "test",
        )
        parts = {part: split.part(part).drop("split") for part in split.counts}
        requests = get_valid_pairs(lines.filter("requested_on IS NOT NULL"))
        write_parquet(
            folder,
            parts | {"requests": requests, QUARANTINE: get_rejected_lines(lines)},
        )
        return {"n_rows": split.counts["train"]}

    def fit(self, folder: Location) -> dict[str, Any]:
        model = save_bias_model(
            fit_bias_model(self._table("split", "train"), TEMPORAL_SETTINGS, lazy=True),
            folder,
        )
        return {"n_rows": model.tables.users.count()}

    def evaluate(self, folder: Location) -> dict[str, Any]:
        scored = self._model().predict(self._table("split", "test"))
        prediction = clip("bias_pred")
        return collect_aggregates(
            scored,
            n_rows="count(*)",
            mean_prediction=f"avg({prediction})",
            rmse=rmse(prediction),
        )

    def submit(self, folder: Location) -> dict[str, Any]:
        predictions = predict_with_bias_model(
            self._model(), self._table("split", "requests", PAIR_SCHEMA)
        )
        predictions, metrics = stage_with_metrics(
            predictions, n_rows="count(*)", mean_prediction="avg(prediction)"
        )
        write_prediction_files(predictions, folder / PREDICTIONS)
        return metrics

    def _table(
        self, stage: str, name: str, schema: str = SCHEMAS["movie_ratings"]
    ) -> DataFrame:
        return (require_current_version(self.output / stage) / name).read_parquet(
            schema
        )

    def _model(self) -> BiasModel:
        return load_bias_model(require_current_version(self.output / "fit"))


def run_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stages: Sequence[str] = STAGES,
) -> DataFrame:
    """Run the requested stages (convert, split, fit, evaluate, submit), skipping those already completed."""
    if unknown := set(stages) - set(STAGES):
        raise ValueError(
            f"Unknown stage {', '.join(sorted(unknown))}; choose from {', '.join(STAGES)}"
        )
    run = _PipelineRun(spark, data_dir, resolve_output_folder(spark, output_dir))
    stage_metrics = []
    for stage in sorted(set(stages), key=STAGES.index):
        version = existing_version = find_current_version(run.output / stage)
        if not existing_version:
            with new_version(run.output / stage) as version:
                (version / FIGURES_FILE).write_json(getattr(run, stage)(version))
        stage_metrics.append({"stage": stage} | (version / FIGURES_FILE).read_json())
        report("skipped" if existing_version else "finished", stage_metrics[-1])
    return create_small_df(
        spark,
        stage_metrics,
        "stage string, n_rows bigint, mean_prediction double, rmse double",
    )


def resumable_run_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: str = "split",
) -> DataFrame:
    """Simulate a restart: run through ``stop_after``, then start a second run that detects where to resume."""
    output_dir = resolve_output_folder(spark, output_dir).path
    run_from_files(spark, data_dir, output_dir, STAGES[: STAGES.index(stop_after) + 1])
    return run_from_files(spark, data_dir, output_dir)

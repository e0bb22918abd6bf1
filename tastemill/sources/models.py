"""Model persistence: tables are stored as Parquet and scalars as JSON.

Each save function writes to a new folder and returns the model reloaded from it.
"""

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from tastemill.frames import run_concurrently, schema_ddl
from tastemill.operators.bias import BiasModel, BiasSettings, BiasTables
from tastemill.operators.blend import Blend
from tastemill.operators.factors import FactorModel, FactorSettings
from tastemill.operators.recommender import Recommender
from tastemill.sources.folders import Location
from tastemill.sources.sinks import write_parquet

SETTINGS_FILE = "settings.json"
REPORT_FILE = "report.json"
BIAS = "bias"
RESIDUAL_FACTORS = "residual_factors"
RAW_FACTORS = "raw_factors"


def _save_model(
    folder: Location, tables: dict[str, DataFrame | None], settings: dict[str, Any]
) -> None:
    tables_to_write = {
        name: table for name, table in tables.items() if table is not None
    }
    write_parquet(folder, tables_to_write)
    schemas = {name: schema_ddl(table) for name, table in tables_to_write.items()}
    (folder / SETTINGS_FILE).write_json(settings | {"tables": schemas})


def _load_model(folder: Location) -> tuple[dict[str, DataFrame], dict[str, Any]]:
    settings = (folder / SETTINGS_FILE).read_json()
    return {
        name: (folder / name).read_parquet(schema)
        for name, schema in settings.pop("tables").items()
    }, settings


def save_bias_model(model: BiasModel, folder: Location) -> BiasModel:
    _save_model(
        folder,
        model.tables._asdict(),
        {"global_mean": model.global_mean} | asdict(model.settings),
    )
    return load_bias_model(folder)


def load_bias_model(folder: Location) -> BiasModel:
    """Load a bias model. Static models have no ``bins`` table."""
    tables, settings = _load_model(folder)
    global_mean = settings.pop("global_mean")
    bias_tables = BiasTables(tables["movies"], tables.get("bins"), tables["users"])
    return BiasModel(BiasSettings(**settings), global_mean, bias_tables)


def save_factor_model(model: FactorModel, folder: Location) -> FactorModel:
    _save_model(
        folder, {"users": model.users, "movies": model.movies}, asdict(model.settings)
    )
    return load_factor_model(folder)


def load_factor_model(folder: Location) -> FactorModel:
    tables, settings = _load_model(folder)
    return FactorModel(FactorSettings(**settings), **tables)


def build_provenance(
    split_mode: str | None, ranges: Sequence[str] | None = None
) -> dict[str, Any]:
    """Build the metadata that identifies a model's training data.

    That data is the train split within the movie ``ranges``, excluding the validation set of ``split_mode``, if any.
    """
    return {"split_mode": split_mode, "ranges": sorted(set(ranges or ()))}


def save_recommender(
    model: Recommender, folder: Location, report: dict[str, Any]
) -> Recommender:
    """Save each component model to a subfolder, and write ``report`` and the blend weights to a JSON file.

    ``report`` should include the metadata from ``build_provenance``.
    """
    steps = [
        partial(save_bias_model, model.bias, folder / BIAS),
        partial(save_factor_model, model.residual, folder / RESIDUAL_FACTORS),
    ]
    if model.raw:
        steps.append(partial(save_factor_model, model.raw, folder / RAW_FACTORS))
    run_concurrently(folder.spark, steps)
    weights = None
    if model.blend:
        weights = dict(
            zip(("w_res", "w_raw"), model.blend.weights),
            intercept=model.blend.intercept,
        )
    (folder / REPORT_FILE).write_json(report | {"blend_weights": weights})
    return load_recommender(folder)


def load_recommender(folder: Location) -> Recommender:
    """Load a recommender. Raw factors and blend weights are optional."""
    weights = (folder / REPORT_FILE).read_json()["blend_weights"]
    return Recommender(
        load_bias_model(folder / BIAS),
        load_factor_model(folder / RESIDUAL_FACTORS),
        (
            load_factor_model(folder / RAW_FACTORS)
            if (folder / RAW_FACTORS).exists()
            else None
        ),
        (
            Blend(weights["intercept"], (weights["w_res"], weights["w_raw"]))
            if weights
            else None
        ),
    )

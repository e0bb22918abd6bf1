"""Jobs that summarize the archived JSON reports of hyperparameter tuning runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tastemill.frames import with_sql_columns, aggregate_by
from tastemill.functions.scores import quantize_score, struct_of
from tastemill.operators.ordering import window_clause
from tastemill.reporting import report
from tastemill.sources.sinks import publish_table
from tastemill.sources.tables import read_table
from tastemill.sources.tuning_reports import (
    variant_to_number,
    parse_reports,
    parse_trials,
    read_report_files,
)
from tastemill.workspace import resolve_output_folder, stage_with_metrics


def _load_reports(
    spark: SparkSession, data_dir: str, files: Sequence[str] | None
) -> DataFrame:
    return parse_reports(
        read_report_files(spark, files)
        if files
        else read_table(spark, data_dir, "sweep_reports")
    )


def sweep_report_transfer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Compare each run's validation RMSE with its test RMSE, and quarantine unreadable reports.

    ``files`` lists report files or sweep output directories to read instead of the archive.
    """
    metrics = _load_reports(spark, data_dir, files).selectExpr(
        "report_id",
        "split_mode",
        "IF(readable, NULL, report_json) AS unreadable",
        f"try_cast({variant_to_number('report.best_als_cfg.rank')} AS INT) AS best_rank",
        f"{variant_to_number('report.best_als_cfg.regParam')} AS best_penalty",
        f"{variant_to_number('report.best_als_cfg.rmse')} AS validation",
        f"{variant_to_number('report.probe.residual_alone.rmse')} AS residual",
        f"{variant_to_number('report.probe.blend.rmse')} AS blend",
    )
    metrics, counts = stage_with_metrics(
        metrics, n_reports="count(*)", n_unreadable="count(unreadable)"
    )
    report("tuning reports", counts)
    quarantined = metrics.filter("unreadable IS NOT NULL").selectExpr(
        "report_id", "unreadable AS report_json"
    )
    publish_table(
        quarantined, resolve_output_folder(spark, output_dir) / "unreadable_reports"
    )
    return metrics.filter("unreadable IS NULL").selectExpr(
        "report_id",
        "split_mode",
        "best_rank",
        "best_penalty",
        "round(validation, 4) AS validation_rmse",
        "round(residual, 4) AS residual_test_rmse",
        "round(blend, 4) AS blend_test_rmse",
        "round(residual - validation, 4) AS gap",
    )


def sweep_report_leaderboard(
    spark: SparkSession, data_dir: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Rank ALS hyperparameters by mean RMSE per split mode, across the archive or the given report ``files``."""
    reports = _load_reports(spark, data_dir, files)
    setting = struct_of(
        factor_rank=f"try_cast({variant_to_number('entry.rank')} AS INT)",
        penalty=variant_to_number("entry.regParam"),
    )
    trial = struct_of(setting=setting, rmse=variant_to_number("entry.rmse"))
    raw_trials = parse_trials("IF(readable, report.als_sweep, NULL)")
    is_complete = "t.setting.factor_rank IS NOT NULL AND t.setting.penalty IS NOT NULL AND t.rmse IS NOT NULL"
    complete = with_sql_columns(
        reports,
        trials=f"filter(transform({raw_trials}, entry -> {trial}), t -> {is_complete})",
    )
    deduplicated = with_sql_columns(
        complete,
        trials="filter(trials, (t, i) -> array_position(trials.setting, t.setting) = i + 1)",
    )
    with_best_trial = with_sql_columns(
        deduplicated, winner="array_position(trials.rmse, array_min(trials.rmse)) - 1"
    )
    trials = with_best_trial.selectExpr(
        "split_mode", "winner", "posexplode_outer(trials) AS (position, trial)"
    )

    setting_stats = aggregate_by(
        trials.filter("position IS NOT NULL").selectExpr("*", "trial.setting.*"),
        ["coalesce(split_mode, 'unknown') AS split_mode", "factor_rank", "penalty"],
        n_reports="count(*)",
        n_wins="count_if(position = winner)",
        mean_rmse="avg(trial.rmse)",
    )
    order_by = [quantize_score("mean_rmse"), "factor_rank", "penalty"]
    return with_sql_columns(
        setting_stats, place=f"row_number() {window_clause(['split_mode'], order_by)}"
    )

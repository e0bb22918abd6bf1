"""Read and parse archived JSON tuning reports in the format written by ``plans.tuning.sweep_and_blend``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tastemill.frames import with_sql_columns
from tastemill.sources.folders import Location, find_current_version
from tastemill.sources.models import REPORT_FILE

# Declare only the keys in use, so other keys can't break parsing. Values are read as variants, and array entries as
# strings that are parsed individually, so a type mismatch only loses the affected value.
TRIAL_SCHEMA = "STRUCT<rank VARIANT, regParam VARIANT, rmse VARIANT>"
REPORT_SCHEMA = (
    f"best_als_cfg {TRIAL_SCHEMA}, als_sweep ARRAY<STRING>, "
    "probe STRUCT<residual_alone STRUCT<rmse VARIANT>, blend STRUCT<rmse VARIANT>>"
)

_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_NUMBER_TYPES = "^(BIGINT|DECIMAL|DOUBLE|FLOAT)"


def read_report_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read report files as ``sweep_reports`` rows. A sweep's output directory resolves to its current report."""
    versions = (find_current_version(Location(spark, path)) for path in paths)
    paths = [
        (version / REPORT_FILE).path if version else path
        for path, version in zip(paths, versions)
    ]
    return spark.read.text(paths, wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path) AS report_id",
        "get_json_object(value, '$.split_mode') AS split_mode",
        "value AS report_json",
    )


def parse_reports(reports_df: DataFrame) -> DataFrame:
    """Add a parsed ``report`` struct and a ``readable`` flag, true if the text is exactly one complete JSON object.

    Spark's parser returns partial results for truncated objects and ignores trailing content. To detect both, the
    text is wrapped in an envelope whose sentinel field, ``seal``, is reached only if the object spans the whole text.
    """
    envelope_expr = f"""from_json(concat('{{"body":[', report_json, '],"seal":', xxhash64(report_json), '}}'),
                             'body ARRAY<STRUCT<{REPORT_SCHEMA}>>, seal BIGINT', {_STRICT_JSON})"""
    return with_sql_columns(reports_df, envelope=envelope_expr).selectExpr(
        *reports_df.columns,
        "get(envelope.body, 0) AS report",
        """coalesce(envelope.seal = xxhash64(report_json) AND size(envelope.body) = 1
                    AND get(envelope.body, 0) IS NOT NULL, false) AS readable""",
    )


def parse_trials(entries_expr: str) -> str:
    """Build a SQL expression that parses a sweep's array of JSON strings into trial structs."""
    return f"transform({entries_expr}, text -> from_json(text, '{TRIAL_SCHEMA}', {_STRICT_JSON}))"


def variant_to_number(variant_expr: str) -> str:
    """Build a SQL expression that casts a JSON number to DOUBLE. Other values, even numeric strings, become null."""
    return f"IF(schema_of_variant({variant_expr}) RLIKE '{_NUMBER_TYPES}', try_cast({variant_expr} AS DOUBLE), NULL)"

"""Write one block-text prediction file per request file, preserving request order."""

from pyspark.sql import DataFrame

from tastemill.frames import union_by_name, aggregate_by, collect_aggregates
from tastemill.reporting import report, show
from tastemill.sources.block_text import format_prediction_lines
from tastemill.sources.folders import Location
from tastemill.sources.text_files import read_written_lines, write_lines

PREVIEW_LINES = 8
PREVIEW_FILE = "_first_lines.txt"


def write_prediction_files(scored_requests: DataFrame, folder: Location) -> DataFrame:
    """Write materialized, scored requests to a new folder and return the lines read back from it.

    Raises unless every file contains exactly one prediction per request. The exception is a model trained on empty
    data, which produces no predictions and no prediction files.
    """
    predictions = scored_requests.filter("prediction IS NOT NULL")
    write_lines(format_prediction_lines(predictions), folder)
    lines = read_written_lines(folder)

    requested = scored_requests.selectExpr(
        "file_name", "1 AS asked", "INT(prediction IS NOT NULL) AS predicted"
    )
    written = lines.filter("NOT endswith(line, ':')").selectExpr(
        "file_name", "1 AS written"
    )
    counts_by_file = aggregate_by(
        union_by_name([requested, written]),
        ["file_name"],
        asked="count(asked)",
        predicted="sum(predicted)",
        written="count(written)",
    )
    metrics = collect_aggregates(
        counts_by_file,
        n_requests="coalesce(sum(asked), 0)",
        n_predicted="coalesce(sum(predicted), 0)",
        n_prediction_lines="coalesce(sum(written), 0)",
        n_incomplete_files="count_if(asked != written)",
    )
    report("prediction files", {"folder": folder.path} | metrics)
    if metrics["n_predicted"] and metrics["n_incomplete_files"]:
        raise RuntimeError(
            f"The files in {folder.path} don't hold one prediction per request: {metrics}"
        )
    preview = lines.orderBy("file_name", "line_no").take(PREVIEW_LINES)
    show("first lines", "\n".join(row.line for row in preview), folder / PREVIEW_FILE)
    return lines

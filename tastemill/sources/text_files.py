"""Read and write text files as numbered lines ``(file_name, line_no, line)``."""

import re
from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from tastemill.frames import run_concurrently, with_sql_columns, aggregate_by
from tastemill.session import apply_default_settings
from tastemill.sources.folders import Location
from tastemill.workspace import staged_for_lookup

LINES_PER_PAGE = 1000

# Unsafe names allow path traversal, create hidden files or look percent-encoded. ORIGINAL_NAME decodes encoded names.
_UNSAFE_NAME = r"^[._]|[%/:\\\p{Cntrl}]"
ORIGINAL_NAME = "IF(contains(file_name, '%'), url_decode(file_name), file_name)"

_FILE_SPLIT_KEY = ["file_name", "split_start", "split_length", "task"]


def scan_text(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read lines with the file split metadata that ``number_lines`` needs. LF is the only line separator."""
    return reader.text(paths, lineSep="\n").selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS split_start",
        "_metadata.file_block_length AS split_length",
        "value AS line",
    )


def number_lines(scanned_df: DataFrame) -> DataFrame:
    """Number each file's lines from 1, regardless of how many tasks read the file.

    A task reads its split in order, so the first pass counts the lines per split, and later passes use those counts
    to offset each line's position within its task. The text itself is neither shuffled nor copied.
    """
    lines_df = with_sql_columns(
        scanned_df,
        position="monotonically_increasing_id()",
        task="spark_partition_id()",
    )
    splits_df = aggregate_by(
        lines_df, _FILE_SPLIT_KEY, last_position="max(position)", n_lines="count(*)"
    )
    offsets_df = splits_df.selectExpr(
        *_FILE_SPLIT_KEY,
        "sum(n_lines) OVER (PARTITION BY file_name ORDER BY split_start) - last_position AS shift",
    )
    offset_expr = "coalesce(shift, raise_error(file_name || ' was split differently in two passes over it'))"
    joined_df = lines_df.join(staged_for_lookup(offsets_df), _FILE_SPLIT_KEY, "left")
    return joined_df.selectExpr(
        "file_name", f"position + {offset_expr} AS line_no", "line"
    )


def read_lines(folder: Location, files: Sequence[str] | None = None) -> DataFrame:
    """Read numbered lines from all files in ``folder``, or only from ``files``. Invalid UTF-8 bytes are preserved."""
    spark = folder.spark
    locations = [folder / name for name in dict.fromkeys(files)] if files else [folder]
    missing = [location.path for location in locations if not location.exists()]
    if missing:
        raise FileNotFoundError(f"Missing input: {', '.join(missing)}")
    # Pin this setting, or file splits would depend on the executor count, which can change between passes.
    apply_default_settings(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    )
    escaped_paths = [
        re.sub(r"[][*?{}\\]", r"\\\g<0>", location.path) for location in locations
    ]
    return number_lines(scan_text(spark.read, escaped_paths))


def write_lines(lines_df: DataFrame, folder: Location) -> None:
    """Write one text file per ``file_name`` to a new directory, terminating every line with LF.

    Lines are concatenated into pages in parallel, so the task that writes a file only copies pages. File names come
    from the data, so unsafe names are percent-encoded; all others are unchanged.
    """
    encoded_name_expr = "regexp_replace(regexp_replace(url_encode(file_name), '^[.]', '%2E'), '^_', '%5F')"
    safe_name_expr = (
        f"IF(file_name RLIKE r'{_UNSAFE_NAME}', {encoded_name_expr}, file_name)"
    )
    text_expr = r"concat_ws('\n', sort_array(collect_list(struct(line_no, line))).line)"
    pages_df = with_sql_columns(
        aggregate_by(
            lines_df,
            ["file_name", f"line_no DIV {LINES_PER_PAGE} AS page"],
            text=text_expr,
        ),
        name=safe_name_expr,
    )
    sorted_df = (
        pages_df.repartition("name")
        .sortWithinPartitions("name", "page")
        .select("name", "text")
    )
    parts_dir = folder / "_parts"
    sorted_df.write.option("maxRecordsPerFile", 0).partitionBy("name").text(
        parts_dir.path
    )

    def move_part_file(partition: str) -> None:
        (part_file,) = (
            name for name in (parts_dir / partition).names() if name.startswith("part-")
        )
        (parts_dir / partition / part_file).rename_to(
            folder / unquote(partition.removeprefix("name="))
        )

    run_concurrently(
        folder.spark,
        [
            partial(move_part_file, name)
            for name in parts_dir.names()
            if name.startswith("name=")
        ],
    )


def read_written_lines(folder: Location) -> DataFrame:
    """Read the output of ``write_lines`` and restore the original file names."""
    return with_sql_columns(read_lines(folder), file_name=ORIGINAL_NAME)

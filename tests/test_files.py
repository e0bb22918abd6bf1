"""Test reading and writing files on disk."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tastemill.frames import run_concurrently
from tastemill.plans import ingest, inputs, profiles, submissions
from tastemill.sources.folders import Location, find_current_version, new_version
from tastemill.sources.sinks import append_batch, read_batches, write_parquet
from tastemill.sources.tables import SCHEMAS, read_tab_separated, read_table
from tastemill.sources.text_files import read_lines, read_written_lines, write_lines
from tastemill.workspace import staged, staging_scope
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    get_current_version_dir,
    run_sql_definition,
    make_df,
    to_tuples,
    write_tables,
    write_text_files,
)

TABLES = odd_tables.build()


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory):
    """Write the edge-case tables as raw source files and return their directory."""
    folder = tmp_path_factory.mktemp("raw")
    write_text_files(folder / "rating_lines", TABLES["rating_lines"])
    files = {
        f"{name}/catalog": [row[1] for row in TABLES[name]]
        for name in ("title_lines", "genre_lines")
    }
    for name, _, line in sorted(TABLES["artist_lines"]):
        files.setdefault(f"artist_lines/{name}", []).append(line)
    plays = (
        "\t".join("" if value is None else str(value) for value in row)
        for row in TABLES["artist_plays"]
    )
    files["artist_plays/plays.dat"] = [
        b"userID\tartistID\tweight",
        b"not\ta line",
        *map(str.encode, plays),
    ]
    for name, lines in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(b"\n".join(lines) + b"\n")
    return str(folder)


def test_line_numbers_are_independent_of_file_splits(spark, tmp_path):
    lines = [
        (name, i + 1, f"line {i}\r" * (i % 3))
        for name in ("a b+%.txt", "c.txt")
        for i in range(60)
    ]
    write_text_files(tmp_path, lines)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    assert_same_rows(read_lines(Location(session, str(tmp_path))), lines)


def test_writes_one_file_per_name_without_path_traversal(spark, tmp_path):
    safe_names = ["plain.txt", "my requests+1.txt", "a~1 [x]*"]
    unsafe_names = ["../up", "_hidden", "5% a:b"]
    lines = [
        (name, i, f"{name} {i}")
        for name in safe_names + unsafe_names
        for i in range(1, 2_500)
    ]
    folder = Location(spark, str(tmp_path / "out"))
    write_lines(
        make_df(spark, lines[::-1], "file_name string, line_no bigint, line string"),
        folder,
    )
    assert_same_rows(read_written_lines(folder), lines)
    assert len(list((tmp_path / "out").glob("[!._]*"))) == 6
    for name in safe_names:
        assert (tmp_path / "out" / name).read_text() == "".join(
            f"{name} {i}\n" for i in range(1, 2_500)
        )
    assert read_lines(folder, safe_names[2:]).count() == 2_499
    assert [path.name for path in tmp_path.iterdir()] == ["out"]


def test_line_numbering_does_not_copy_source_text(spark, raw_dir):
    assert any(
        "/rating_lines/" in file
        for file in read_table(spark, raw_dir, "rating_lines").inputFiles()
    )


def test_tsv_lines_without_ids_are_quarantined(spark, raw_dir, tmp_path, caplog):
    df = read_tab_separated(
        Location(spark, raw_dir) / "artist_plays",
        SCHEMAS["artist_plays"],
        f"{tmp_path}/bad",
    )
    assert_same_rows(df, TABLES["artist_plays"])
    assert to_tuples(
        pq.read_table(tmp_path / "bad", columns=["file_name", "line"])
    ) == [("plays.dat", "not\ta line")]
    assert "1 lines" in caplog.text


def test_rating_file_prefix_reads_only_required_files(spark, tmp_path):
    lines = ["7:", "1,5,2005-01-01", "2,4,2005-01-01"]
    write_text_files(
        tmp_path / "rating_lines",
        [(name, i, line) for name in "abcd" for i, line in enumerate(lines)],
    )
    # This is deliberately invalid gzip, so any attempt to read it fails.
    (tmp_path / "rating_lines" / "e.gz").write_text("broken")
    assert_same_rows(
        ingest.rating_file_prefix(spark, str(tmp_path), 3),
        [(1, 7, 1, 5), (2, 7, 2, 4), (3, 7, 1, 5)],
    )


def test_conversion_reruns_when_source_files_change(spark, tmp_path):
    for n_files, name in enumerate(["a.txt", "b.txt"], 1):
        write_text_files(
            tmp_path / "rating_lines", [(name, 1, "7:"), (name, 2, "1,5,2005-01-01")]
        )
        assert (
            ingest.convert_rating_files(
                spark, str(tmp_path), str(tmp_path / "out")
            ).count()
            == n_files
        )


@pytest.mark.parametrize(
    "name",
    ["parse_movie_titles", "parse_genre_catalog", "named_plays", "rating_file_prefix"],
)
def test_raw_files_and_parquet_tables_produce_same_rows(spark, raw_dir, odd_dir, name):
    assert_same_rows(
        getattr(ingest, name)(spark, raw_dir), run_sql_definition(name, odd_dir)
    )


def test_strict_title_parsing_quarantines_lines_with_extra_commas(
    spark, odd_dir, tmp_path
):
    titles = ingest.parse_movie_titles(spark, odd_dir, str(tmp_path), strict=True)
    assert to_tuples(titles.where("movie_id = 1 OR extra_commas")) == [
        (1, 1999, "Wrong", False)
    ]
    reasons = pq.read_table(
        get_current_version_dir(spark, tmp_path / "titles") / "quarantine"
    )["reason"].to_pylist()
    assert sorted(reasons) == [
        "bad_id",
        "extra_commas",
        "too_few_fields",
        "too_few_fields",
    ]


def test_conversion_quarantines_rejects_and_is_idempotent(
    spark, raw_dir, odd_dir, tmp_path, reported
):
    audit = (
        run_sql_definition("block_file_audit", odd_dir)
        .to_pandas()
        .query("source_table == 'rating_lines'")
    )
    (tmp_path / "movie_ratings" / "v000001" / "rows").mkdir(parents=True)

    assert (
        ingest.convert_rating_files(spark, raw_dir, str(tmp_path)).count()
        == audit.n_accepted.sum()
    )
    version = get_current_version_dir(spark, tmp_path / "movie_ratings")
    assert version.name == "v000002"
    assert reported("rows per file") == dict(zip(audit.file_name, audit.n_accepted))
    assert pq.read_table(
        version / "quarantine"
    ).to_pandas().reason.value_counts().to_dict() == {
        "bad_header": audit.n_bad_headers.sum(),
        "no_movie": audit.n_no_movie.sum(),
        "malformed": audit.n_malformed.sum(),
    }

    ingest.convert_rating_files(spark, raw_dir, str(tmp_path))
    assert get_current_version_dir(spark, tmp_path / "movie_ratings") == version
    assert (
        profiles.ratings_profile(spark, str(tmp_path)).first().n_ratings
        == audit.n_accepted.sum()
    )
    assert (
        ingest.convert_rating_files(
            spark, raw_dir, str(tmp_path), files=["ratings_a.txt"]
        ).count()
        == 2
    )


@pytest.mark.parametrize("folder", ["raw_dir", "odd_dir"])
def test_conversion_error_includes_missing_file_name(spark, request, folder):
    with pytest.raises(FileNotFoundError, match="lost.txt"):
        ingest.convert_rating_files(
            spark, request.getfixturevalue(folder), files=["ratings_a.txt", "lost.txt"]
        )


def test_schema_mismatch_or_missing_table_raises(spark, tmp_path):
    pq.write_table(
        pa.table({"movie_id": [1], "user_id": ["1"], "rating": [3]}),
        tmp_path / "movie_ratings.parquet",
    )
    with pytest.raises(
        ValueError,
        match="user_id should be bigint but is string; rated_on .* is missing",
    ):
        ingest.clean_ratings(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="holdout_pairs"):
        read_table(spark, str(tmp_path), "holdout_pairs")


def test_clean_and_quarantined_counts_reconcile_with_source(spark, odd_dir, tmp_path):
    clean = ingest.clean_ratings(spark, odd_dir, str(tmp_path)).toPandas()
    quarantined = pq.read_table(
        get_current_version_dir(spark, tmp_path / "clean_ratings") / "quarantine"
    )
    assert clean.n_versions.sum() + len(quarantined) == len(TABLES["movie_ratings"])
    assert set(quarantined["reason"].to_pylist()) == {"no_date", "off_scale"}


def test_dense_subset_respects_size_parameters(spark, odd_dir, tmp_path, reported):
    subset = profiles.dense_subset_export(
        spark, odd_dir, str(tmp_path), n_movies=5, min_ratings=4
    ).toPandas()
    assert subset.groupby("user_id").size().min() >= 4
    assert reported("dense subset")["n_movies"] == 5
    files = list(
        (get_current_version_dir(spark, tmp_path / "dense_subset") / "rows").glob(
            "*.csv"
        )
    )
    assert {file.read_text().splitlines()[0] for file in files} == {
        "movie_id,user_id,rating"
    }


def test_prediction_file_preserves_request_order(spark, odd_dir, tmp_path):
    submissions.bias_submission_file(spark, odd_dir, str(tmp_path))
    lines = sorted(to_tuples(run_sql_definition("bias_submission_file", odd_dir)))
    output_text = (
        get_current_version_dir(spark, tmp_path / "predictions") / "requests_1.txt"
    ).read_text()
    assert output_text == "".join(
        f"{line}\n" for name, _, line in lines if name == "requests_1.txt"
    )
    assert [line for line in output_text.splitlines() if line.endswith(":")] == [
        "1:",
        "99999:",
        "1:",
    ]
    preview = (
        get_current_version_dir(spark, tmp_path / "predictions") / "_first_lines.txt"
    ).read_text()
    assert preview.splitlines() == [line for *_, line in lines[:8]]


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    output = Location(spark, str(tmp_path))
    assert find_current_version(output) is None
    with new_version(output) as version:
        (version / "run.json").write_json({"run": 1})
    with pytest.raises(InterruptedError), new_version(output) as version:
        (version / "run.json").write_json({"run": 2})
        raise InterruptedError
    assert json.loads(
        (get_current_version_dir(spark, tmp_path) / "run.json").read_text()
    ) == {"run": 1}


def test_write_parquet_respects_max_rows_per_file(spark, tmp_path):
    write_parquet(
        Location(spark, str(tmp_path)),
        {"ids": spark.range(10, numPartitions=1)},
        max_rows_per_file=4,
    )
    assert sorted(
        pq.read_metadata(file).num_rows for file in tmp_path.glob("ids/*.parquet")
    ) == [2, 4, 4]


def test_append_batch_is_idempotent(spark, tmp_path):
    table = Location(spark, str(tmp_path / "table"))
    assert read_batches(table, "id bigint").isEmpty()
    for batch_id in (0, 1, 1):
        append_batch(spark.range(batch_id, batch_id + 1), table, batch_id)
    assert_same_rows(read_batches(table, "id bigint"), [(0,), (1,)])


def test_falls_back_to_holdout_files_when_table_is_missing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        movie_ratings=TABLES["movie_ratings"],
        request_lines=TABLES["request_lines"],
    )
    assert_same_rows(
        inputs.load_holdout_pairs(spark, data_dir), [(1, 1), (1, 1), (3, 4)]
    )
    assert profiles.holdout_profile(spark, data_dir).first().n_listed == 2


def test_staging_scope_deletes_only_its_own_tables(spark):
    outer_df = staged(spark.range(3))
    with staging_scope(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: staged(outer_df)])
        files = [Location(spark, file) for file in scoped_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 3

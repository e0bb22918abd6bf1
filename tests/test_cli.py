import pyarrow.parquet as pq
import pytest

from tastemill import cli
from tastemill.plans import inputs


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["--help"])
    assert set(cli.get_jobs()) <= set(capsys.readouterr().out.split())


def test_run_writes_or_prints_result(spark, odd_dir, tmp_path, capsys):
    command = ["most_rated_movies", odd_dir, "--n-movies", "3"]
    cli.run(
        spark,
        **vars(cli.parse_arguments([*command, "--result", str(tmp_path / "top")]))
    )
    assert len(pq.read_table(tmp_path / "top")) == 3
    cli.run(spark, **vars(cli.parse_arguments(command)))
    assert "mean_rating" in capsys.readouterr().out


def test_movie_range_filters_are_pushed_down(spark, small_dir, capsys):
    inputs.load_holdout_labelled_ratings(spark, small_dir, ["file_2"]).explain(
        "formatted"
    )
    pushed_filters = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    ]
    assert len(pushed_filters) == 2 and all(
        "GreaterThanOrEqual(movie_id,4500)" in line for line in pushed_filters
    )

"""Test that every job with an exact result matches its SQL definition on typical, edge-case and degenerate inputs."""

from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar

import pytest

from tastemill.cli import get_jobs
from tastemill.definitions import list_definition_names, build_sql_definition
from tests.support import assert_same_rows, run_sql_definition

# stream_rating_files reads text files instead of a table and is covered by the streaming tests.
JOBS = {
    name: job
    for name, job in get_jobs().items()
    if name in list_definition_names() - {"stream_rating_files"}
}
CASES = [
    (folder, name) for folder in ("small_dir", "odd_dir", "empty_dir") for name in JOBS
]
CASES += [
    ("untrained_dir", name)
    for name in JOBS
    if "holdout_pairs" in build_sql_definition(name)
]

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def runs(spark, request):
    """Run the selected cases concurrently, since a single case leaves most cores idle.

    Each future holds the result and the physical plans of that result and of every write or checkpoint in the job.
    """
    plans = ContextVar("plans")
    df_class = type(spark.range(0))

    def record_plan(df):
        plans.get([]).append(df._jdf.queryExecution().sparkPlan().toString())
        return df

    def run_job(name, data_dir):
        plans.set([])
        return record_plan(JOBS[name](spark, data_dir)).toArrow(), "".join(plans.get())

    original_write = df_class.write.fget
    original_checkpoint = df_class.checkpoint
    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(
            df_class, "write", property(lambda df: original_write(record_plan(df)))
        )
        patch.setattr(
            df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
        )
        yield {
            (case["folder"], case["name"]): pool.submit(
                run_job, case["name"], request.getfixturevalue(case["folder"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("folder", "name"), CASES)
def test_job_matches_sql_definition(runs, request, folder, name):
    expected = run_sql_definition(name, request.getfixturevalue(folder))
    actual, plan = runs[folder, name].result()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]

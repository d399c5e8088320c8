"""Check that every job with a reference SQL query matches it on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cartcast.jobs import JOBS
from cartcast.plans.statements import load_job_sql
from cartcast.sources.stored import publish_table
from tests.comparison import assert_matches_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if load_job_sql(job)]

# Physical plan nodes for Cartesian products, nested loop joins and row-at-a-time Python UDFs.
UNSCALABLE_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def require_scalable_plan(df):
    """Assert that the physical plan contains no unscalable nodes and return the DataFrame."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in UNSCALABLE_PLAN_NODES if node in plan]
    return df


def check(spark, name, data_dir):
    assert_matches_sql(
        require_scalable_plan(JOBS[name](spark, data_dir)),
        load_job_sql(JOBS[name]),
        data_dir,
    )


@pytest.fixture(scope="module")
def watched_plans(spark):
    """Check the plan of every written or checkpointed DataFrame, since downstream plans show only a scan."""
    df_class = type(spark.range(0))
    original_write = df_class.write.fget
    original_checkpoint = df_class.checkpoint
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "write",
            property(lambda df: original_write(require_scalable_plan(df))),
        )
        patch.setattr(
            df_class,
            "checkpoint",
            lambda df: original_checkpoint(require_scalable_plan(df)),
        )
        yield


@pytest.fixture(scope="module")
def outcomes(request, spark, watched_plans):
    """Yield a future per selected test case. Cases run concurrently, since each mostly waits on tiny Spark jobs."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["data"]): pool.submit(
            check, spark, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def test_plan_check_detects_cross_join_on_write(spark, watched_plans, output):
    with pytest.raises(AssertionError):
        publish_table(spark.range(2).crossJoin(spark.range(2).toDF("other")), output)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(outcomes, name, data):
    outcomes[name, data].result()

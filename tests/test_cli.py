"""Tests for the CLI and Spark session setup."""

import subprocess
import sys
from pathlib import Path
from unittest import mock

import pytest

import cartcast
from cartcast import cli
from cartcast.jobs import JOBS
from cartcast.session import get_shared_dir
from cartcast.sources.stored import StoredTable
from tests.comparison import assert_same_rows, run_job_sql


def parse(*args: str):
    return cli.build_parser().parse_args(args)


def run_cli_subprocess(*args: str) -> str:
    command = [sys.executable, "-m", "cartcast", *args]
    project_root = Path(cartcast.__file__).parents[1]
    return subprocess.run(
        command,
        cwd=project_root,
        capture_output=True,
        text=True,
        timeout=300,
        check=True,
    ).stdout


def test_cli_options_are_passed_to_job(spark, loyal_dir, output):
    gains_df = cli.run_job(
        spark,
        parse("split_gains", loyal_dir, output, "--trees", "1", "--max-depth", "1"),
    )
    assert [row.gain_share for row in gains_df.collect() if row.gain_share] == [1.0]


def test_job_runs_in_subprocess(spark, awkward_dir, output):
    assert "incumbent" in run_cli_subprocess(
        "threshold_metrics", awkward_dir, output, "--master", "local[2]"
    )
    stored_df = StoredTable(spark, f"{output}/results/threshold_metrics").read()
    assert_same_rows(
        stored_df.collect(), run_job_sql(JOBS["threshold_metrics"], awkward_dir)
    )


@pytest.mark.parametrize("job, options", [("recommend_by_factors", [])])
def test_recommendations_are_independent_of_core_count(
    spark, larger_dir, output, job, options
):
    run_cli_subprocess(job, larger_dir, output, *options, "--master", "local[1]")
    single_core_df = (
        StoredTable(spark, f"{output}/results/{job}")
        .read()
        .select("request_pos", "product_ids")
    )
    multi_core_df = cli.run_job(spark, parse(job, larger_dir, output, *options)).select(
        "request_pos", "product_ids"
    )
    assert sorted(single_core_df.collect()) == sorted(multi_core_df.collect())


def test_cluster_requires_shared_checkpoint_dir():
    session = mock.Mock(conf={})
    session.sparkContext.master, session.sparkContext.getCheckpointDir.return_value = (
        "yarn",
        None,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")

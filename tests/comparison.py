"""Helpers for comparing results with each other and with reference SQL, ignoring row order."""

import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from cartcast.plans.statements import load_job_sql
from cartcast.sources.stored import VersionedFolder

SQL_TYPES = {
    "BIGINT": "bigint",
    "BIGINT[]": "array<bigint>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def run_sql(query: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = conn.sql(query)
        spark_types = [SQL_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, spark_types)), result.fetchall()


def run_job_sql(job: Callable, data_dir: str) -> list[tuple]:
    """Run a job's reference SQL and return the rows."""
    return run_sql(load_job_sql(job), data_dir)[1]


def read_published_text(spark: SparkSession, path: str) -> str:
    """Concatenate the part files of the latest version in file name order."""
    return "".join(
        part.read_text()
        for part in sorted(Path(VersionedFolder(spark, path).latest()).glob("part-*"))
    )


def snapshot_mtimes(root_dir: str) -> dict[Path, int]:
    """Return the modification time of every file under ``root_dir``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    }


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the query result."""
    expected_dtypes, expected_rows = run_sql(query, data_dir)
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df.collect(), expected_rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        assert _values_match(found, wanted), f"{found} should be {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows should be {len(expected)}"


def _sort_key(row: tuple):
    return repr([value for value in row if not isinstance(value, float)]), [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted

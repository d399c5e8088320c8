"""Streaming results must match a full batch computation despite late-arriving files, stops and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from cartcast import streaming
from cartcast.sources.stored import StoredTable, VersionedFolder
from cartcast.streaming.running import TriggerConfig
from tests import shops


def test_link_stream_writes_only_changed_rows_without_state_store(
    spark, tmp_path, output
):
    data_dir = tmp_path / "data"
    input_batches = [
        [("2020-09-02", 1), (None, 2)],
        [("2020-09-02", 1), ("2020-09-01", 1)],
        [("2020-09-01", 1)],
    ]
    for file_index, purchases in enumerate(input_batches):
        rows = [
            shops.make_purchase(day, 7, product_id) for day, product_id in purchases
        ]
        shops.write_rows(
            data_dir / "purchases.parquet" / f"{file_index}.parquet", "purchases", rows
        )
        links_df = streaming.stream_purchase_links(spark, str(data_dir), output)
    assert sorted(links_df.select("product_id", "units", "days_bought").collect()) == [
        (1, 4, 2),
        (2, 1, 0),
    ]
    versions = VersionedFolder(spark, f"{output}/live_links").versions()
    assert [spark.read.parquet(version.folder).count() for version in versions] == [
        2,
        1,
        1,
    ]
    assert not (Path(output) / "live_links" / "_stream" / "state").exists()


def test_single_file_is_processed_exactly_once_in_multiple_batches(
    spark, awkward_dir, output
):
    for _ in range(2):
        streaming.stream_customer_features(spark, awkward_dir, output)
        versions = VersionedFolder(spark, f"{output}/live_customer_features").versions()
        assert [version.batch for version in versions] == [
            "batch-0",
            "batch-1",
            "batch-2",
        ]
    assert list(
        Path(output).rglob("*.changelog")
    ), "The state should be in RocksDB, and saved as changes"


@pytest.mark.parametrize(
    "pace, batches",
    [(TriggerConfig(backlog_batches=1), 1), (TriggerConfig(files_per_batch=3), 4)],
)
def test_trigger_config_controls_files_per_batch(
    spark, awkward_dir, output, pace, batches
):
    streaming.stream_customer_features(spark, awkward_dir, output, pace)
    assert (
        len(VersionedFolder(spark, f"{output}/live_customer_features").versions())
        == batches
    )


def test_initial_file_count_does_not_limit_later_batches(
    spark, tmp_path, output, monkeypatch
):
    data_dir = tmp_path / "data"
    table = VersionedFolder(spark, f"{output}/live_customer_features")

    def write_input_file(file_index: int) -> None:
        temp_path = data_dir / "purchases.parquet" / "_arriving"
        shops.write_rows(
            temp_path, "purchases", [shops.make_purchase("2020-09-01", 7, 1)]
        )
        temp_path.rename(temp_path.with_name(f"{file_index}.parquet"))

    def wait_for_batch(batch: str) -> None:
        deadline = time.monotonic() + 120
        while (
            not (table.applied(batch) or stream_future.done())
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)

    def add_and_write_input_files(
        stored_table, rows, batch, original_add=StoredTable.add
    ):
        original_add(stored_table, rows, batch)
        for file_index in range(1, 7) if batch == "batch-0" else ():
            write_input_file(file_index)

    write_input_file(0)
    monkeypatch.setattr(StoredTable, "add", add_and_write_input_files)
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            streaming.stream_customer_features,
            spark,
            str(data_dir),
            output,
            TriggerConfig(follow="1 second"),
        )
        wait_for_batch("batch-1")
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert (
        stream_future.result().first().total_purchases == 7
        and len(table.versions()) == 2
    )

"""Tests for CSV ingestion, the manifest and submission files. The malformed inputs are synthetic."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from cartcast.plans.inference import export_submission
from cartcast.plans.labels import build_link_lists
from cartcast.plans.loading import load_customers, load_link_lists, load_products
from cartcast.plans.stages import inputs
from cartcast.sources.csv_files import read_csv
from cartcast.sources.dataset import Dataset, export_csv_folder
from cartcast.sources.manifest import STANDARD_MANIFEST, Manifest
from cartcast.sources.stored import StoredTable, VersionedFolder
from tests import shops
from tests.comparison import assert_same_rows, read_published_text, run_job_sql

DATASET_FILES = {
    "data_type_dict.json": json.dumps(
        {
            "pkeys": {"who": "int64", "what": "int64"},
            "src_entity": {"age": "int8"},
            "tar_entity": {"note": "object"},
        }
    ),
    "customers.csv": "﻿age,ignored,who\r\n25.0,x,1\r\nold,y,2.0\r\n",
    "products.csv": 'what,note\n7,"a, ""b""\nc"\n',
    "transactions.csv": "price,what,who,time_date\n1e-3,7,1,2020-08-01\nNaN,7,,NaT\n",
    "train_data.csv": 'time_date,who,list_what\n2020-08-31,1,"[7\n 8]"\n',
    "validation_data.csv": "list_what,who,time_date,remark\n",
    "to_predict.csv": "who\n9\n1\n9\n",
}


@pytest.fixture(scope="module")
def awkward_csv(spark, awkward_dir, tmp_path_factory):
    return export_csv_folder(spark, awkward_dir, str(tmp_path_factory.mktemp("csv")))


def write_dataset_files(directory: Path, **overrides) -> str:
    for name, text in (DATASET_FILES | overrides).items():
        if text is not None:
            (directory / name).write_bytes(text.encode())
    return str(directory)


@pytest.mark.parametrize(
    "job",
    [
        load_customers,
        load_products,
        load_link_lists,
        inputs.scan_requests,
        inputs.scan_transactions,
    ],
)
def test_csv_results_match_parquet(spark, awkward_csv, awkward_dir, job):
    assert_same_rows(job(spark, awkward_csv).collect(), run_job_sql(job, awkward_dir))


def test_columns_are_resolved_by_manifest_names(spark, tmp_path):
    dataset = Dataset.from_csv(spark, write_dataset_files(tmp_path))
    dataset.validate()
    assert dataset.customers().select("customer_id", "age").collect() == [
        (1, 25),
        (2, None),
    ]
    assert dataset.products().select("product_id", "note").collect() == [
        (7, 'a, "b"\nc')
    ]
    purchases = dataset.purchases().select("customer_id", "product_id", "price")
    assert purchases.collect() == [(1, 7, 0.001), (None, 7, None)]
    assert dataset.links().collect() == [("train", "2020-08-31", 1, "[7\n 8]")]
    assert sorted(dataset.requests().collect()) == [(1, 9), (2, 1), (3, 9)]


@pytest.mark.parametrize(
    "changes, complaint",
    [
        ({"to_predict.csv": None}, "to_predict.csv is missing"),
        ({"data_type_dict.json": None}, "data_type_dict.json is missing"),
        ({"transactions.csv": "what,who,time_date\n"}, "lacks the columns.*price"),
        ({"customers.csv": "who\n1\n"}, "lacks the columns.*age"),
        ({"products.csv": "what,note\n7,a\n7,b\n"}, "product_id 7 repeats"),
        ({"customers.csv": "who,age\n,1\n"}, "customer_id is missing"),
        ({"customers.csv": "who,age\nguest,1\n"}, "who must be bigint but is guest"),
        (
            {
                "data_type_dict.json": DATASET_FILES["data_type_dict.json"].replace(
                    "int8", "complex128"
                )
            },
            "'complex128' for age",
        ),
    ],
)
def test_invalid_dataset_raises_descriptive_error(spark, tmp_path, changes, complaint):
    with pytest.raises(Exception, match=complaint):
        Dataset.from_csv(spark, write_dataset_files(tmp_path, **changes)).validate()


@pytest.mark.parametrize(
    "name, good, bad, complaint",
    [
        (
            "transactions.csv",
            "1,7,1,2020-08-01",
            '1,7,1,"2020-08',
            "a quote never closes",
        ),
        (
            "train_data.csv",
            "2020-08-31,1,[7]",
            '2020-08-31,1,"[7 8',
            "a quote never closes",
        ),
        (
            "train_data.csv",
            '2020-08-31,1,"[7\n8]"',
            '2020-08-31,1,"[7 8',
            "Unescaped quote",
        ),
        ("transactions.csv", "1,7,1,2020-08-01", "2,50,7,1,2020-08-01", "Malformed"),
        (
            "transactions.csv",
            "1,7,1,2020-08-01",
            "1,299.00,7,1,2020-08-01",
            "Malformed",
        ),
        ("transactions.csv", "1,7,1,2020-08-01", "1,7", "Malformed"),
    ],
)
def test_malformed_row_is_not_silently_dropped_or_truncated(
    spark, tmp_path, name, good, bad, complaint
):
    text = DATASET_FILES[name] + "\n".join([good] * 50 + [bad] + [good] * 50)
    with pytest.raises(Exception, match=f"(?s){name}.*{complaint}"):
        Dataset.from_csv(
            spark, write_dataset_files(tmp_path, **{name: text})
        ).validate()


@pytest.mark.parametrize("width", [2, 300])
def test_max_columns_is_derived_from_header(spark, tmp_path, monkeypatch, width):
    captured, original = {}, DataFrameReader.options
    monkeypatch.setattr(
        DataFrameReader,
        "options",
        lambda reader, **opts: captured.update(opts) or original(reader, **opts),
    )
    columns = tuple(f"c{i}" for i in range(width))
    (tmp_path / "wide.csv").write_text(f"{','.join(columns)}\n" * 2)
    assert read_csv(spark, str(tmp_path)).collect() == [columns]
    assert width < captured["maxColumns"] < width + 100


@pytest.mark.parametrize("note", ["plain", '"two\nlines"'])
def test_row_exceeding_max_columns_raises_with_file_name(spark, tmp_path, note):
    (tmp_path / "wide.csv").write_text(f"n,note\n1,{note}\n2{',x' * 500}\n3,plain\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE.*wide.csv"):
        read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "cells",
    [['"a\n"'], ['"\n,"', '"\n"'], ['"a""\n""b,"', '12" pan'], ['"\n\n"""', '""']],
)
def test_parses_multiline_quoted_fields_and_rejects_unclosed_quotes(
    spark, tmp_path, cells
):
    text = "n,note\n" + "".join(f"1,{cell}\n" for cell in cells)
    (tmp_path / "closed.csv").write_text(text)
    (tmp_path / "open.csv").write_text(text + '2,"\n3,x\n')
    expected = [
        note or None for _, note in csv.reader(text.splitlines(keepends=True)[1:])
    ]
    assert [
        row.note for row in read_csv(spark, str(tmp_path / "closed.csv")).collect()
    ] == expected
    with pytest.raises(ValueError, match="open.csv, a quote never closes"):
        read_csv(spark, str(tmp_path / "open.csv"))


def test_only_multiline_files_are_read_as_single_partition(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    for name, cell in (
        ("inch mark.csv", '12" pan'),
        ("line [break].csv", '"two\nlines"'),
    ):
        (tmp_path / name).write_text(
            f"n,note\n0,{cell}\n" + "".join(f"{n},plain\n" for n in range(1, 1000))
        )
    rows = (
        read_csv(spark, str(tmp_path))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    partition_sizes = {
        row.note: sum(other.task == row.task for other in rows)
        for row in rows
        if row.n == "0"
    }
    assert (
        len(rows) == 2000
        and partition_sizes['12" pan'] < 300
        and partition_sizes["two\nlines"] == 1000
    )
    ordered_rows = read_csv(spark, str(tmp_path), position="at").orderBy("at").collect()
    assert [int(row.n) for row in ordered_rows] == [*range(1000)] * 2


def test_csv_files_are_converted_to_parquet_once(spark, tmp_path, output):
    csv_dir = write_dataset_files(tmp_path)
    first, second = (
        Dataset.from_csv(spark, csv_dir, output).purchases().inputFiles()
        for _ in range(2)
    )
    assert first == second and all(path.endswith(".parquet") for path in first)


def test_csv_round_trip_preserves_blank_looking_link_rows(spark, shop, tmp_path):
    rows = [
        (None, None, None),
        (" ", None, " "),
        ("#", 1, "[1]"),
        ("\0", 1, "[2]"),
        ("time_date", None, ""),
    ]
    data_dir = shop(train_links=rows, validation_links=[*rows, (None, 1, "[\n]")])
    csv_dir = export_csv_folder(
        spark, data_dir, str(tmp_path), ["train_links", "validation_links"]
    )
    assert_same_rows(
        load_link_lists(spark, csv_dir).collect(),
        run_job_sql(load_link_lists, data_dir),
    )


def test_standard_manifest_matches_sample_data(spark, sample_dir):
    assert (
        Dataset.open(spark, sample_dir).manifest
        == Manifest.from_sections(shops.MANIFEST_SECTIONS)
        == STANDARD_MANIFEST
    )


def test_invalid_values_are_quarantined_with_raw_text(spark, shop, output):
    load_customers(
        spark,
        shop(customers=[(1, " ten ", "a", "b", "c", "maybe", "NULL"), (2, "3")]),
        output,
    )
    quarantine_df = StoredTable(spark, f"{output}/customers_quarantine").read()
    assert_same_rows(
        quarantine_df.collect(), [(1, "age", " ten "), (1, "newsletter", "maybe")]
    )


def test_link_files_round_trip(spark, awkward_dir, output):
    built_df = build_link_lists(spark, awkward_dir, output)
    loaded_df = Dataset.open(
        spark,
        VersionedFolder(spark, f"{output}/link_files").latest(),
        STANDARD_MANIFEST,
    ).links()
    assert_same_rows(loaded_df.select(*built_df.columns).collect(), built_df.collect())


def test_export_quarantines_invalid_lines_and_overwrites_on_rerun(
    spark, shop, tmp_path, output
):
    lines = [
        "customer_id, list_product_id",
        "7,[30, 10]",
        "nan,[1]",
        " 08 ,[-1, 2.0",
        None,
        "9,[]",
    ]
    export_submission(
        spark, shop(prediction_lines=list(enumerate(lines))[::-1]), output
    )
    assert (
        read_published_text(spark, f"{output}/submission")
        == "customer_id,list_product_id\n7,[30 10]\n8,[1 2 0]\n9,[]\n"
    )
    quarantine = StoredTable(spark, f"{output}/predictions_quarantine")
    assert_same_rows(quarantine.read().collect(), [(2, "nan,[1]"), (4, None)])

    (tmp_path / "predictions.txt").write_text("customer_id, list_product_id\n1,[2]\n")
    export_submission(
        spark, "", output, predictions_path=str(tmp_path / "predictions.txt")
    )
    assert (
        read_published_text(spark, f"{output}/submission")
        == "customer_id,list_product_id\n1,[2]\n"
    )
    assert quarantine.read().isEmpty()

"""Load model job inputs from Parquet tables or a directory of CSV files."""

import json
from collections.abc import Iterable, Sequence
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cartcast.functions.dates import purchased_on_or_before
from cartcast.operators.casting import cast_attributes, require_unique
from cartcast.session import resolve_output_dir
from cartcast.sources import csv_files, files
from cartcast.sources.manifest import Manifest, parse_manifest_sections
from cartcast.sources.stored import StoredTable
from cartcast.sources.tables import SPLITS, read_table, union_splits, get_table_path

# File names of the manifest and of each table in a CSV directory.
MANIFEST_FILE = "data_type_dict.json"
CSV_FILES = {
    "customers": "customers.csv",
    "products": "products.csv",
    "purchases": "transactions.csv",
    "train_links": "train_data.csv",
    "validation_links": "validation_data.csv",
    "to_predict": "to_predict.csv",
}

_UNIQUE_KEYS = {"customers": "customer_id", "products": "product_id"}


class Dataset:
    """A data directory and its manifest.

    The manifest's key columns are renamed to ``customer_id`` and ``product_id``. CSV tables are validated and
    converted to Parquet on first access; later reads use the Parquet copy.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        manifest: Manifest,
        only_csv: bool = False,
        converted_dir: str | None = None,
    ):
        self.spark, self.manifest = spark, manifest
        self._data_dir = data_dir
        self._only_csv = only_csv
        self._converted_dir = converted_dir
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, manifest: Manifest | None = None
    ) -> Self:
        """Open a dataset that reads each table from CSV if the file exists in ``data_dir``, otherwise from Parquet.

        Manifest precedence: the directory's manifest file, the ``manifest`` argument, then the ``type_manifest`` table.
        """
        if files.exists(spark, f"{data_dir}/{MANIFEST_FILE}"):
            manifest = Manifest.from_json(spark, f"{data_dir}/{MANIFEST_FILE}")
        return cls(
            spark,
            data_dir,
            manifest
            or Manifest.from_table(read_table(spark, data_dir, "type_manifest")),
        )

    @classmethod
    def from_csv(
        cls, spark: SparkSession, csv_dir: str, converted_dir: str | None = None
    ) -> Self:
        """Open a dataset that reads the manifest and all tables from a CSV directory, with no Parquet fallback.

        Tables cached in ``converted_dir`` by an earlier run are reused as long as their source files are unchanged.
        """
        manifest = Manifest.from_json(
            spark, _require_path_exists(spark, f"{csv_dir}/{MANIFEST_FILE}")
        )
        return cls(spark, csv_dir, manifest, only_csv=True, converted_dir=converted_dir)

    def path(self, table: str) -> str:
        """Return the source path of a table."""
        if table in CSV_FILES:
            csv_path = f"{self._data_dir}/{CSV_FILES[table]}"
            if self._only_csv or files.exists(self.spark, csv_path):
                return csv_path
        return get_table_path(self._data_dir, table)

    def table(self, name: str) -> DataFrame:
        """Return a raw table with standardised key column names."""
        if name not in self._tables:
            path = _require_path_exists(self.spark, self.path(name))
            rename_map = self.manifest.standard_names
            df = (
                self._converted(name, path)
                if path.endswith(".csv")
                else self.spark.read.parquet(path)
            )
            df = df.toDF(*(rename_map.get(column, column) for column in df.columns))
            if path.endswith(".csv") and name in _UNIQUE_KEYS:
                require_unique(df, _UNIQUE_KEYS[name], path)
            self._tables[name] = df
        return self._tables[name]

    def customers(self) -> DataFrame:
        """Return customers with attributes cast to their manifest types."""
        return cast_attributes(
            self.table("customers"), "customer_id", self.manifest.customer_attributes
        )

    def products(self) -> DataFrame:
        """Return products with attributes cast to their manifest types."""
        return cast_attributes(
            self.table("products"), "product_id", self.manifest.product_attributes
        )

    def purchases(self, end_date: date | None = None) -> DataFrame:
        """Return the purchase log, optionally filtered to purchases on or before ``end_date``."""
        return (
            self.table("purchases").filter(purchased_on_or_before(end_date))
            if end_date
            else self.table("purchases")
        )

    def links(self, splits: Sequence[str] = SPLITS) -> DataFrame:
        """Return the raw link lists for the given splits."""
        return union_splits(self.table, splits)

    def requests(self) -> DataFrame:
        """Return the prediction requests as ``(request_pos, customer_id)`` rows."""
        return self.table("to_predict").select("request_pos", "customer_id")

    def validate(self) -> None:
        """Fail fast on a missing CSV table or column, a malformed row, or a null or duplicate entity key."""
        for table in CSV_FILES:
            self.table(table)

    def _converted(self, table: str, path: str) -> DataFrame:
        cached_table = StoredTable(
            self.spark, f"{resolve_output_dir(self.spark, self._converted_dir)}/{table}"
        )
        fingerprint = files.fingerprint(
            self.spark, [path], _column_types(self.manifest)[table]
        )
        return (
            cached_table.read()
            if cached_table.is_at(fingerprint)
            else cached_table.replace(self._read_csv(table, path), fingerprint)
        )

    def _read_csv(self, table: str, path: str) -> DataFrame:
        """Read a CSV table and cast it to its Parquet schema by column name. Extra columns remain strings.

        Requests are numbered in file order unless the file has a ``request_pos`` column.
        """
        raw_df = csv_files.read_csv(
            self.spark, path, "request_pos" if table == "to_predict" else None
        )
        types = _column_types(self.manifest)[table]
        return csv_files.cast_to_schema(
            raw_df,
            types | {name: "string" for name in raw_df.columns if name not in types},
            path,
        )


def export_csv_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    tables: Iterable[str] | None = None,
) -> str:
    """Export Parquet tables to a new CSV directory with values unchanged. Defaults to all tables and the manifest."""
    for table in tables or ("type_manifest", *CSV_FILES):
        df = read_table(spark, data_dir, table)
        if table == "type_manifest":
            files.write_text(
                spark,
                f"{output_dir}/{MANIFEST_FILE}",
                json.dumps(parse_manifest_sections(df), indent=1),
            )
        else:
            output_df = df.orderBy("request_pos") if table == "to_predict" else df
            csv_files.write_csv(output_df, f"{output_dir}/{CSV_FILES[table]}")
    return output_dir


def _column_types(manifest: Manifest) -> dict[str, dict[str, str]]:
    customer_key, product_key = manifest.keys
    link_types = {
        "time_date": "string",
        customer_key: "bigint",
        f"list_{product_key}": "string",
    }
    return {
        "customers": {
            customer_key: "bigint",
            **dict.fromkeys(manifest.customer_attributes, "string"),
        },
        "products": {
            product_key: "bigint",
            **dict.fromkeys(manifest.product_attributes, "string"),
        },
        "purchases": {
            "time_date": "timestamp_ntz",
            customer_key: "bigint",
            product_key: "bigint",
            "price": "double",
        },
        "train_links": link_types,
        "validation_links": link_types,
        "to_predict": {"request_pos": "bigint", customer_key: "bigint"},
    }


def _require_path_exists(spark: SparkSession, path: str) -> str:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"The input {path} is missing")
    return path

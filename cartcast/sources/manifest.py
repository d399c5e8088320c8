"""The type manifest, which declares the two key column names and the type of each entity attribute."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cartcast.functions.cells import ColumnKind
from cartcast.sources import files

# Manifest sections for the key columns, customer attributes and product attributes.
KEY_SECTION = "pkeys"
CUSTOMER_SECTION = "src_entity"
PRODUCT_SECTION = "tar_entity"

# Supported pandas dtype names.
DTYPES = {
    "int64": ColumnKind.INTEGER,
    "Int64": ColumnKind.INTEGER,
    "float64": ColumnKind.NUMBER,
    "bool": ColumnKind.BOOLEAN,
    "boolean": ColumnKind.BOOLEAN,
    "datetime64[ns]": ColumnKind.TIMESTAMP,
    "category": ColumnKind.CATEGORY,
    "object": ColumnKind.TEXT,
    "str": ColumnKind.TEXT,
    "string": ColumnKind.TEXT,
}

# Narrower dtypes are also accepted. They are widened to 64 bits without range checks.
WIDENED_DTYPES = {
    **{
        f"{prefix}{bits}": ColumnKind.INTEGER
        for prefix in ("int", "Int")
        for bits in (8, 16, 32)
    },
    "float32": ColumnKind.NUMBER,
}


@dataclass(frozen=True)
class Manifest:
    """The source key column names and the attribute types, in manifest order."""

    customer_key: str
    product_key: str
    customer_attributes: Mapping[str, ColumnKind]
    product_attributes: Mapping[str, ColumnKind]

    @classmethod
    def from_sections(cls, sections: Mapping[str, Mapping[str, str]]) -> Self:
        """Validate and parse ``{section: {column: dtype}}``. Raise an error that lists unknown dtypes."""
        keys = list(sections.get(KEY_SECTION, ()))
        if len(keys) < 2:
            raise ValueError(
                f"The manifest's {KEY_SECTION} must name the customer key, then the product key"
            )
        customer_dtypes, product_dtypes = (
            sections.get(section, {}) for section in (CUSTOMER_SECTION, PRODUCT_SECTION)
        )
        return cls(
            keys[0],
            keys[1],
            _parse_attribute_kinds(customer_dtypes, keys[0]),
            _parse_attribute_kinds(product_dtypes, keys[1]),
        )

    @classmethod
    def from_json(cls, spark: SparkSession, path: str) -> Self:
        """Load a manifest from a JSON file."""
        return cls.from_sections(json.loads(files.read_text(spark, path)))

    @classmethod
    def from_table(cls, manifest_df: DataFrame) -> Self:
        """Load a manifest from the ``type_manifest`` table."""
        return cls.from_sections(parse_manifest_sections(manifest_df))

    @property
    def keys(self) -> tuple[str, str]:
        """The customer and product key column names."""
        return self.customer_key, self.product_key

    @property
    def standard_names(self) -> dict[str, str]:
        """The mapping from source column names to the standard names used throughout this package."""
        return {
            self.customer_key: "customer_id",
            self.product_key: "product_id",
            f"list_{self.product_key}": "list_product_id",
        }


def parse_manifest_sections(manifest_df: DataFrame) -> dict[str, dict[str, str]]:
    """Convert the ``type_manifest`` table (one row per declared column) to the JSON manifest's nested structure."""
    sections = {}
    for entry in sorted(manifest_df.collect(), key=lambda entry: entry.entry_no):
        sections.setdefault(entry.entry_group, {})[entry.field_name] = entry.dtype
    return sections


def _parse_attribute_kinds(
    dtypes: Mapping[str, str], key_col: str
) -> dict[str, ColumnKind]:
    supported_dtypes = DTYPES | WIDENED_DTYPES
    unknown_dtypes = [
        f"{dtype!r} for {name}"
        for name, dtype in dtypes.items()
        if dtype not in supported_dtypes
    ]
    if unknown_dtypes:
        raise ValueError(f"Unknown type in the manifest: {', '.join(unknown_dtypes)}")
    return {
        name: supported_dtypes[dtype]
        for name, dtype in dtypes.items()
        if name != key_col
    }


# Default manifest for the standard tables, used when none is provided.
STANDARD_MANIFEST = Manifest(
    customer_key="customer_id",
    product_key="product_id",
    customer_attributes={
        "age": ColumnKind.INTEGER,
        "tier": ColumnKind.CATEGORY,
        "home_area": ColumnKind.CATEGORY,
        "postal_code": ColumnKind.CATEGORY,
        "newsletter": ColumnKind.BOOLEAN,
        "joined_on": ColumnKind.TIMESTAMP,
    },
    product_attributes={
        "department": ColumnKind.CATEGORY,
        "product_family": ColumnKind.CATEGORY,
        "colour": ColumnKind.CATEGORY,
        "pack_size": ColumnKind.INTEGER,
        "weight_kg": ColumnKind.NUMBER,
        "blurb": ColumnKind.TEXT,
    },
)

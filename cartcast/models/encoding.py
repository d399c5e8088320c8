"""Encode a ``features`` struct as numeric inputs for tree models."""

import json
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from cartcast.functions.prices import finite_or_null
from cartcast.operators.joins import broadcast_up_to_limit
from cartcast.operators.levels import fit_levels, with_level_code
from cartcast.session import checkpoint
from cartcast.sources import files

# The sentinel sorts below every valid value, so a single split can isolate missing values.
MISSING_SENTINEL = -1e39

_LEVELS_SCHEMA = "attribute string, level string, code int"


@dataclass(frozen=True)
class Feature:
    """A model input: its kind (``number``, ``time`` or ``category``), training data type and levels' size in bytes."""

    name: str
    kind: str
    data_type: str
    level_bytes: int


@dataclass(frozen=True)
class FeatureEncoder:
    """The order, kinds and category codes of a model's features. Fitted once and saved with the model.

    Every categorical level in the training data gets its own ordinal code, regardless of cardinality or frequency.
    Codes are assigned in code point order and trees split on them numerically, so levels with a common prefix stay
    adjacent.
    """

    features: tuple[Feature, ...]
    levels: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Fit the encoder on a DataFrame with a ``features`` struct column."""
        schema = train_df.schema["features"].dataType
        categoricals = [
            field.name for field in schema if _infer_feature_kind(field) == "category"
        ]
        level_map = F.create_map(
            *(
                col
                for name in categoricals
                for col in (F.lit(name), F.col("features")[name])
            )
        )
        unique = train_df.select(
            F.explode(level_map.cast("map<string, string>")).alias("attribute", "level")
        ).distinct()
        levels = checkpoint(fit_levels(checkpoint(unique)))
        level_bytes = dict(
            levels.groupBy("attribute")
            .agg(F.sum(F.octet_length("level") + 16))
            .collect()
        )
        features = (
            Feature(
                field.name,
                _infer_feature_kind(field),
                field.dataType.simpleString(),
                level_bytes.get(field.name, 0),
            )
            for field in schema
        )
        return cls(tuple(features), levels)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load an encoder written by ``save``."""
        features = tuple(
            Feature(**item)
            for item in json.loads(files.read_text(spark, f"{folder}/encoding.json"))
        )
        return cls(
            features, spark.read.schema(_LEVELS_SCHEMA).parquet(f"{folder}/levels")
        )

    def save(self, folder: str) -> None:
        """Write the feature metadata as JSON and the levels as Parquet."""
        self.levels.write.parquet(f"{folder}/levels")
        features_json = json.dumps(
            [asdict(feature) for feature in self.features], indent=1
        )
        files.write_text(
            self.levels.sparkSession, f"{folder}/encoding.json", features_json
        )

    @property
    def names(self) -> list[str]:
        """The feature names, in the order that the model expects."""
        return [feature.name for feature in self.features]

    def encode(self, df: DataFrame, allow_missing: bool = False) -> DataFrame:
        """Add ``encoded``, an array of feature values in training order, regardless of their order in ``df``.

        With ``allow_missing``, features absent from ``df`` are encoded as missing values instead of raising an error.
        """
        schema = df.schema["features"].dataType
        kinds = {field.name: _infer_feature_kind(field) for field in schema}
        values, code_cols = [], []
        for feature in self.features:
            value = F.col("features")[feature.name]
            if allow_missing and feature.name not in kinds:
                values.append(F.lit(None))
            elif kinds.get(feature.name) != feature.kind:
                actual_kind = kinds.get(feature.name, "absent")
                raise ValueError(
                    f"The model needs {feature.name} as a {feature.kind}, but it is {actual_kind}"
                )
            elif feature.kind == "category":
                code_cols.append(f"_code_{len(code_cols)}")
                levels = broadcast_up_to_limit(self.levels, feature.level_bytes)
                df = with_level_code(df, code_cols[-1], value, levels, feature.name)
                values.append(F.col(code_cols[-1]))
            elif feature.kind == "time":
                values.append(_as_days(value, schema[feature.name].dataType))
            else:
                values.append(_as_number(value))
        encoded = F.array(
            *(
                F.coalesce(value.cast("double"), F.lit(MISSING_SENTINEL))
                for value in values
            )
        )
        return df.withColumn("encoded", encoded).drop(*code_cols)

    def vector(self) -> Column:
        """Convert ``encoded`` to an MLlib ``vector`` column with size metadata."""
        metadata = {"ml_attr": {"num_attrs": len(self.features)}}
        return array_to_vector(F.col("encoded")).alias("vector", metadata=metadata)


def _as_days(value: Column, data_type: DataType) -> Column:
    """Convert a date or timestamp to days since the epoch, so that dates unseen in training still sort correctly.

    The result is single precision, like numeric features. Calendar arithmetic is expensive, so it is applied only once
    for timestamps and not at all for dates.
    """
    if isinstance(data_type, DateType):
        return F.unix_date(value).cast("float")
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return (
        F.timestamp_diff("SECOND", epoch, value.cast("timestamp_ntz")) / 86_400
    ).cast("float")


def _as_number(value: Column) -> Column:
    """Round to single precision to mask floating-point noise from distributed sums. Non-finite values become null."""
    return finite_or_null(value.cast("float").cast("double"))


def _infer_feature_kind(field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return "category"
    if isinstance(field.dataType, DateType | TimestampType | TimestampNTZType):
        return "time"
    if isinstance(field.dataType, NumericType | BooleanType):
        return "number"
    raise ValueError(
        f"{field.name} cannot be a feature, because it is {field.dataType.simpleString()}"
    )

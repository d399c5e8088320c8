"""Join customer and product features onto customer-product pairs.

All model inputs are assembled into a single struct column, ``features``. Ids and labels
stay outside the struct, so they cannot leak into a model.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.defaults import SEED
from cartcast.functions.cells import ColumnKind, column
from cartcast.functions.dates import cutoff_of
from cartcast.operators import point_in_time
from cartcast.operators.features import (
    customer_features,
    join_features,
    product_features,
)
from cartcast.operators.joins import broadcast_if_small, lookup_join, make_key_prefilter
from cartcast.operators.links import OBSERVED_LINK_COLUMNS, deduplicate_with_counts
from cartcast.operators.sampling import build_labelled_pairs
from cartcast.session import checkpoint
from cartcast.sources.dataset import Dataset

# Column names used by the pair DataFrames. Attributes must not reuse them.
_RESERVED_COLUMNS = {
    *OBSERVED_LINK_COLUMNS,
    "cutoff",
    "copies",
    "list_product_id",
    "link_key",
    "pair_key",
    "label",
    "features",
}

# User-defined features: aliased aggregates over purchases, as Columns or SQL like ``max(price) AS max_price``.
# An aggregate's data type determines whether the model treats it as numeric, temporal or categorical.
ExtraColumns = Sequence[str | Column]


@dataclass(frozen=True)
class EntityFeatures:
    """Customer and product feature tables, holding typed attributes and purchase features.

    Each table has one row per id, or one row per ``cutoff`` and id for point-in-time features.
    """

    customers: DataFrame
    products: DataFrame

    @classmethod
    def of(
        cls,
        dataset: Dataset,
        customer_extra: ExtraColumns = (),
        product_extra: ExtraColumns = (),
        customer_subset: DataFrame | None = None,
        until: date | None = None,
    ) -> Self:
        """Compute features over the full purchase log, or over the purchases dated up to ``until``.

        If ``customer_subset`` is given, customers outside it may be omitted.
        """
        customer_extra, product_extra = map(
            aggregates_of, (customer_extra, product_extra)
        )
        purchases = customer_purchases = dataset.purchases(until)
        customers, products = _model_attributes(dataset)
        if customer_subset is not None:
            customers, customer_purchases = map(
                make_key_prefilter(customer_subset, "customer_id"),
                (customers, purchases),
            )
        return cls(
            checkpoint(
                join_features(
                    customers,
                    customer_features(customer_purchases, customer_extra),
                    "customer_id",
                )
            ),
            broadcast_if_small(
                join_features(
                    products, product_features(purchases, product_extra), "product_id"
                )
            ),
        )

    @classmethod
    def as_of(
        cls,
        dataset: Dataset,
        customer_cutoffs: DataFrame,
        cutoffs: Sequence[date],
        until: date | None = None,
    ) -> Self:
        """Compute point-in-time features for distinct ``(cutoff, customer_id)`` rows at the given cutoffs."""
        purchases = dataset.purchases(until)
        customers, products = _model_attributes(dataset)
        product_history = point_in_time.product_features_as_of(
            products, purchases, cutoffs
        )
        return cls(
            customers.join(
                point_in_time.customer_features_as_of(
                    customer_cutoffs, purchases, cutoffs
                ),
                "customer_id",
            ),
            broadcast_if_small(products.join(product_history, "product_id")),
        )

    def training_pairs(self, links: DataFrame, seed: int = SEED) -> DataFrame:
        """Build class-balanced training pairs with features from raw link rows.

        Customer features are joined before the lists are exploded, which avoids shuffling the pairs.
        """
        deduplicated = deduplicate_with_counts(links).withColumn(
            "cutoff", cutoff_of(F.col("time_date"))
        )
        catalogue = self.products.select("product_id").distinct()
        pairs = build_labelled_pairs(
            _join_entity_features(deduplicated, self.customers, "customer_id"),
            catalogue,
            seed,
        )
        return self._featured(_join_entity_features(pairs, self.products, "product_id"))

    def attach(self, pairs: DataFrame) -> DataFrame:
        """Add ``features`` to dated pairs. Null or unknown ids get null features; no pair is dropped."""
        return self._featured(
            _join_entity_features(
                _join_entity_features(pairs, self.customers, "customer_id"),
                self.products,
                "product_id",
            )
        )

    @property
    def names(self) -> list[str]:
        """The feature column names of both tables."""
        names = [*self.customers.columns, *self.products.columns]
        names = [
            name
            for name in names
            if name not in ("customer_id", "product_id", "cutoff")
        ]
        conflicts = sorted(
            {
                name
                for name in names
                if names.count(name) > 1 or name.lower() in _RESERVED_COLUMNS
            }
        )
        if conflicts:
            raise ValueError(
                f"The feature names {conflicts} are reserved or used twice; rename them"
            )
        return names

    def require(self, names: Sequence[str]) -> None:
        """Raise ``ValueError`` if the two tables cannot provide all of the named model features."""
        missing = set(names) - {"time_date", *self.names}
        if missing:
            raise ValueError(
                f"The model needs {sorted(missing)}, which neither customers nor products have"
            )

    def _featured(self, pairs: DataFrame) -> DataFrame:
        return assemble_features(pairs, self.names)


def aggregates_of(extras: ExtraColumns) -> list[Column]:
    """Convert user-defined aggregates to Columns, parsing strings as SQL expressions."""
    return [F.expr(extra) if isinstance(extra, str) else extra for extra in extras]


def assemble_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Move the named columns into the ``features`` struct, preceded by the date part of ``time_date`` if present."""
    date_columns = (
        [cutoff_of(F.col("time_date")).alias("time_date")]
        if "time_date" in df.columns
        else []
    )
    return df.withColumn("features", F.struct(*date_columns, *map(column, names))).drop(
        *names
    )


def with_scoring_date(df: DataFrame, scoring_date: date) -> DataFrame:
    """Set the candidates' ``time_date`` to the scoring date, the equivalent of a link row's cutoff."""
    return df.withColumn("time_date", F.lit(scoring_date.isoformat()))


def _join_entity_features(df: DataFrame, entities: DataFrame, key: str) -> DataFrame:
    return lookup_join(
        df, entities, *(name for name in (key, "cutoff") if name in entities.columns)
    )


def _model_attributes(dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    def select_model_columns(
        entities: DataFrame, attributes: Mapping[str, ColumnKind]
    ) -> DataFrame:
        text_columns = {
            name for name, kind in attributes.items() if kind is ColumnKind.TEXT
        }
        conflicts = sorted(
            name
            for name in attributes.keys() - text_columns
            if name.lower() in _RESERVED_COLUMNS
        )
        if conflicts:
            raise ValueError(
                f"The attribute names {conflicts} are reserved; rename them"
            )
        return entities.drop(*text_columns)

    return (
        select_model_columns(dataset.customers(), dataset.manifest.customer_attributes),
        select_model_columns(dataset.products(), dataset.manifest.product_attributes),
    )

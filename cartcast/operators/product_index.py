"""A contiguous integer index over non-contiguous product ids."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.operators import joins
from cartcast.operators.ordering import with_row_number


@dataclass(frozen=True)
class ProductIndex:
    """Maps each product to a ``slot`` from 0 to ``size - 1``, ordered by product id. All columns are numeric."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, products: DataFrame, *numeric_columns: str) -> Self:
        """Index distinct products, keeping the named numeric columns."""
        indexed, size = with_row_number(
            products.select("product_id", *numeric_columns), ["product_id"], "slot"
        )
        return cls(indexed.withColumn("slot", F.col("slot").cast("int")), size)

    @property
    def table(self) -> DataFrame:
        """The index for use in joins, with a broadcast hint if it is small enough."""
        can_broadcast = self.size * 8 * len(self.rows.columns) <= joins.BROADCAST_BYTES
        return F.broadcast(self.rows) if can_broadcast else self.rows

    def extended(self, slot_values: DataFrame) -> Self:
        """Return a copy of the index with additional numeric columns, left-joined on ``slot``."""
        return replace(self, rows=self.rows.join(slot_values, "slot", "left"))

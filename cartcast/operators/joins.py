"""Join helpers that tolerate skewed keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, DataType, StringType

from cartcast.functions.cells import column
from cartcast.session import checkpoint

# Maximum size of a broadcast table.
BROADCAST_BYTES = 64 * 2**20


def lookup_join(rows: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Left join ``lookup_df``, which must have at most one row per key, onto ``rows``.

    The join is null-safe, so null keys match each other. This also helps with skew: Spark adds a dedicated
    shuffle to each side of a null-safe join, which adaptive query execution needs to split the partition of a
    hot key, such as a shared guest account. A plain join onto a just-aggregated table would not be split.
    """
    conflicts = (set(rows.columns) & set(lookup_df.columns)) - set(keys)
    if conflicts:
        raise ValueError(f"Both sides of the join have the columns {sorted(conflicts)}")
    aliases = {key: f"_matched_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(aliases), join_condition, "left"
    ).drop(*aliases.values())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if its estimated size is within the limit; otherwise joins shuffle it."""
    df = checkpoint(df)
    row_bytes = sum(
        _estimate_bytes(column(field.name), field.dataType) for field in df.schema
    )
    return broadcast_up_to_limit(df, df.agg(F.sum(row_bytes)).first()[0] or 0)


def broadcast_up_to_limit(df: DataFrame, size_bytes: int) -> DataFrame:
    """Like ``broadcast_if_small``, for a DataFrame whose size is already known."""
    return F.broadcast(df) if size_bytes <= BROADCAST_BYTES else df


def make_key_prefilter(
    keys_df: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that drops rows whose integer key is not in ``keys_df``, using a shuffle-free semi join.

    This is only an optimization: it keeps all rows if there are too many keys to broadcast, so results must not rely on it.
    """
    keys = checkpoint(keys_df.select(key).distinct())
    if 8 * keys.count() > BROADCAST_BYTES:
        return lambda rows: rows
    return lambda rows: rows.join(F.broadcast(keys), key, "left_semi")


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    word_bytes = F.lit(8).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        return word_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            word_bytes,
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
        return F.coalesce(array_bytes, word_bytes)
    if isinstance(data_type, AtomicType):
        return word_bytes
    raise TypeError(f"Cannot measure a column of type {data_type.simpleString()}")

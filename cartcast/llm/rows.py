"""Helpers for passing input rows through an operator, regardless of their column names or duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegralType

from cartcast.operators.joins import lookup_join
from cartcast.operators.ordering import with_row_number
from cartcast.session import checkpoint

_INPUT_PREFIX = "_input_"

# A row with more copies than this is spread over several tasks.
_COPIES_PER_TASK = 4096


def stash_columns(docs: DataFrame, **working_columns: Column | str) -> DataFrame:
    """Select ``working_columns``, followed by all columns of ``docs`` under reserved names that avoid collisions."""
    stashed_names = [f"{_INPUT_PREFIX}{i}" for i in range(len(docs.columns))]
    return docs.select(*working_columns.values(), "*").toDF(
        *working_columns, *stashed_names
    )


def restore_columns(
    rows: DataFrame, docs: DataFrame, *names: str, **results: Column
) -> DataFrame:
    """Restore the stashed columns of ``docs``, then append ``names`` and ``results``, replacing same-named columns."""
    results = {name: F.col(name) for name in names} | results
    original_names = {
        f"{_INPUT_PREFIX}{i}": name
        for i, name in enumerate(docs.columns)
        if name.lower() not in results
    }
    return rows.select(*original_names, *results.values()).toDF(
        *original_names.values(), *results
    )


def with_row_numbers(docs: DataFrame) -> DataFrame:
    """Stash the input columns and add ``doc_id``, ``text`` and a unique ``row_no`` ordered by ``doc_id``, nulls last.

    Unique integer ids are used directly as row numbers. Any other ids require a sorted copy of the table.
    """
    rows = stash_columns(docs, doc_id="doc_id", text=F.col("text").cast("string"))
    if isinstance(rows.schema["doc_id"].dataType, IntegralType):
        if rows.agg(F.count("*") == F.count_distinct("doc_id")).first()[0]:
            return rows.withColumn("row_no", F.col("doc_id").cast("bigint"))
    return with_row_number(
        rows, [F.asc_nulls_last("doc_id"), content_hash(rows)], "row_no"
    )[0]


def content_hash(rows: DataFrame) -> Column:
    """Return a 128-bit hash of the stashed columns. Rows with the same hash are interchangeable."""
    hash_inputs = []
    for field in rows.schema:
        if field.name.startswith(_INPUT_PREFIX):
            col = F.col(field.name)
            hash_inputs += [
                col.isNull(),
                col if isinstance(field.dataType, BinaryType) else col.cast("string"),
            ]
    return F.struct(
        F.xxhash64(F.lit(0), *hash_inputs).alias("high"),
        F.xxhash64(F.lit(1), *hash_inputs).alias("low"),
    )


class RowKeys:
    """A narrow key table with each stashed row's ``content`` hash, ``copy`` index among duplicates, and ``columns``.

    Sorts and aggregations run on this ``table``, so the texts are shuffled only once, in ``redeem``.
    """

    def __init__(self, rows: DataFrame, *columns: str):
        counts = rows.groupBy(content_hash(rows).alias("content"), *columns).count()
        chunks = counts.withColumn(
            "first",
            F.explode(
                F.sequence(F.lit(0), F.col("count") - 1, F.lit(_COPIES_PER_TASK))
            ),
        )
        copy_index = F.explode(
            F.sequence("first", F.least(F.col("first") + _COPIES_PER_TASK, "count") - 1)
        ).alias("copy")
        self.table = checkpoint(
            chunks.repartition("content", "first").select(
                "content", copy_index, *columns
            )
        )
        self._rows = rows

    def redeem(self, selected_keys: DataFrame) -> DataFrame:
        """Join the stashed columns back onto ``selected_keys``."""
        stashed_names = [
            name for name in self._rows.columns if name.startswith(_INPUT_PREFIX)
        ]
        # With a plain alias, Spark would infer one constraint per subset of the columns that are renamed later.
        join_key = F.explode(F.array(content_hash(self._rows))).alias("content")
        rows = self._rows.select(join_key, *stashed_names)
        max_copy = self.table.agg(F.max("copy")).first()[0] or 0
        # Deduplicating sorts the texts on both sides of the shuffle, so skip it when there are no duplicates.
        deduplicated = rows.dropDuplicates(["content"]) if max_copy else rows
        # A lookup join can spread the copies of one row across tasks, but costs a second shuffle of the texts.
        return (
            lookup_join(selected_keys, deduplicated, "content")
            if max_copy >= _COPIES_PER_TASK
            else selected_keys.join(deduplicated, "content")
        )


def shuffle_key(*salts: Column) -> Column:
    """Return a deterministic pseudorandom sort key based on ``doc_id``, or on the content hash if the id is null."""
    row_id = F.coalesce(F.col("doc_id").cast("string"), F.col("content").cast("string"))
    return F.xxhash64(*salts, row_id, "copy")

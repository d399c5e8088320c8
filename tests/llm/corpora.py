"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.session import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names of the temporary columns that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    *(
        "row_no",
        "root",
        "pivot",
        "band",
        "content",
        "copy",
        "count",
        "counts",
        "draw",
        "position",
        "spans",
        "start",
    ),
    *(
        "words",
        "weight",
        "vote",
        "host",
        "stratum",
        "verdict",
        "n",
        "_range",
        "_row",
        "_input_0",
        "odd.name`s",
    ),
)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame, padding short rows with nulls."""
    return create_local_df(
        spark, ([*row, None, None][:4] for row in rows), DOCUMENTS_SCHEMA
    ).repartition(partitions)


def with_conflicting_columns(docs: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with internal columns and ``output_columns``, plus a ``tags`` map column."""
    extra_cols = [
        F.lit("mine").alias(name) for name in (*INTERNAL_COLUMN_NAMES, *output_columns)
    ]
    return docs.select(
        "*", *extra_cols, F.create_map(F.lit("key"), F.lit(1)).alias("tags")
    )


def conflicting_columns_preserved(rows: Sequence) -> bool:
    """Return whether the pass-through columns added by ``with_conflicting_columns`` are unchanged."""
    return bool(rows) and all(
        row[name] == "mine" and row.tags == {"key": 1}
        for row in rows
        for name in INTERNAL_COLUMN_NAMES
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def random_words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> list[str]:
    """Generate ``num_words`` random words of 3 to 7 characters."""
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy of the word list with random substitutions, insertions and deletions."""
    edited = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return edited

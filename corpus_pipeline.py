"""From raw documents to training shards: language filter, near duplicates, benchmark passages, mixing, sharding.

    spark-submit corpus_pipeline.py DATA OUT

Every stage processes texts of any length without truncation, returns empty output for empty input, and passes extra
columns through regardless of their names. Only the last stage adds columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cartcast.llm.decontamination import drop_contaminated
from cartcast.llm.jaccard import drop_near_duplicates
from cartcast.llm.jobs import SHARDS, SOURCE_WEIGHTS
from cartcast.llm.languages import LanguageFilter
from cartcast.llm.mixing import WeightedMixture, assign_round_robin_weights
from cartcast.llm.sharding import interleave_into_shards
from cartcast.llm.shingles import JaccardSimilarity
from cartcast.session import build_session, resolve_output_dir
from cartcast.sources.files import fingerprint
from cartcast.sources.stored import StoredTable
from cartcast.sources.tables import read_table, get_table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language filter on the documents' ``lang`` labels and drop texts that match none of those languages.

    Null texts and texts without letters are dropped. Unlabelled rows are excluded from fitting but are still filtered;
    if no row is labelled, every text containing a letter is kept. Duplicate rows are either all kept or all dropped.
    """
    return LanguageFilter.fit(docs).keep_known(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest ID in each cluster.

    Null IDs sort last. Exactly one row is kept among duplicate rows or rows in a cluster that tie on ID.
    Null texts and texts without words never match and are all kept.
    """
    return drop_near_duplicates(docs, JaccardSimilarity(words=5, threshold=0.8))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Documents with null text or no words are kept, and such benchmark items never match. Matching uses text, not IDs.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, preserving the total word count. Each document appears zero to three times.

    A null source is treated as its own group. Null texts and texts without words are excluded, duplicate rows count as
    separate documents, and a seeded shuffle breaks ties.
    """
    return WeightedMixture(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    ).documents()


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign ``shard`` and ``slot`` to every row so that all shards have the same source mixture.

    Existing columns with those names are overwritten. All rows are kept, including null texts, and each duplicate row
    gets its own slot. A null source is treated as its own group, and a seeded shuffle breaks ties.
    """
    return interleave_into_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet under the stage name for the next stage to read.

    A rerun with the same output directory and unchanged inputs resumes after the last completed stage.
    """
    output_path = resolve_output_dir(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    input_fingerprint = fingerprint(
        spark, [get_table_path(sf_dir, table) for table in ("documents", "benchmark")]
    )
    for stage_name, stage_fn in STAGES:
        stage_table = StoredTable(spark, f"{output_path}/{stage_name}")
        docs = (
            stage_table.read()
            if stage_table.is_at(input_fingerprint)
            else stage_table.replace(stage_fn(spark, docs, sf_dir), input_fingerprint)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir", help="the folder to write to; on a cluster, in shared storage"
    )
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir, options.output_dir).groupBy(
        "shard"
    ).count().show()

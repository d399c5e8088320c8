"""Serving stages, from requests to the prediction and submission files. Logged scores replace classifier output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.defaults import BATCH_SIZE, INCUMBENT, SCORING_DATE, THRESHOLD
from cartcast.functions import id_lists
from cartcast.functions.measures import is_predicted_positive
from cartcast.models.encoding import FeatureEncoder
from cartcast.models.entities import EntityFeatures, with_scoring_date
from cartcast.operators import ranking
from cartcast.operators.joins import lookup_join
from cartcast.plans.inference.batches import in_batches
from cartcast.plans.inference.scoring import logged_candidates
from cartcast.session import checkpoint, resolve_output_dir
from cartcast.sources import prediction_files
from cartcast.sources.csv_files import read_lines
from cartcast.sources.dataset import Dataset
from cartcast.sources.tables import read_table, read_tables

__all__ = [
    "answered_requests",
    "batched_requests",
    "candidate_features",
    "confident_scores",
    "dated_requests",
    "encoded_candidates",
    "hard_predictions",
    "line_digits",
    "line_fields",
    "prediction_file",
    "prediction_text",
    "predictions_read_back",
    "requests_with_customers",
    "submission_file",
    "submission_text",
]


def batched_requests(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Assign each request to a batch."""
    return in_batches(read_table(spark, data_dir, "to_predict"), batch_size)


def dated_requests(
    spark: SparkSession, data_dir: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Add the scoring date to each request as the model's ``time_date`` input."""
    return with_scoring_date(read_table(spark, data_dir, "to_predict"), as_of)


def requests_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customer features to each request. Features are null for null or unknown customer IDs."""
    dataset = Dataset.open(spark, data_dir)
    return lookup_join(
        dataset.requests(), EntityFeatures.of(dataset).customers, "customer_id"
    )


def candidate_features(
    spark: SparkSession, data_dir: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Return the logged candidate pairs with their features, matching the training column order and types."""
    dataset = Dataset.open(spark, data_dir)
    return logged_candidates(dataset, EntityFeatures.of(dataset), as_of).select(
        *ranking.PAIR_KEYS, "features.*"
    )


def encoded_candidates(
    spark: SparkSession, data_dir: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Return the logged candidate pairs with numeric features from an encoder fitted on the train split."""
    dataset = Dataset.open(spark, data_dir)
    entities = EntityFeatures.of(dataset)
    encoder = FeatureEncoder.fit(
        checkpoint(entities.training_pairs(dataset.links(["train"])))
    )
    feature_cols = (
        F.col("encoded")[i].alias(name) for i, name in enumerate(encoder.names)
    )
    return encoder.encode(logged_candidates(dataset, entities, as_of)).select(
        *ranking.PAIR_KEYS, *feature_cols
    )


def confident_scores(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the logged scores at or above the threshold."""
    return ranking.filter_by_threshold(
        ranking.filter_valid_scores(read_table(spark, data_dir, "scored_pairs")),
        threshold,
    )


def hard_predictions(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the valid logged scores with a binary (0/1) ``prediction`` column."""
    scored_df = ranking.filter_valid_scores(read_table(spark, data_dir, "scored_pairs"))
    return scored_df.withColumn(
        "prediction", is_predicted_positive(F.col("score"), threshold).cast("int")
    )


def answered_requests(
    spark: SparkSession, data_dir: str, model_name: str = INCUMBENT
) -> DataFrame:
    """Join each request to its recommendation list, which has the top-ranked product last and may be empty."""
    requests_df, scored_df = read_tables(spark, data_dir, "to_predict", "scored_pairs")
    return ranking.join_lists_to_requests(
        requests_df, ranking.lists_from_logged_scores(scored_df, model_name)
    )


def prediction_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each request as a line of the prediction file."""
    return prediction_files.prediction_lines(answered_requests(spark, data_dir))


def submission_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with its recommendation list in the submission format."""
    return prediction_files.submission_rows(answered_requests(spark, data_dir))


def prediction_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the prediction file and return its lines, including the header."""
    lines_df = checkpoint(prediction_text(spark, data_dir))
    path = f"{resolve_output_dir(spark, output_dir)}/predictions"
    return read_lines(
        spark, prediction_files.write_predictions(lines_df, path, lines_df.count())
    )


def predictions_read_back(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the prediction file and return its parsed lines, excluding the header."""
    return prediction_files.parsed_lines(prediction_file(spark, data_dir, output_dir))


def submission_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the submission CSV and read it back."""
    submission_df = checkpoint(submission_text(spark, data_dir))
    path = f"{resolve_output_dir(spark, output_dir)}/submission"
    prediction_files.write_submission(submission_df, path, submission_df.count())
    return prediction_files.read_submission(spark, path)


def line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line of the ``prediction_lines`` table at its first comma into a customer ID and list text."""
    text = F.col("line_text")
    fields = (
        id_lists.parse_line_customer_id(text).alias("customer_id"),
        id_lists.extract_line_list_text(text).alias("list_text"),
    )
    return read_table(spark, data_dir, "prediction_lines").select("line_no", *fields)


def line_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the digit sequences that the export extracts from each line's list text."""
    return line_fields(spark, data_dir).select(
        "line_no",
        id_lists.extract_digit_sequences(F.col("list_text")).alias("digit_runs"),
    )

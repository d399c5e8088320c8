"""Convert any model's prediction text to the submission CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions import id_lists
from cartcast.session import checkpoint, resolve_output_dir
from cartcast.sources.csv_files import read_lines
from cartcast.sources.prediction_files import write_submission
from cartcast.sources.stored import publish_table
from cartcast.sources.tables import read_table


def export_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    predictions_path: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write the submission CSV from the ``prediction_lines`` table, or from the text at ``predictions_path``.

    Non-header lines that do not start with a customer id are quarantined. A rerun publishes a new
    version, which replaces the previous one once its line count has been verified.
    """
    lines = (
        read_lines(spark, predictions_path)
        if predictions_path
        else read_table(spark, data_dir, "prediction_lines")
    )
    output_root = resolve_output_dir(spark, output_dir)
    predictions = checkpoint(parse_prediction_lines(lines))
    publish_table(rejected_lines(lines), f"{output_root}/predictions_quarantine")
    write_submission(
        predictions,
        f"{output_root}/submission",
        predictions.count(),
        order="line_no",
        single_file=single_file,
    )
    return predictions


def parse_prediction_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a customer id and a product list.

    Every digit sequence after the first comma is taken as a product id, without cleaning or deduplication.
    """
    text = F.col("line_text")
    return lines.select(
        "line_no",
        id_lists.parse_line_customer_id(text).alias("customer_id"),
        id_lists.format_id_list(
            id_lists.extract_digit_sequences(id_lists.extract_line_list_text(text))
        ).alias("list_product_id"),
    ).filter(F.col("customer_id").isNotNull())


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the non-header lines that have no parseable customer id."""
    text = F.col("line_text")
    return lines.filter(
        id_lists.parse_line_customer_id(text).isNull()
        & ~id_lists.is_prediction_header(text)
    )

"""Build link files from the purchase log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.dates import purchase_date, week_cutoff
from cartcast.functions.id_lists import format_id_list
from cartcast.operators.ranking import drop_null_ids
from cartcast.session import checkpoint, resolve_output_dir
from cartcast.sources.csv_files import write_csv
from cartcast.sources.dataset import CSV_FILES
from cartcast.sources.stored import VersionedFolder
from cartcast.sources.tables import LINK_TABLES, read_table


def build_link_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write weekly train and validation link files from the purchase log, so a model can be retrained on any period.

    The last week is the validation split.
    """
    link_lists = checkpoint(weekly_lists(read_table(spark, data_dir, "purchases")))
    last_cutoff = link_lists.agg(F.max("time_date")).first()[0]
    link_lists = link_lists.withColumn(
        "split", F.when(F.col("time_date") == last_cutoff, "val").otherwise("train")
    )
    with VersionedFolder(
        spark, f"{resolve_output_dir(spark, output_dir)}/link_files"
    ).publish() as version_dir:
        for split, table in LINK_TABLES.items():
            write_csv(
                link_lists.filter(F.col("split") == split).drop("split"),
                f"{version_dir}/{CSV_FILES[table]}",
            )
    return link_lists


def weekly_lists(purchases: DataFrame) -> DataFrame:
    """Return each customer's distinct products for the seven days after each Monday cutoff, as a formatted id list.

    Sets are aggregated map-side, so a high-volume customer shuffles each product at most once per map task.
    """
    return (
        drop_null_ids(purchases.filter(F.col("time_date").isNotNull()))
        .groupBy(week_cutoff(purchase_date()).alias("cutoff"), "customer_id")
        .agg(
            format_id_list(F.sort_array(F.collect_set("product_id"))).alias(
                "list_product_id"
            )
        )
        .select(
            F.col("cutoff").cast("string").alias("time_date"),
            "customer_id",
            "list_product_id",
        )
    )

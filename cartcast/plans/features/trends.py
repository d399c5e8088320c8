"""Weekly sales trends per product."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartcast.functions.dates import purchase_date, week_end
from cartcast.session import checkpoint
from cartcast.sources.tables import read_tables


def product_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's weekly sales, buyers, momentum and rank, including weeks without sales."""
    return weekly_trend(*read_tables(spark, data_dir, "purchases", "products"))


def weekly_trend(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per catalogue product and week. Only the first aggregation scales with the purchase count."""
    purchase_count = F.col("purchases")
    weekly_sales = checkpoint(
        purchases.filter(F.col("time_date").isNotNull())
        .groupBy("product_id", week_end(purchase_date()).alias("week_end"))
        .agg(
            F.count("*").alias("purchases"),
            F.count_distinct("customer_id").alias("buyers"),
        )
        .join(products, "product_id", "left_semi")
    )
    weeks = weekly_sales.agg(
        F.sequence(F.min("week_end"), F.max("week_end"), F.expr("interval 7 days"))
    ).scalar()
    product_window = Window.partitionBy("product_id").orderBy("week_end")
    return (
        products.select("product_id", weeks.alias("weeks"))
        .select("product_id", F.explode("weeks").alias("week_end"))
        .join(weekly_sales, ["product_id", "week_end"], "left")
        .fillna(0, ["purchases", "buyers"])
        .withColumns(
            {
                "previous_purchases": F.lag(purchase_count).over(product_window),
                "purchases_4w": F.sum(purchase_count).over(
                    product_window.rowsBetween(-3, 0)
                ),
                "momentum": F.try_divide(
                    purchase_count, F.lag(purchase_count).over(product_window)
                ),
                "sales_rank": F.rank().over(
                    Window.partitionBy("week_end").orderBy(purchase_count.desc())
                ),
            }
        )
    )

"""Top-selling products over sliding windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.defaults import DEFAULT_TOP_K
from cartcast.functions.dates import purchase_date
from cartcast.operators.ranking import top_products
from cartcast.session import checkpoint, resolve_output_dir
from cartcast.sources.stored import StoredTable
from cartcast.streaming.running import (
    TriggerConfig,
    run_batches,
    read_or_empty,
    read_table_stream,
)


def stream_trending_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = 7,
    k: int = DEFAULT_TOP_K,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the top-selling products per sliding window (seven days by default), including late purchases.

    The state is one count per day and product. Each micro-batch re-ranks the windows containing an updated day.
    Counts never decrease, so the upserted ranks overwrite all previous ranks for those windows.
    """
    output_path = resolve_output_dir(spark, output_dir)
    daily_sales_table = StoredTable(
        spark, f"{output_path}/live_daily_sales", key=["day", "product_id"]
    )
    rankings_table = StoredTable(
        spark, f"{output_path}/live_trending", key=["window_end", "rank"]
    )
    window_end_col = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias(
        "window_end"
    )

    def update_rankings(batch_df: DataFrame, batch_id: str) -> None:
        batch_df = checkpoint(batch_df)
        daily_sales_table.add(batch_df, batch_id)
        window_sales_df = (
            daily_sales_table.read()
            .select(window_end_col, "product_id", "count")
            .join(
                batch_df.select("day").distinct().select(window_end_col).distinct(),
                "window_end",
                "left_semi",
            )
            .groupBy("window_end", "product_id")
            .agg(F.sum("count").alias("purchases"))
        )
        ranked_df = top_products(window_sales_df, ["window_end"], ["purchases"], k)
        rankings_table.add(
            ranked_df.select("window_end", "rank", "product_id", "purchases"), batch_id
        )

    stream_df = read_table_stream(
        spark, data_dir, "purchases", output_path, pace
    ).dropna(subset=["time_date", "product_id"])
    run_batches(
        stream_df.groupBy(purchase_date().alias("day"), "product_id").count(),
        update_rankings,
        rankings_table,
        pace,
    )
    return read_or_empty(
        rankings_table, "window_end date, rank int, product_id bigint, purchases bigint"
    )

"""Customer and product features from the purchase log. The basic aggregates work in both batch and streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.prices import non_nan_price, positive_price, sum_or_zero
from cartcast.operators.ordering import lower_median

# Minimum purchase count for each history band, in descending order.
HISTORY_BANDS = {"heavy": 100, "regular": 10, "light": 1}

# Maps each per-category purchase count feature to the product attribute that defines the category.
CATEGORY_HISTORY_COLUMNS = {
    "family_purchases": "product_family",
    "department_purchases": "department",
}


def customer_aggregates() -> list[Column]:
    """Return the recency, frequency and spend aggregates for a group of purchases."""
    return [
        F.max("time_date").alias("last_purchase_date"),
        F.min("time_date").alias("first_purchase_date"),
        F.count("*").alias("total_purchases"),
        sum_or_zero(non_nan_price()).alias("total_spent"),
    ]


def merge_customer_aggregates() -> dict[str, Column]:
    """Return the expressions that merge partial ``customer_aggregates`` rows into one."""
    return {
        "last_purchase_date": F.max("last_purchase_date"),
        "first_purchase_date": F.min("first_purchase_date"),
        "total_purchases": F.sum("total_purchases"),
        "total_spent": F.sum("total_spent"),
    }


def customer_features(purchases: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Aggregate purchases to one row per customer, including any aliased aggregates in ``extra``."""
    return aggregate_by_key(purchases, "customer_id", *customer_aggregates(), *extra)


def product_features(purchases: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Compute each sold product's mean price, sample standard deviation, row count and any ``extra`` aggregates."""
    return aggregate_by_key(
        purchases,
        "product_id",
        F.avg(non_nan_price()).alias("average_price"),
        _zero_negligible_stddev(
            F.stddev_samp(non_nan_price()), F.avg(non_nan_price())
        ).alias("price_std"),
        F.count("*").alias("popularity"),
        *extra,
    )


def aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key``, excluding rows with a null key."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggregates)


def join_features(entities: DataFrame, features: DataFrame, key: str) -> DataFrame:
    """Left join features onto entities. Entities without purchases get null features rather than 0."""
    conflicts = (set(entities.columns) & set(features.columns)) - {key}
    if conflicts:
        raise ValueError(
            f"The features {sorted(conflicts)} are also attributes; rename one of them"
        )
    return entities.join(features, key, "left")


def median_prices(purchases: DataFrame, key: str) -> DataFrame:
    """Compute the lower median price paid per customer or product, with the price count as ``observations``."""
    prices = purchases.filter(F.col(key).isNotNull()).select(
        key, positive_price().alias("paid")
    )
    return lower_median(prices, [key], "paid", "usual_price")


def category_totals(
    purchases: DataFrame, products: DataFrame, by: Sequence[str], amount_col: str
) -> DataFrame:
    """Sum ``amount_col`` per group by family and by department, as two maps bounded by the catalogue size."""
    attributes = list(CATEGORY_HISTORY_COLUMNS.values())
    entries = {
        name: F.when(F.col("attribute") == name, F.struct("level", "total"))
        for name in attributes
    }
    return (
        purchases.join(products.select("product_id", *attributes), "product_id")
        .unpivot([*by, amount_col], attributes, "attribute", "level")
        .filter(F.col("level").isNotNull())
        .groupBy(*by, "attribute", "level")
        .agg(F.sum(amount_col).alias("total"))
        .groupBy(*by)
        .agg(
            *(
                F.map_from_entries(F.collect_list(entry)).alias(f"by_{name}")
                for name, entry in entries.items()
            )
        )
    )


def category_history() -> dict[str, Column]:
    """Return expressions that look up the product's family and department in the row's ``category_totals`` maps."""
    return {
        feature: F.when(
            F.col(name).isNotNull(),
            F.zeroifnull(F.try_element_at(f"by_{name}", F.col(name))),
        )
        for feature, name in CATEGORY_HISTORY_COLUMNS.items()
    }


def history_band(purchase_count: Column) -> Column:
    """Bucket a nullable purchase count into ``none``, ``light``, ``regular`` or ``heavy``."""
    bands = (
        F.when(purchase_count >= min_count, name)
        for name, min_count in HISTORY_BANDS.items()
    )
    return F.coalesce(*bands, F.lit("none"))


def price_moments() -> list[Column]:
    """Return partial aggregates that can be merged across groups of purchases to derive the product features.

    ``scatter`` is the sum of squared deviations from the mean. Unlike a raw sum of squares, it avoids
    catastrophic cancellation when prices are large and their variance is small.
    """
    price = non_nan_price()
    return [
        F.count("*").alias("popularity"),
        F.count(price).alias("priced"),
        F.avg(price).alias("average_price"),
        (F.var_pop(price) * F.count(price)).alias("scatter"),
    ]


def pool_price_moments(
    partial_moments: DataFrame, key: str, *extra: Column
) -> DataFrame:
    """Merge partial ``price_moments`` into one row per key. Expects only a few input rows per key."""
    price_count = F.col("priced")
    mean = F.col("average_price")
    key_window = Window.partitionBy(key)
    pooled_mean = F.try_divide(
        F.sum(price_count * mean).over(key_window), F.sum(price_count).over(key_window)
    )
    return (
        partial_moments.withColumn("pooled", pooled_mean)
        .groupBy(key)
        .agg(
            F.sum("popularity").alias("popularity"),
            F.sum(price_count).alias("priced"),
            F.max("pooled").alias("average_price"),
            F.sum(F.col("scatter") + price_count * (mean - F.col("pooled")) ** 2).alias(
                "scatter"
            ),
            *extra,
        )
    )


def price_std() -> Column:
    """Derive the sample standard deviation from ``price_moments``; null for fewer than two prices."""
    stddev = F.when(
        F.col("priced") > 1, F.sqrt(F.try_divide("scatter", F.col("priced") - 1))
    )
    return _zero_negligible_stddev(stddev, F.col("average_price")).alias("price_std")


def _zero_negligible_stddev(stddev: Column, mean: Column) -> Column:
    """Zero the rounding error from merging partial means of equal prices. It varies by run, and trees would split on it."""
    return F.when(stddev < 1e-12 * F.abs(mean), 0.0).otherwise(stddev)

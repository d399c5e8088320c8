"""Point-in-time feature jobs, which use only the data available at a cutoff."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.defaults import SCORING_DATE, VALIDATION_CUTOFF
from cartcast.functions.dates import purchased_on_or_before, purchase_date
from cartcast.operators import features, point_in_time
from cartcast.operators.joins import lookup_join, make_key_prefilter
from cartcast.operators.links import with_cutoff
from cartcast.operators.ranking import PAIR_KEYS, drop_null_ids
from cartcast.session import checkpoint
from cartcast.sources.tables import read_links, read_table, read_tables


def point_in_time_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled customer's recency, frequency and spend as of the label's cutoff."""
    spine = (
        with_cutoff(read_links(spark, data_dir))
        .select("cutoff", "customer_id")
        .dropna()
        .distinct()
    )
    purchases = read_table(spark, data_dir, "purchases")
    return point_in_time.customer_features_as_of(
        spine, purchases, point_in_time.distinct_cutoffs(spine)
    )


def point_in_time_product_features(
    spark: SparkSession, data_dir: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Compute each product's price and popularity as of each label cutoff and the scoring date."""
    cutoffs = {
        as_of,
        *point_in_time.distinct_cutoffs(with_cutoff(read_links(spark, data_dir))),
    }
    return point_in_time.product_features_as_of(
        *read_tables(spark, data_dir, "products", "purchases"), sorted(cutoffs)
    )


def pair_history_features(
    spark: SparkSession, data_dir: str, as_of: date = VALIDATION_CUTOFF
) -> DataFrame:
    """For each scored pair, count the customer's prior purchases of the product, its family and its department."""
    scored, purchases, products = read_tables(
        spark, data_dir, "scored_pairs", "purchases", "products"
    )
    return pair_history(
        drop_null_ids(scored).select(*PAIR_KEYS).distinct(), purchases, products, as_of
    )


def pair_history(
    candidates: DataFrame, purchases: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Return the candidate pairs with purchase history features up to and including ``as_of``."""
    pair_counts = checkpoint(
        drop_null_ids(purchases.filter(purchased_on_or_before(as_of)))
        .transform(make_key_prefilter(candidates, "customer_id"))
        .groupBy(*PAIR_KEYS)
        .agg(F.count("*").alias("times"), F.max(purchase_date()).alias("last_day"))
    )
    catalogue = products.select(
        "product_id", *features.CATEGORY_HISTORY_COLUMNS.values()
    )
    totals = features.category_totals(pair_counts, catalogue, ["customer_id"], "times")
    pairs = lookup_join(
        lookup_join(
            candidates.join(pair_counts, [*PAIR_KEYS], "left"), totals, "customer_id"
        ),
        catalogue,
        "product_id",
    )
    return pairs.select(
        *PAIR_KEYS,
        F.zeroifnull("times").alias("times_bought"),
        F.datediff(F.lit(as_of), "last_day").alias("days_since_bought"),
        *(count.alias(name) for name, count in features.category_history().items()),
    )

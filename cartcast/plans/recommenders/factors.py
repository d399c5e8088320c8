"""Personalised recommendations from latent factors (implicit-feedback ALS; Hu, Koren and Volinsky, 2008)."""

import math
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.defaults import DEFAULT_TOP_K, SEED, VALIDATION_CUTOFF
from cartcast.functions.dates import purchased_on_or_before, purchase_date
from cartcast.functions.id_lists import id_array_literal
from cartcast.operators import ranking
from cartcast.operators.arrays import to_matrix
from cartcast.operators.catalogue_search import CatalogueSearch
from cartcast.operators.joins import lookup_join
from cartcast.operators.ordering import with_row_number
from cartcast.operators.product_index import ProductIndex
from cartcast.plans.recommenders.holdout import with_hits
from cartcast.session import checkpoint, resolve_output_dir
from cartcast.sources.stored import publish_table
from cartcast.sources.tables import read_tables

# Factors are quantised to multiples of this value so that dot products are exact and identical products tie exactly.
_RESOLUTION = 2.0**-20

_LINKS_PER_CUSTOMER_BLOCK = 5_000_000
_LINKS_PER_PRODUCT_BLOCK = 20_000_000
_DEFAULT_PRODUCT_BLOCKS = 4


@dataclass(frozen=True)
class FactorisationParams:
    """ALS hyperparameters. A purchase's weight halves every ``half_life_days``."""

    factors: int = 16
    iterations: int = 5
    confidence: float = 10.0
    regularisation: float = 0.2
    half_life_days: float = 45.0
    seed: int = SEED


def recommend_by_factors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = VALIDATION_CUTOFF,
    k: int = DEFAULT_TOP_K,
    settings: FactorisationParams = FactorisationParams(),
) -> DataFrame:
    """Fit ALS on the purchase log, save the factors and recommend from them; cold-start customers get bestsellers.

    ``hit`` and ``bestseller_hit`` evaluate the lists against the validation links, which are not used for training.
    """
    purchases, products, requests, validation_links = read_tables(
        spark, data_dir, "purchases", "products", "to_predict", "validation_links"
    )
    output_path = resolve_output_dir(spark, output_dir)
    time_decay = F.pow(
        F.lit(0.5), F.datediff(F.lit(as_of), purchase_date()) / settings.half_life_days
    )
    links = checkpoint(
        ranking.drop_null_ids(purchases.filter(purchased_on_or_before(as_of)))
        .groupBy(*ranking.PAIR_KEYS)
        .agg(
            F.count("*").alias("units"),
            F.log1p(F.sum(time_decay)).cast("float").alias("strength"),
        )
        .join(products, "product_id", "left_semi")
    )
    sales = links.groupBy("product_id").agg(F.sum("units").alias("sales"))
    bestsellers = ranking.bestsellers(sales, sales, k)

    customer_factors, product_factors = fit_factors(links, settings)
    customer_factors = publish_table(
        customer_factors, f"{output_path}/customer_factors"
    )
    product_factors = publish_table(product_factors, f"{output_path}/product_factors")

    requested = ranking.requested_customers(requests)
    ranked = CatalogueSearch(product_factors, _make_dot_product_scorer).best(
        customer_factors.join(requested, "customer_id"), k
    )
    lists = requested.join(
        ranking.collect_customer_lists(ranked), "customer_id", "left"
    ).select(
        "customer_id",
        F.col("product_ids").isNotNull().alias("personal"),
        F.coalesce("product_ids", id_array_literal(bestsellers[::-1])).alias(
            "product_ids"
        ),
    )
    return ranking.join_lists_to_requests(
        requests, with_hits(checkpoint(lists), validation_links, bestsellers)
    )


def fit_factors(
    links: DataFrame, settings: FactorisationParams = FactorisationParams()
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS on distinct pairs with a positive ``strength``, and return the customer and product ``factors``.

    MLlib requires 32-bit ids, so customers and products are indexed first. It seeds each block separately, so the
    block counts depend only on the number of links, not on the cluster, to keep results reproducible.
    """
    num_links = links.count()
    if num_links == 0:
        empty_factors = F.array().cast("array<double>").alias("factors")
        return links.select("customer_id", empty_factors), links.select(
            "product_id", empty_factors
        )
    product_index = ProductIndex.of(links.select("product_id").distinct()).table
    customer_index, _ = with_row_number(
        links.select("customer_id").distinct(), ["customer_id"], "number"
    )
    customer_blocks, product_blocks = choose_block_counts(num_links)
    model = ALS(
        userCol="number",
        itemCol="slot",
        ratingCol="strength",
        implicitPrefs=True,
        rank=settings.factors,
        maxIter=settings.iterations,
        alpha=settings.confidence,
        regParam=settings.regularisation,
        seed=settings.seed,
        numUserBlocks=customer_blocks,
        numItemBlocks=product_blocks,
    ).fit(
        checkpoint(
            lookup_join(links, customer_index, "customer_id").join(
                product_index, "product_id"
            )
        )
    )

    factors = F.transform(
        "features", lambda value: F.rint(value / _RESOLUTION) * _RESOLUTION
    ).alias("factors")
    return (
        customer_index.join(model.userFactors, F.col("number") == F.col("id")).select(
            "customer_id", factors
        ),
        product_index.join(model.itemFactors, F.col("slot") == F.col("id")).select(
            "product_id", factors
        ),
    )


def choose_block_counts(num_links: int) -> tuple[int, int]:
    """Return the number of ALS customer blocks and product blocks.

    Every iteration shuffles a customer's factors to each block that holds one of their products, so the product block
    count stays low until a block would exceed task memory. Only the customer block count affects random
    initialisation, because ALS starts from the customer factors.
    """
    customer_blocks = math.ceil(
        max(num_links / _LINKS_PER_CUSTOMER_BLOCK, math.sqrt(num_links / 25_000))
    )
    product_blocks = max(
        _DEFAULT_PRODUCT_BLOCKS, math.ceil(num_links / _LINKS_PER_PRODUCT_BLOCK)
    )
    return customer_blocks, min(customer_blocks, product_blocks)


def _make_dot_product_scorer(products: pa.Table):
    product_factors = to_matrix(products["factors"]).T
    return lambda customers: to_matrix(customers["factors"]) @ product_factors

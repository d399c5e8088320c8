"""Personalised PageRank on the customer-product graph."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartcast.operators import ranking
from cartcast.operators.joins import broadcast_if_small, lookup_join
from cartcast.session import checkpoint, get_parallelism
from cartcast.sources.tables import read_tables

# Customers with more edges than this are hubs. Their edges are salted into buckets of about this size to limit skew.
EDGES_PER_PIECE = 50_000


def random_walk_product_rank(
    spark: SparkSession, data_dir: str, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score each product by its probability ``mass`` in a random walk that restarts at the requested customers."""
    return random_walk(
        *read_tables(spark, data_dir, "purchases", "to_predict"), steps, damping
    )


def random_walk(
    purchases: DataFrame, requests: DataFrame, steps: int, damping: float
) -> DataFrame:
    """Return one row per purchased product, with its distinct ``buyers`` and its ``mass`` after ``steps`` steps.

    At each step, every node distributes a ``damping`` fraction of its mass evenly among its neighbours, and the rest
    restarts at the seeds. The graph is bipartite, so product masses depend only on those from two steps earlier, and
    each iteration advances two steps. Edges are partitioned once; after that, only one row per product and hub is
    shuffled and checkpointed.
    """
    if steps < 1:
        raise ValueError("A walk takes at least one step")
    links = checkpoint(
        ranking.drop_null_ids(purchases).select(*ranking.PAIR_KEYS).distinct()
    )
    seeds = ranking.requested_customers(requests).withColumn("is_seed", F.lit(1))
    degrees = links.groupBy("customer_id").agg(F.count("*").alias("degree"))
    customers = broadcast_if_small(degrees.join(seeds, "customer_id", "left"))
    is_hub = F.col("degree") > EDGES_PER_PIECE
    seed_count, hub_count = customers.agg(
        F.count("is_seed"), F.count_if(is_hub)
    ).first()
    initial_mass = F.zeroifnull("is_seed") / max(seed_count, 1)
    restart_mass = (1 - damping) * initial_mass

    def propagate_to_products(edge_rows: DataFrame, customer_mass: Column) -> DataFrame:
        contributions = edge_rows.select(
            "product_id", (damping * customer_mass / F.col("degree")).alias("passed")
        )
        return contributions.groupBy("product_id").agg(
            F.count("*").alias("buyers"), F.sum("passed").alias("mass")
        )

    def propagate_two_steps(products: DataFrame) -> DataFrame:
        edges_with_mass = edges.join(broadcast_if_small(products), "product_id")
        incoming_mass = F.sum(damping * F.col("mass") / F.col("buyers"))
        customer_mass = incoming_mass.over(Window.partitionBy("customer_id", "piece"))
        if hub_count:
            hubs = (
                edges_with_mass.filter(is_hub)
                .groupBy("customer_id")
                .agg(incoming_mass.alias("at_hub"))
            )
            edges_with_mass = lookup_join(
                edges_with_mass, broadcast_if_small(hubs), "customer_id"
            )
            customer_mass = F.coalesce("at_hub", customer_mass)
        return propagate_to_products(edges_with_mass, customer_mass + restart_mass)

    edges = (
        lookup_join(links, customers, "customer_id")
        .withColumn(
            "piece",
            F.pmod(F.xxhash64("product_id"), F.ceil(F.col("degree") / EDGES_PER_PIECE)),
        )
        .repartition(get_parallelism(purchases.sparkSession), "customer_id", "piece")
        .sortWithinPartitions("customer_id", "piece")
        .persist()
    )
    try:
        product_masses = propagate_to_products(
            edges, initial_mass if steps % 2 else restart_mass
        )
        for _ in range((steps - 1) // 2):
            product_masses = propagate_two_steps(product_masses)
        return checkpoint(product_masses)
    finally:
        edges.unpersist()

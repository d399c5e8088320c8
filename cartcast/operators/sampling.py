"""Negative sampling. Each draw hashes the seed and the row's content, so results are deterministic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.defaults import SEED
from cartcast.operators.links import distinct_links, explode_observed_links
from cartcast.operators.product_index import ProductIndex


def draw_negatives(
    counted_rows: DataFrame, products: DataFrame, seed: int = SEED
) -> DataFrame:
    """Sample a uniform ``product_id`` per positive from ``deduplicate_with_counts``; it may be a real link."""
    index = ProductIndex.of(products)
    slot = F.pmod(F.xxhash64(F.lit(seed), "link_key"), F.lit(max(index.size, 1))).cast(
        "int"
    )
    catalogue = index.table.withColumnRenamed("slot", "_slot")
    return (
        explode_observed_links(counted_rows)
        .withColumn("_slot", slot)
        .join(catalogue, "_slot", "left")
        .drop("_slot")
    )


def build_labelled_pairs(
    counted_rows: DataFrame, products: DataFrame, seed: int = SEED
) -> DataFrame:
    """Build balanced pairs from ``deduplicate_with_counts``: each positive (label 1) and its negative (label 0).

    ``pair_key`` identifies a pair for deterministic shuffling. The keys of a positive and its sampled negative
    differ only in the least significant bit.
    """
    stacked_pairs = F.stack(
        F.lit(2), F.lit(1), "listed_product_id", F.lit(0), "_drawn"
    ).alias("label", "product_id")
    return (
        draw_negatives(counted_rows, products, seed)
        .withColumnRenamed("product_id", "_drawn")
        .select("*", stacked_pairs)
        .withColumn("pair_key", F.shiftleft("link_key", 1).bitwiseOR(F.col("label")))
        .drop("list_pos", "link_key", "_drawn")
    )


def sample_pairs(pairs: DataFrame, fraction: float) -> DataFrame:
    """Sample about ``fraction`` of the pairs by ``pair_key``, keeping each positive with its negative."""
    return pairs.filter(F.shiftrightunsigned("pair_key", 11) < round(fraction * 2**53))


def sample_unlinked_products(
    links: DataFrame, products: DataFrame, seed: int = SEED
) -> DataFrame:
    """Sample as many distinct unlinked catalogue products as there are linked ones, per split and customer.

    Most customers use rejection sampling: draw about twice the required number, then drop duplicates and real
    links. If too few remain, fall back to shuffling all eligible products and taking the first ones. Both methods
    are uniform over the eligible products, and array sizes stay within a constant factor of the catalogue size.
    """
    index = ProductIndex.of(products)
    catalogue_size = F.lit(max(index.size, 1))
    linked = F.col("linked")
    sample_size = F.col("wanted")

    def seeded_hash(*cols: Column) -> Column:
        return F.xxhash64(F.lit(seed), "split", "customer_id", *cols)

    draws = F.transform(
        F.sequence(F.lit(0), 2 * sample_size + 8),
        lambda i: F.pmod(seeded_hash(i), catalogue_size).cast("int"),
    )
    eligible = F.array_except(F.sequence(F.lit(0), catalogue_size - 1), linked)
    keyed_slots = F.transform(
        eligible,
        lambda slot: F.struct(seeded_hash(F.lit("shuffle"), slot), slot.alias("slot")),
    )
    candidates = F.when(F.size("hits") >= sample_size, F.col("hits")).otherwise(
        F.sort_array(keyed_slots)["slot"]
    )
    return (
        distinct_links(links, "split")
        .join(index.table, "product_id", "left")
        .groupBy("split", "customer_id")
        .agg(
            F.collect_list("slot").alias("linked"),
            F.least(F.count("*"), index.size - F.count("slot"))
            .cast("int")
            .alias("wanted"),
        )
        .withColumn("hits", F.array_except(draws, linked))
        .select(
            "split",
            "customer_id",
            F.posexplode(F.slice(candidates, 1, sample_size)).alias("at", "slot"),
        )
        .join(index.table, "slot")
        .select(
            "split", "customer_id", (F.col("at") + 1).alias("draw_no"), "product_id"
        )
    )

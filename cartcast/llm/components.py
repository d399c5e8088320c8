"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.operators.joins import lookup_join
from cartcast.session import checkpoint


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges from ``row_no`` to a smaller ``root``, map each node to the minimum node of its component.

    The minimum node itself has no output row. Neighbours are only aggregated and joined, never collected into arrays,
    so node degree is unbounded. Long chains converge in a logarithmic number of iterations.
    """
    edges_df = checkpoint(edges_df.select("row_no", "root").distinct())
    while not _is_star_forest(edges_df):
        edges_df = checkpoint(_small_star(_large_star(edges_df)).distinct())
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node with an outgoing edge has no other edges."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "row_no")).alias("points", "node")
    )
    flagged_df = endpoints_df.groupBy("node").agg(
        ((F.max("points") == 1) & (F.count("*") > 1)).alias("busy")
    )
    return flagged_df.filter("busy").count() == 0


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("row_no").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        edges_df, _min_neighbours(edges_df).withColumnRenamed("row_no", "root"), "root"
    )
    return joined_df.select("row_no", F.coalesce("least", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    src = F.when(F.col("root") == F.col("least"), F.col("row_no")).otherwise(
        F.col("root")
    )
    return lookup_join(edges_df, _min_neighbours(edges_df), "row_no").select(
        src.alias("row_no"), F.col("least").alias("root")
    )

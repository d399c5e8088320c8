"""Foreign key checks for null, unknown and skewed ids in the tables that reference customers and products."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.prices import sum_or_zero
from cartcast.operators.links import explode_listed_products
from cartcast.session import create_local_df
from cartcast.sources.tables import LINK_TABLES, read_table, read_tables


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and unknown ids of each input, and find its most frequent id, which could skew joins."""
    customers, products, purchases, requests = read_tables(
        spark, data_dir, "customers", "products", "purchases", "to_predict"
    )
    references = {
        ("purchases", "customer"): purchases,
        ("purchases", "product"): purchases,
    }
    references["to_predict", "customer"] = requests
    for table_name in LINK_TABLES.values():
        links = read_table(spark, data_dir, table_name)
        references |= {
            (table_name, "customer"): links,
            (table_name, "product"): explode_listed_products(links),
        }
    return id_usage(references, {"customer": customers, "product": products})


def id_usage(
    references: Mapping[tuple[str, str], DataFrame],
    entity_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Return id statistics per ``(source table, entity)`` in ``references``. Each input needs ``<entity>_id``."""

    def select_ids(df: DataFrame, entity: str) -> DataFrame:
        return df.select(
            F.lit(entity).alias("entity"), F.col(f"{entity}_id").alias("id")
        )

    known_ids = reduce(
        DataFrame.unionByName,
        (select_ids(df, entity) for entity, df in entity_tables.items()),
    )
    # Add a zero-count placeholder row per source so that an empty source reports zeros instead of no row.
    schema = "source_table string, entity string, id long, n int"
    id_dfs = [
        create_local_df(
            known_ids.sparkSession, [(*key, None, 0) for key in references], schema
        )
    ]
    for (source, entity), df in references.items():
        id_dfs.append(
            select_ids(df, entity).withColumns(
                {"source_table": F.lit(source), "n": F.lit(1)}
            )
        )

    ref_count = F.col("n")
    has_id = F.col("id").isNotNull()
    is_unknown = has_id & F.col("is_known").isNull()
    most_frequent = F.min(F.when(has_id, F.struct((-ref_count).alias("fewer"), "id")))
    return (
        reduce(DataFrame.unionByName, id_dfs)
        .groupBy("source_table", "entity", "id")
        .agg(F.sum(ref_count).alias("n"))
        .join(known_ids.withColumn("is_known", F.lit(True)), ["entity", "id"], "left")
        .groupBy("source_table", "entity")
        .agg(
            F.sum(ref_count).alias("refs"),
            sum_or_zero(F.when(~has_id, ref_count)).alias("null_refs"),
            sum_or_zero(F.when(is_unknown, ref_count)).alias("unknown_refs"),
            F.count_if(is_unknown).alias("unknown_ids"),
            most_frequent["id"].alias("top_id"),
            F.zeroifnull(-most_frequent["fewer"]).alias("top_refs"),
        )
    )

"""Validate a prediction file against the requests and the catalogue."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.defaults import DEFAULT_TOP_K
from cartcast.operators.joins import lookup_join
from cartcast.operators.ordering import with_row_number_in_group
from cartcast.session import checkpoint, create_local_df
from cartcast.sources.prediction_files import parsed_lines
from cartcast.sources.tables import read_tables

CHECKS = (
    "malformed",
    "too_long",
    "repeated_product",
    "unknown_product",
    "unrequested",
    "surplus",
    "unanswered",
)


def check_predictions(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Count the failures of each check on a prediction file, and report the first failing line or request."""
    failures = failed_checks(
        *read_tables(spark, data_dir, "prediction_lines", "to_predict", "products"), k
    )
    counts = failures.groupBy("check_name").agg(
        F.count("*").alias("failures"), F.min("at").alias("first_at")
    )
    checks = create_local_df(spark, [[name] for name in CHECKS], "check_name string")
    return checks.join(counts, "check_name", "left").fillna({"failures": 0})


def failed_checks(
    lines: DataFrame, requests: DataFrame, products: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return one row per failure: ``check_name`` and ``at``, the line number (request position if ``unanswered``)."""
    parsed = checkpoint(parsed_lines(lines).withColumnRenamed("line_no", "at"))
    product_ids = F.col("product_ids")
    is_valid = F.col("customer_id").isNotNull() & product_ids.isNotNull()
    valid = parsed.filter(is_valid)
    unknown = valid.select("at", F.explode(product_ids).alias("product_id")).join(
        products, "product_id", "left_anti"
    )
    failures = [
        _explode_failures(
            parsed,
            malformed=~is_valid,
            too_long=is_valid & (F.size(product_ids) > k),
            repeated_product=is_valid
            & (F.size(F.array_distinct(product_ids)) < F.size(product_ids)),
        ),
        _explode_failures(unknown.select("at").distinct(), unknown_product=F.lit(True)),
        *_unmatched_lines_and_requests(valid, requests),
    ]
    return reduce(DataFrame.unionByName, failures)


def _unmatched_lines_and_requests(
    valid_lines: DataFrame, requests: DataFrame
) -> list[DataFrame]:
    """Match each customer's n-th line to their n-th request, and return failures for the unmatched rows."""
    is_line = F.col("is_line")
    counterpart_count = F.col("partners")
    lines_and_requests = valid_lines.select(
        "customer_id", "at", F.lit(True).alias("is_line")
    ).union(requests.select("customer_id", "request_pos", F.lit(False)))
    count_mismatches = (
        lines_and_requests.groupBy("customer_id")
        .agg(F.count_if(is_line).alias("lines"), F.count_if(~is_line).alias("requests"))
        .filter(F.col("lines") != F.col("requests"))
    )
    candidates = lookup_join(
        lines_and_requests, count_mismatches, "customer_id"
    ).withColumn(
        "partners", F.when(is_line, F.col("requests")).otherwise(F.col("lines"))
    )
    numbered = with_row_number_in_group(
        candidates.filter(counterpart_count > 0),
        ["customer_id", "is_line"],
        ["at"],
        "earlier",
    )
    return [
        _explode_failures(
            candidates.filter(counterpart_count == 0),
            unrequested=is_line,
            unanswered=~is_line,
        ),
        _explode_failures(
            numbered.filter(F.col("earlier") >= counterpart_count),
            surplus=is_line,
            unanswered=~is_line,
        ),
    ]


def _explode_failures(df: DataFrame, **conditions: Column) -> DataFrame:
    check_names = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
    return df.select(F.explode(check_names).alias("check_name"), "at")

"""Customer segmentation by recency, frequency and monetary value (RFM): quantile scores and k-means clusters."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.defaults import SCORING_DATE, SEED
from cartcast.functions.dates import purchased_on_or_before, purchase_date
from cartcast.functions.prices import finite_price, positive_price, sum_or_zero
from cartcast.operators.features import aggregate_by_key
from cartcast.operators.ordering import with_running_totals
from cartcast.session import checkpoint, resolve_output_dir
from cartcast.sources.stored import VersionedFolder
from cartcast.sources.tables import read_table

RFM_GRADES = 5

# Sum spend as a decimal so that customers who paid the same amount tie exactly.
_MONEY_TYPE = "decimal(38, 6)"


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and spend, by exact rank among all buyers."""
    return rfm_scores(read_table(spark, data_dir, "purchases"))


def rfm_scores(purchases: DataFrame, num_buckets: int = RFM_GRADES) -> DataFrame:
    """Return RFM scores for each buyer with a dated purchase. Tied values get the same score.

    Only the lower bound of each bucket is collected from the ranking, which avoids joining ranks back to the buyers.
    """
    buyers = checkpoint(
        aggregate_by_key(
            purchases.filter(F.col("time_date").isNotNull()),
            "customer_id",
            F.max(purchase_date()).alias("last_day"),
            F.count("*").alias("total_purchases"),
            sum_or_zero(finite_price().cast(_MONEY_TYPE)).alias("total_spent"),
        )
    )
    metrics = {
        "recency_score": F.unix_date("last_day").cast(_MONEY_TYPE),
        "frequency_score": F.col("total_purchases").cast(_MONEY_TYPE),
        "monetary_score": F.col("total_spent"),
    }
    metric_values = buyers.withColumns(metrics).unpivot(
        [], [*metrics], "measure", "value"
    )
    ranked = with_running_totals(
        metric_values.groupBy("measure", "value").count(),
        ["measure"],
        ["value"],
        ["count"],
    )
    bucket = F.expr(f"1 + {num_buckets} * count_before div count_total").alias("grade")
    lower_bounds = (
        ranked.groupBy("measure", bucket).agg(F.min("value").alias("lowest")).collect()
    )

    scores = {name: F.lit(1) for name in metrics}
    for name, score, lower_bound in sorted(lower_bounds):
        scores[name] = F.when(
            metrics[name] >= F.lit(lower_bound).cast(_MONEY_TYPE), score
        ).otherwise(scores[name])
    return buyers.withColumns(scores).withColumn(
        "total_spent", F.col("total_spent").cast("double")
    )


def cluster_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = SCORING_DATE,
    segments: int = 8,
    seed: int = SEED,
) -> DataFrame:
    """Cluster buyers into segments with k-means on their standardised recency, frequency and spend.

    The fitted scaler and cluster centres are saved as an MLlib pipeline at ``segment_model``.
    """
    feature_exprs = {
        "recency": F.datediff(F.lit(as_of), F.max(purchase_date())),
        "log_purchases": F.log1p(F.count("*")),
        "log_spent": F.log1p(sum_or_zero(positive_price())),
    }
    purchases = read_table(spark, data_dir, "purchases").filter(
        purchased_on_or_before(as_of)
    )
    buyers = aggregate_by_key(
        purchases,
        "customer_id",
        *(expr.alias(name) for name, expr in feature_exprs.items()),
    )
    buyers = checkpoint(buyers.sortWithinPartitions("customer_id"))
    if buyers.isEmpty():
        return buyers.withColumn("segment", F.lit(0))
    stages = [
        VectorAssembler(inputCols=[*feature_exprs], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="scaled", withMean=True),
        KMeans(
            featuresCol="scaled",
            predictionCol="segment",
            k=segments,
            seed=seed,
            maxIter=50,
            tol=0.005,
        ),
    ]
    model = Pipeline(stages=stages).fit(buyers)
    with VersionedFolder(
        spark, f"{resolve_output_dir(spark, output_dir)}/segment_model"
    ).publish() as version_dir:
        model.save(version_dir)
    return model.transform(buyers).select(*buyers.columns, "segment")

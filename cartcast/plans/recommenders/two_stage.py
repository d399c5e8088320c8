"""Candidate generation followed by ranking, which allows pair features that are too costly for the full catalogue."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.defaults import DEFAULT_TOP_K, VALIDATION_CUTOFF
from cartcast.functions.dates import purchase_date
from cartcast.functions.id_lists import is_id_list
from cartcast.models.classifier import BoostingParams, LinkModel, TrainingData
from cartcast.models.entities import EntityFeatures, assemble_features
from cartcast.operators import features, point_in_time, ranking
from cartcast.operators.joins import broadcast_if_small, lookup_join
from cartcast.operators.links import explode_listed_products, with_cutoff
from cartcast.operators.ranking import PAIR_KEYS
from cartcast.plans.recommenders.holdout import with_hits
from cartcast.session import checkpoint, resolve_output_dir, get_parallelism
from cartcast.sources.dataset import Dataset
from cartcast.sources.prediction_files import submission_rows, write_submission
from cartcast.sources.stored import publish_table

# Number of recent bestsellers included in every customer's candidates.
NUM_POPULAR_PRODUCTS = 100
POPULARITY_WINDOW_DAYS = 7

# There are roughly twenty times as many candidate rows as links, so the ranker trains on a sample by default.
RANKER_PARAMS = BoostingParams(
    trees=20, learning_rate=0.2, subsample=1.0, max_train_pairs=1_000_000
)

# Target purchases per task when building purchase histories, so that each task fits in memory for any log size.
_PURCHASES_PER_TASK = 500_000

_POINT = ["cutoff", "customer_id"]
_SHELF = ["cutoff", "product_id"]


def recommend_two_stage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = VALIDATION_CUTOFF,
    k: int = DEFAULT_TOP_K,
    popular: int = NUM_POPULAR_PRODUCTS,
    boosting: BoostingParams = RANKER_PARAMS,
) -> DataFrame:
    """Generate candidates from past purchases and recent bestsellers, and rank them using pair history features.

    The ranker is trained on point-in-time candidates for the train links; ``max_train_pairs`` limits the number of
    training rows. The model is saved under ``ranker``, and the lists are written as a submission. The validation
    links are used only for evaluation.
    """
    dataset = Dataset.open(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir)
    requests = dataset.requests()
    products = dataset.table("products")
    labels = with_cutoff(dataset.links(["train"])).filter(
        is_id_list(F.col("list_product_id"))
    )
    request_points = ranking.requested_customers(requests).select(
        F.lit(as_of).alias("cutoff"), "customer_id"
    )
    generator = CandidateGenerator(
        _build_query_points(labels, request_points, products), dataset, as_of, popular
    )

    ranker = fit_ranker(generator.of(F.col("_labelled")), boosting)
    ranker.save(spark, f"{output_path}/ranker")

    scored = ranker.score(generator.of(F.col("_asked"))).select(
        *PAIR_KEYS, "candidates", "score"
    )
    lists = checkpoint(
        ranking.top_products(scored, k=k)
        .groupBy("customer_id", "candidates")
        .agg(ranking.collect_in_rank_order("product_id").alias("product_ids"))
    )
    evaluated = with_hits(
        lists, dataset.links(["val"]), generator.bestsellers(as_of, k)
    )
    results = publish_table(
        ranking.join_lists_to_requests(requests, evaluated),
        f"{output_path}/recommendations",
    )
    write_submission(
        submission_rows(results),
        f"{output_path}/submission",
        requests.count(),
        keys=dataset.manifest.keys,
    )
    return results


def fit_ranker(
    candidates: DataFrame, boosting: BoostingParams = RANKER_PARAMS
) -> LinkModel:
    """Fit the ranker on candidate features; a row is positive if its product is in its ``listed`` array.

    Class weights give the rare positives the same total weight as the negatives.
    """
    label = F.coalesce(
        F.array_contains("listed", F.col("product_id")), F.lit(False)
    ).cast("int")
    pair_key = F.xxhash64(F.lit(boosting.seed), *_POINT, "product_id")
    pairs = candidates.select(
        "features", label.alias("label"), pair_key.alias("pair_key")
    )
    class_counts = dict(pairs.groupBy("label").count().collect())
    weight = F.when(
        F.col("label") == 1, class_counts.get(0, 1) / class_counts.get(1, 1)
    ).otherwise(1.0)
    return TrainingData.of(
        pairs.withColumn("weight", weight), boosting.max_train_pairs
    ).fit(boosting)


class CandidateGenerator:
    """Generate candidate products for each distinct ``(cutoff, customer_id)`` query point in ``points``.

    A customer's purchase history is one row of maps, bounded by the catalogue size. It is materialised once, with the
    other columns of its query point. Candidate rows are exploded from it on demand, so they are never stored and the
    maps are never shuffled. Purchases after ``until`` are ignored, regardless of the cutoff.
    """

    def __init__(
        self,
        points: DataFrame,
        dataset: Dataset,
        until: date,
        popular: int = NUM_POPULAR_PRODUCTS,
    ):
        points = checkpoint(points)
        purchases = dataset.purchases(until)
        cutoffs = point_in_time.distinct_cutoffs(points)
        entities = EntityFeatures.as_of(dataset, points, cutoffs, until)
        self._names = entities.names
        self._point_columns = points.columns
        recent_sales = _recent_sales(purchases, cutoffs)
        self._shelf = broadcast_if_small(
            lookup_join(entities.products, recent_sales, *_SHELF).fillna({"sales": 0})
        )
        top_sellers = ranking.top_products(self._shelf, ["cutoff"], ["sales"], popular)
        self._charts = broadcast_if_small(
            top_sellers.groupBy("cutoff").agg(
                F.collect_list("product_id").alias("chart")
            )
        )
        catalogue = dataset.products().select(
            "product_id", *features.CATEGORY_HISTORY_COLUMNS.values()
        )
        histories = _with_purchase_history(
            lookup_join(points, entities.customers, *_POINT),
            points.select(*_POINT),
            purchases,
            catalogue,
        )
        self._pasts = publish_table(histories, resolve_output_dir(dataset.spark))

    def of(self, condition: Column) -> DataFrame:
        """Return a feature row per candidate for the query points matching ``condition``, keeping their columns.

        The features cover the customer and the product as of the cutoff, and their interaction history.
        """
        candidate_ids = F.array_union("chart", F.coalesce(F.map_keys("own"), F.array()))
        candidates = (
            lookup_join(self._pasts.filter(condition), self._charts, "cutoff")
            .withColumn("candidates", F.size(candidate_ids).cast("bigint"))
            .withColumn("product_id", F.explode(candidate_ids))
        )
        pair_history = F.try_element_at("own", F.col("product_id"))
        history_cols = {
            "days_since_last": F.datediff(
                "cutoff", F.col("last_purchase_date").cast("date")
            ),
            "recent_sales": F.col("sales"),
            "times_bought": F.zeroifnull(pair_history["times"]),
            "days_since_bought": F.datediff("cutoff", pair_history["last_day"]),
            **features.category_history(),
        }
        assembled = assemble_features(
            lookup_join(candidates, self._shelf, *_SHELF).withColumns(history_cols),
            [*self._names, *history_cols],
        )
        return assembled.select(
            *self._point_columns, "product_id", "candidates", "features"
        )

    def bestsellers(self, cutoff: date, k: int) -> list[int]:
        """Return the top ``k`` products by recent sales at ``cutoff``, which must be a query point cutoff."""
        sales = self._shelf.filter(F.col("cutoff") == F.lit(cutoff)).select(
            "product_id", "sales"
        )
        return ranking.bestsellers(sales, sales, k)


def _build_query_points(
    labels: DataFrame, request_points: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the query points for training (``_labelled``), scoring (``_asked``) or both, with positives in ``listed``."""
    positives = (
        explode_listed_products(labels)
        .join(products, "product_id", "left_semi")
        .select(*_POINT, "product_id")
    )
    return (
        positives.unionByName(
            labels.select(*_POINT, F.lit(True).alias("_labelled")),
            allowMissingColumns=True,
        )
        .unionByName(
            request_points.withColumn("_asked", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*_POINT)
        .agg(
            F.collect_set("product_id").alias("listed"),
            *(F.max(flag).alias(flag) for flag in ("_labelled", "_asked")),
        )
    )


def _recent_sales(purchases: DataFrame, cutoffs: list[date]) -> DataFrame:
    daily_sales = purchases.groupBy("product_id", purchase_date().alias("day")).count()
    return (
        point_in_time.cross_join_cutoffs(daily_sales, cutoffs)
        .filter(F.datediff("cutoff", "day").between(0, POPULARITY_WINDOW_DAYS - 1))
        .groupBy("cutoff", "product_id")
        .agg(F.sum("count").alias("sales"))
    )


def _with_purchase_history(
    df: DataFrame, points: DataFrame, purchases: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Add a map of the catalogue products purchased up to each row's cutoff (``own``), and per-category totals.

    The inputs are repartitioned by customer once, before the join fans them out by cutoff. Days up to the first cutoff
    are aggregated together, so even a skewed customer's rows are bounded by the catalogue size and the cutoff range.
    """
    num_partitions = max(
        get_parallelism(df.sparkSession), purchases.count() // _PURCHASES_PER_TASK
    )
    first_cutoff = F.lit(points.agg(F.min("cutoff").cast("string")).first()[0]).cast(
        "date"
    )
    daily_counts = (
        ranking.drop_null_ids(purchases)
        .groupBy(*PAIR_KEYS, F.greatest(purchase_date(), first_cutoff))
        .agg(F.count("*").alias("times"), F.max(purchase_date()).alias("day"))
    )
    df, points, daily_counts = (
        frame.repartition(num_partitions, "customer_id")
        for frame in (df, points, daily_counts)
    )

    attributes = list(features.CATEGORY_HISTORY_COLUMNS.values())
    category_keys = catalogue.unpivot(
        "product_id", attributes, "attribute", "level"
    ).filter(F.col("level").isNotNull())
    product_keys = catalogue.select(
        "product_id", F.col("product_id").alias("own_id")
    ).distinct()
    grouping_keys = broadcast_if_small(
        category_keys.unionByName(product_keys, allowMissingColumns=True)
    )
    map_entries = {
        "own": F.when(
            F.col("own_id").isNotNull(),
            F.struct("own_id", F.struct("times", "last_day")),
        ),
        **{
            f"by_{name}": F.when(F.col("attribute") == name, F.struct("level", "times"))
            for name in attributes
        },
    }
    histories = (
        daily_counts.join(points.hint("shuffle_hash"), "customer_id")
        .filter(F.col("day") <= F.col("cutoff"))
        .join(grouping_keys, "product_id")
        .groupBy(*_POINT, "own_id", "attribute", "level")
        .agg(F.sum("times").alias("times"), F.max("day").alias("last_day"))
        .groupBy(
            F.col("customer_id").alias("_customer"), F.col("cutoff").alias("_cutoff")
        )
        .agg(
            *(
                F.map_from_entries(F.collect_list(entry)).alias(name)
                for name, entry in map_entries.items()
            )
        )
    )
    # Compare cutoffs with datediff: as a second join key, the cutoff would make Spark shuffle both sides again.
    join_condition = (F.col("customer_id") == F.col("_customer")) & (
        F.datediff("cutoff", "_cutoff") == 0
    )
    return (
        df.hint("shuffle_hash")
        .join(histories, join_condition, "left")
        .drop("_customer", "_cutoff")
    )

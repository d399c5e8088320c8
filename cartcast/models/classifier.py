"""The link classifier: MLlib gradient-boosted trees bundled with their feature encoder."""

import math
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.defaults import SEED
from cartcast.functions.measures import sigmoid
from cartcast.models.encoding import FeatureEncoder
from cartcast.models.trees import TreeEnsemble
from cartcast.operators.arrays import to_matrix
from cartcast.operators.sampling import sample_pairs
from cartcast.session import checkpoint
from cartcast.sources import files
from cartcast.sources.stored import VersionedFolder

# Maximum number of bins per feature when searching for splits.
MAX_BINS = 64

_MAX_PAIRS_PER_TASK = 2_000_000

# Maximum number of cached pairs per core, summed over all concurrent fits.
CACHED_PAIRS_PER_CORE = 1_000_000


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting with logistic loss.

    MLlib only applies the learning rate from the second tree onwards, so the first tree has the largest weight. It
    does not regularise small leaves either, hence the minimum leaf size.

    If ``max_train_pairs`` is set, the trees are trained on a hash-based sample of about that many pairs, which keeps
    each positive together with its negative. Encodings, metrics and scores still cover every pair.
    """

    trees: int = 100
    max_depth: int = 5
    learning_rate: float = 0.01
    subsample: float = 0.9
    pairs_per_leaf: int = 20
    seed: int = SEED
    max_train_pairs: int | None = None


@dataclass(frozen=True)
class LinkModel:
    """A fitted link classifier."""

    encoding: FeatureEncoder
    classifier: GBTClassificationModel
    trees: TreeEnsemble

    def score(self, pairs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the predicted link probability to pairs that have a ``features`` column.

        Tree evaluation is vectorised over columns, which is much cheaper than traversing each tree row by row.
        """
        trees = self.trees

        @F.arrow_udf("double")
        def log_odds(encoded: pa.Array) -> pa.Array:
            return pa.array(trees.log_odds(to_matrix(encoded)))

        return (
            self.encoding.encode(pairs)
            .select("*", sigmoid(log_odds("encoded")).alias(output_col))
            .drop("encoded")
        )

    def score_encoded(self, pairs: DataFrame, output_col: str = "score") -> DataFrame:
        """Score already ``encoded`` rows with MLlib's ``transform``. The result matches ``score`` up to rounding."""
        scored_df = self.classifier.transform(pairs.select("*", self.encoding.vector()))
        return scored_df.select(
            *pairs.columns, vector_to_array("_probability")[1].alias(output_col)
        )

    def save(self, spark: SparkSession, path: str, batch: str = "") -> str:
        """Publish the trees and the encoder as the latest version under ``path``, and return the version's folder."""
        with VersionedFolder(spark, path).publish(batch=batch) as folder:
            self.classifier.write().session(spark).save(f"{folder}/trees")
            self.encoding.save(folder)
        return folder


@dataclass(frozen=True)
class SavedModel(LinkModel):
    """A classifier loaded from storage. The saved files also provide the values of the trees' internal nodes."""

    folder: str

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model under ``path``, or a specific version if ``path`` is a version folder."""
        folder = (
            path
            if files.exists(spark, f"{path}/encoding.json")
            else VersionedFolder(spark, path).latest()
        )
        classifier = (
            GBTClassificationModel.read().session(spark).load(f"{folder}/trees")
        )
        trees = TreeEnsemble.from_nodes(
            spark.read.parquet(f"{folder}/trees/data"), classifier.treeWeights
        )
        return cls(FeatureEncoder.load(spark, folder), classifier, trees, folder)


@dataclass(frozen=True)
class TrainingData:
    """Encoded training pairs that can be reused across fits. ``size`` is the row count before sampling."""

    encoding: FeatureEncoder
    vectors: DataFrame
    size: int

    @classmethod
    def of(cls, train_df: DataFrame, max_pairs: int | None = None) -> Self:
        """Encode pairs that have ``features``, ``label``, ``pair_key`` and an optional ``weight`` column.

        MLlib's subsampling depends on partitioning and row order. Both are derived only from the data here, so the
        same pairs produce the same model on any cluster.
        """
        num_pairs = train_df.count()
        sample_size = num_pairs if max_pairs is None else min(num_pairs, max_pairs)
        if sample_size < 2:
            raise ValueError(f"Cannot fit a classifier on {sample_size} pairs")
        encoder = FeatureEncoder.fit(train_df)
        weight = F.col("weight") if "weight" in train_df.columns else F.lit(1.0)
        vectors = (
            encoder.encode(sample_pairs(train_df, sample_size / num_pairs))
            .repartition(_num_partitions(sample_size), "pair_key")
            .sortWithinPartitions("pair_key")
            .select(
                encoder.vector(), F.col("label").cast("double"), weight.alias("weight")
            )
        )
        return cls(encoder, checkpoint(vectors), num_pairs)

    def fit(self, params: BoostingParams = BoostingParams()) -> LinkModel:
        """Fit a classifier with the given hyperparameters."""
        classifier = GBTClassifier(
            featuresCol="vector",
            weightCol="weight",
            predictionCol="",
            maxIter=params.trees,
            maxDepth=params.max_depth,
            stepSize=params.learning_rate,
            subsamplingRate=params.subsample,
            minInstancesPerNode=params.pairs_per_leaf,
            seed=params.seed,
            maxBins=MAX_BINS,
            checkpointInterval=5,
        )
        classifier.setRawPredictionCol("_margin").setProbabilityCol("_probability")
        model = classifier.fit(self.vectors)
        return LinkModel(self.encoding, model, TreeEnsemble.from_classifier(model))


def max_concurrent_fits(spark: SparkSession, num_pairs: int, max_fits: int = 4) -> int:
    """Return how many fits on ``num_pairs`` pairs should run concurrently.

    Small fits leave cores idle, which other fits can use. However, each fit caches its own copy of the pairs, and a
    copy that spills to disk is reread for every level of every tree.
    """
    cache_capacity = CACHED_PAIRS_PER_CORE * spark.sparkContext.defaultParallelism
    return max(1, min(max_fits, cache_capacity // max(num_pairs, 1)))


def _num_partitions(num_pairs: int) -> int:
    """Choose a partition count. The square root balances task overhead, paid per tree level, against work per task.

    More partitions are used only when a task would otherwise exceed the memory available per core.
    """
    return math.ceil(max(math.sqrt(num_pairs / 4_000), num_pairs / _MAX_PAIRS_PER_TASK))

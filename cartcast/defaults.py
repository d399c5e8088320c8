"""Default values for parameters shared by several jobs."""

from datetime import date

# Random seed for negative sampling, row subsampling, factorization, clustering and resampling.
SEED = 73

# Maximum number of products in a recommendation list.
DEFAULT_TOP_K = 12

# Minimum probability (inclusive) at which a pair is classified as a purchase.
THRESHOLD = 0.5

# The date on which predictions are made, and the cutoff of the preceding holdout week.
SCORING_DATE = date(2020, 9, 14)
VALIDATION_CUTOFF = date(2020, 9, 7)

# Number of requests per batch, the unit in which resumable inference tracks progress.
BATCH_SIZE = 1000

# Names of the production model and the challenger model in the serving log.
INCUMBENT, CHALLENGER = "incumbent", "challenger"

"""Business defaults shared by the jobs. Each job can override them through its arguments."""

from datetime import date

# First date excluded from the training data of all models and fitted statistics.
TRAINING_CUTOFF = date(2025, 5, 10)

# Forecast horizons in days, for weekly purchasing and monthly planning.
WEEK_HORIZON_DAYS = 7
MONTH_HORIZON_DAYS = 28

# Minimum number of partitions for a tree model's training data.
TRAINING_PARTITIONS = 8

# Number of hash buckets for tables keyed by series. Aim for about 100 MB per bucket.
SERIES_BUCKETS = 16

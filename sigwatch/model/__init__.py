"""Training, tuning, persistence, scoring and analysis of the boosted-tree detector on Spark."""

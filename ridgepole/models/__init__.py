"""Model training and scoring. Rows are aggregated on the executors; only model-sized matrices are collected."""

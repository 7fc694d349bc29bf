"""Daily house valuations on Spark: loading, training, promotion, scoring and publishing."""

__version__ = "0.2.0"

"""Load, model, test and analyse film and TV catalogues on Apache Spark."""

__version__ = "0.1.0"

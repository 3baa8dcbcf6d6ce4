"""Trading analytics on Apache Spark: load, clean, model, check and summarize a brokerage's book."""

__version__ = "0.1.0"

"""Commerce analytics on Spark: sales reporting, lead times, fulfilment and revenue models."""

__version__ = "0.1.0"

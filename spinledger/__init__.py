"""Listening analytics on Spark: ingest play histories, consume play events, report on them."""

__version__ = "0.1.0"

"""Audience analytics on Spark: ad performance, user segments and review clusters."""

__version__ = "0.1.0"

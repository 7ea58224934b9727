"""Maitre: bulk processing and rule-based validation of a restaurant chain's data on Spark."""

__version__ = "0.1.0"

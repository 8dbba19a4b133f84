"""Nightrate: Spark pipelines to train and release a nightly-price model from weekly listings."""

__version__ = "0.1.0"

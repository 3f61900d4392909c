"""Preprocessing, splitting, training, scoring and evaluation for tabular and image data on Spark."""

__version__ = "0.1.0"

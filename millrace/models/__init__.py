"""Batch inference on tables with hosted chat models and classifiers trained on Spark."""

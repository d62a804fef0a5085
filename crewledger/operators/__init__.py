"""Batch jobs grouped by domain. Each takes a SparkSession and the directory of its input tables."""

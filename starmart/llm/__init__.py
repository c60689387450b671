"""Preparing text corpora and embeddings for model training, as Spark jobs.

Each module is one operator; ``jobs`` applies them to a folder of Parquet tables.
"""

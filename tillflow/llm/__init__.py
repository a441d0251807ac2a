"""LLM training data preparation: text extraction, filtering, deduplication, mixing and packing.

The operators take and return DataFrames. ``jobs`` applies each one to a directory of corpus tables.
"""

"""Operators that turn a raw document corpus into training data.

Filters, deduplication, tokenising, scoring and packing over DataFrames of
documents. ``jobs`` holds one function of ``(spark, data_dir)`` per job.
"""

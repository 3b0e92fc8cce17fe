"""Prepare text corpora for training language models: extract, filter, deduplicate, scan, mix, shard and encode.

Nothing else in the library depends on this package. See README.md in this directory for usage.
"""

"""Batch and streaming readers for tables, topics, text files and index exports."""

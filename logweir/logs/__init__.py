"""Batch jobs over the stored log: parsing, metrics, alerts and late-data reports."""

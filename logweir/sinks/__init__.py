"""Idempotent sinks that do not duplicate rows on retries or restarts."""

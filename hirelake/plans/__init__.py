"""Idempotent batch jobs that combine operators with storage."""

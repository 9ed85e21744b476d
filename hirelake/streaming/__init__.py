"""Structured Streaming jobs that keep the lake, the warehouse and the alarms up to date."""

"""Readers and writers for tables, lake zones, the warehouse, job boards and databases."""

"""Reusable DataFrame transformations: parsing, deduplication, sessions, views and dimensions."""

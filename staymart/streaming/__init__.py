"""Structured Streaming jobs that incrementally update warehouse tables.

A snapshot may arrive years late and still be valid, so no job uses a watermark or drops late data.
Small running counts are kept in Spark's state store. State that scales with the listings is kept in
warehouse tables, from which each micro-batch reads only the affected cities or snapshots.
"""

"""Readers for raw telemetry.

Telemetry arrives either as raw files written to a directory by a provider or agent, or as a landing
table: a Parquet table with one row per delivered line or file. Both are read into the same schema,
so every job accepts either.
"""

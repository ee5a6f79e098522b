"""Incremental jobs. Each reads new data since its checkpoint, writes it exactly once, and stops."""

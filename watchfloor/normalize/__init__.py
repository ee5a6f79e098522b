"""Row-level normalization of raw telemetry into common event classes.

These transformations are stateless and shuffle-free, so they work on batch and streaming data.
"""

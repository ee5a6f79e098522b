"""Threat intelligence: parse downloaded feeds into an indicator table with TTL-based expiry."""

"""Threat detection: match flows and logins against indicators, generate alerts and triage them."""

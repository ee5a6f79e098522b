"""Threat feed and indicator plans."""

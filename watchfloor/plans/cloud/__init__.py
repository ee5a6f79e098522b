"""Plans for cloud logs: ingestion, unified flows and cross-cloud views."""

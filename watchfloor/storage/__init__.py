"""Storage layer: Parquet tables and the cluster's shared scratch directory."""

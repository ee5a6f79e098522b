"""Entry points for scheduled and ad hoc jobs. Each operates on a catalog and is safe to rerun."""

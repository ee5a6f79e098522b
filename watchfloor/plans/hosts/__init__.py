"""Host telemetry plans: log shipping, bronze and silver tables, and sessions."""

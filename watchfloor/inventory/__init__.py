"""Current state and history of compute instances, derived from configuration changes."""

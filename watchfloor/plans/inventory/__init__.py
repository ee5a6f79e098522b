"""Cloud resource plans: change history, inventory and instance timelines."""

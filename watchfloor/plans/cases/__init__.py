"""Plans that investigate suspicious addresses."""

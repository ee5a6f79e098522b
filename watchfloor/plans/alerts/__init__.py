"""Plans that raise, maintain, forward and triage network alerts."""

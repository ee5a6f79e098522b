"""Host investigations: timelines, identity chains, SSH sessions and graphs."""

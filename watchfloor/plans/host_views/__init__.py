"""Host investigation plans: addresses, connections, graphs and SSH sessions."""

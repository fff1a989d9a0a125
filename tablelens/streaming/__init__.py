"""Jobs that take in tables as they are delivered."""

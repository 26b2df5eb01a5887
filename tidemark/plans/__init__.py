"""Jobs that chain sources, operators and stored tables."""

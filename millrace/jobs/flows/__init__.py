"""Jobs that generate, convert, validate and aggregate network-flow CSV files."""

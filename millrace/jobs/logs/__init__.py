"""Job log analysis: multiline entries, error patterns, incidents and triage."""

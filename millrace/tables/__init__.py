"""Tables with snapshots, schema evolution, updates and upserts."""

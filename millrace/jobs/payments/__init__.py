"""Payment pipeline: produce records to a topic and consume them into tables, dashboards and reports."""

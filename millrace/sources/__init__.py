"""Readers and writers for directories, CSV files, object stores, archives, topics and named connections."""

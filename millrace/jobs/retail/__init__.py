"""Retail order jobs: materialized aggregates, federated queries and natural-language question answering."""

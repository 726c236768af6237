"""Telecom customer support jobs: classify and answer messages, and rate account requests for fraud risk."""

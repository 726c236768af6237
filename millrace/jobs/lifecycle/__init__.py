"""Payments table lifecycle: loads, schema evolution, corrections and history queries."""

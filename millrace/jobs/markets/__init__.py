"""Daily closing prices of eight market indexes."""

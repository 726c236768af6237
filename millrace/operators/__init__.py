"""Dataset-agnostic DataFrame operators."""

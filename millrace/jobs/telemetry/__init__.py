"""Jobs for machine sensor readings, which arrive in a landing directory as raw strings."""

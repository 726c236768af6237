"""Plans defined ahead of execution: migration scripts and LLM-generated SQL."""

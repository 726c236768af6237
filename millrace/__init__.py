"""PySpark jobs that load files and message streams into lakehouse tables and enrich them with models."""

__version__ = "0.1.0"

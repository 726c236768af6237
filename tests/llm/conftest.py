"""Shared fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    """Return the directory containing the public tokenizer files."""
    return Path(os.environ["TOKENIZER_DIR"])

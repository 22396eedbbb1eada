"""Fixtures for the corpus operator tests. ``TOKENIZER_DIR`` points to the directory of public tokenizer files."""

import os
from pathlib import Path

import pytest

from packhouse.llm import queries


@pytest.fixture(scope="session")
def piece_model_path() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL))


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], queries.PACKING_TOKENIZER))


@pytest.fixture(scope="session")
def large_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))

"""Shared fixtures for the LLM tests."""

import os

import pytest

from tests.llm.corpus import make_documents


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

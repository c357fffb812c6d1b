"""Fixtures of the training-data operators: the tokenizer folder."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]

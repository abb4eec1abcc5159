import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def piece_model(tokenizers_dir):
    with open(f"{tokenizers_dir}/piece_bpe_32k.model", "rb") as f:
        return f.read()

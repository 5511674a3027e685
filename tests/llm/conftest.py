import os

import pytest
from tokenizers import Tokenizer

from chatlens.llm.queries import WORD_TOKENIZER
from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    return corpus.write_edge_case_dataset(tmp_path_factory.mktemp("odd-corpus"))


@pytest.fixture(scope="session")
def empty_corpus_dir(odd_corpus_dir, tmp_path_factory):
    return corpus.write_empty_dataset(
        odd_corpus_dir, tmp_path_factory.mktemp("empty-corpus")
    )


@pytest.fixture(params=["data_dir", "odd_corpus_dir", "empty_corpus_dir"])
def corpus_dir(request):
    """Parametrize a test over the standard, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def encode(tokenizer_dir):
    """Return a reference encoder that tokenizes a whole text with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{WORD_TOKENIZER}")
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

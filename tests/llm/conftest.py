import pytest

from wakeline.llm.prefix_bpe import Tokenizer


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer(spark):
    return Tokenizer.load(spark)

import pytest

from cytotally.llm.tokenizing import Vocabulary


@pytest.fixture(scope="session")
def corpus_dir(test_data):
    """Directory containing 1,000 labelled documents and 500 embeddings."""
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary(spark)

import pytest

from ratemill.llm.corpus import DOCUMENTS_SCHEMA
from tests.llm.support import write_corpus


@pytest.fixture(scope="session")
def numbered(make):
    """Return a factory that builds a documents DataFrame from texts, with sequential IDs from 0."""
    return lambda texts: make.frame(DOCUMENTS_SCHEMA, list(enumerate(texts)))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory, spark):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))

import pytest

from tests.conftest import get_sample_dir


@pytest.fixture(scope="session")
def small_corpus() -> str:
    """Return the directory of a sample corpus of 1,000 documents."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_corpus() -> str:
    """Return the directory of a sample corpus of 10,000 documents."""
    return get_sample_dir("sf0.1")

import pytest

from tastemill.llm.queries import load_default_ranks


@pytest.fixture(scope="session")
def large_dir(sample_tables):
    return str(sample_tables / "sf0.1")


@pytest.fixture(scope="session")
def ranks():
    return load_default_ranks()

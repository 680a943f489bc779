import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from rackledger.llm import joins
from rackledger.llm.corpus import read_table
from rackledger.operators import skew
from rackledger.session import session_settings
from tests.llm.support import write_documents


@pytest.fixture
def corpus(tmp_path_factory) -> Callable[..., str]:
    """Return a function that writes document rows to a new corpus directory and returns its path."""
    return lambda rows, **options: write_documents(
        tmp_path_factory.mktemp("corpus"), rows, **options
    )


@pytest.fixture
def documents(spark, corpus) -> Callable[..., DataFrame]:
    """Return a function that writes document rows and reads them back as a DataFrame."""
    return lambda rows, **options: read_table(spark, corpus(rows, **options))


@pytest.fixture(scope="session")
def sample(test_data) -> Path:
    return test_data / "sf0.01"


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-input join strategies: disable broadcast joins and salt keys that have only a few rows."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 2)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield

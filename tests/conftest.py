import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_forum
from tests.support import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return awkward_forum.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_forum.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    tables = dict.fromkeys(awkward_forum.SCHEMAS, [])
    return awkward_forum.write_tables(tmp_path_factory.mktemp("empty"), tables)

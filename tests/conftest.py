"""Shared pytest fixtures."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starloom.warehouse.catalog import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import get_data_folder, start_spark, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return start_spark()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample source tables, which have realistic data quality issues."""
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write source tables with extreme data quality issues and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Create an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import write_edge_case_tables
from wakeline.session import get_session
from wakeline.sources.scratch import CHECKPOINT_DIR_KEY


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone far from UTC, so that every test also checks time zone independence.

    Failed tasks are retried once, to mimic task retries on a cluster.
    """
    session = get_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def fleet_tables(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def large_fleet_tables(sample_data) -> str:
    return str(sample_data / "sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory, odd_tables) -> str:
    tables_dir = tmp_path_factory.mktemp("empty-tables")
    for table_path in Path(odd_tables).iterdir():
        pq.write_table(
            pq.read_schema(table_path).empty_table(), tables_dir / table_path.name
        )
    return str(tables_dir)

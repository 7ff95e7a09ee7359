import os
from pathlib import Path

import pytest

from idweave.session import build_session
from idweave.tuning import SETTING_PREFIX
from tests import made_up

# Thresholds low enough that a few hundred records exercise every code path designed for billions.
TINY_TUNING = {
    "pairs_per_task": 5000,
    "rows_per_task": 5,
    "max_tasks": 8,
    "worth_tiling": 300,
    "smallest_tile": 16,
    "affordable": 4,
    "crowded_above": 12,
    "worth_narrowing": 0,
    "worth_tabulating": 0,
    "edges_at_a_time": 200,
    "bytes_per_lookup": 1,
    "worth_indexing": 30,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset so that jobs that depend on the session time zone fail.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tune(configure):
    """Override tuning values for the duration of a test. Applies ``TINY_TUNING`` if called without arguments."""
    return lambda **overrides: configure(
        {
            SETTING_PREFIX + name: value
            for name, value in (overrides or TINY_TUNING).items()
        }
    )


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def reordered_odd_dir(tmp_path_factory):
    """Write the same rows as ``odd_dir`` in reverse order, split across multiple files."""
    reversed_tables = {
        name: rows[::-1] for name, rows in made_up.generate_edge_case_tables().items()
    }
    return made_up.write_tables(
        tmp_path_factory.mktemp("reordered"), reversed_tables, n_files=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})

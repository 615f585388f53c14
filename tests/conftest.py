"""Fixtures shared by all tests."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.odd_tables import EdgeCaseTables, append_rows
from wakeline.session import build_session


@pytest.fixture(scope="session")
def spark():
    """Provide a SparkSession configured to expose time zone and partitioning assumptions.

    The time zone has daylight saving time and a half-hour offset. Small shuffles are not
    coalesced, so even tiny datasets span multiple partitions.
    """
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_rows():
    """Generate rows for small edge-case input tables. Set TEST_SEED to vary the data."""
    return EdgeCaseTables(int(os.environ.get("TEST_SEED", 1))).build()


@pytest.fixture(scope="session")
def data_dirs(spark, data_root, odd_rows, tmp_path_factory) -> dict[str, Path]:
    """Return the directories of the `sample`, `odd` (edge-case) and `empty` datasets."""
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    for table, rows in odd_rows.items():
        append_rows(edge_case_dir, table, rows[: len(rows) // 2])
        append_rows(edge_case_dir, table, rows[len(rows) // 2 :])
        append_rows(empty_dir, table, [])
    return {"sample": data_root / "sf0.01", "odd": edge_case_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def run_ahead(request, spark):
    """Run all selected cases of a slow test concurrently in a thread pool.

    Query planning dominates runtime on small tables, so queries can share the session efficiently.
    `run_ahead(test, check)` maps each case's parameter values to a future for `check(**params)`.
    """
    with ThreadPoolExecutor(max_workers=5) as pool:

        def submit_cases(test, check):
            selected_items = request.session.items
            cases = [
                item.callspec.params for item in selected_items if item.function is test
            ]
            return {
                frozenset(params.values()): pool.submit(check, **params)
                for params in cases
            }

        yield submit_cases
        pool.shutdown(cancel_futures=True)

"""Shared fixtures: the Spark session, and `run`, which provides a query's result on a test ledger."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from ledgerlens import build_session, open_ledger
from ledgerlens.plans.sizing import MAX_GROUP_ROWS_CONF
from tests.awkward import generate_edge_case_tables, generate_clustered_transfers
from tests.support import (
    AWKWARD,
    EMPTY,
    LARGER,
    SPLIT,
    SUPPLIED,
    TANGLED,
    QueryRun,
    write_tables,
)


def pytest_collection_modifyitems(items):
    """Order tests that use `run` last, so that other tests overlap with the background queries."""
    items.sort(key=lambda item: "run" in item.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        # A time zone with DST exposes code that treats ledger timestamps as timezone-aware.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session(local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def split_spark(spark):
    """Return a session that forces small tables through the code paths for large, skewed data."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_CONF, 12)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    edge_case_dir = write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )
    return {
        SUPPLIED: str(data_dir / "sf0.001"),
        LARGER: str(data_dir / "sf0.01"),
        AWKWARD: edge_case_dir,
        SPLIT: edge_case_dir,
        TANGLED: write_tables(
            tmp_path_factory.mktemp("tangled"), transfers=generate_clustered_transfers()
        ),
        EMPTY: write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session", autouse=True)
def started_runs(request, spark, split_spark, folders):
    """Run the selected tests' queries concurrently, as one small query leaves most cores idle."""
    callspecs = [
        item.callspec for item in request.session.items if hasattr(item, "callspec")
    ]
    cases = dict.fromkeys(
        spec.params["run"] for spec in callspecs if "run" in spec.params
    )

    def submit_query(query, dataset: str):
        return pool.submit(
            QueryRun,
            query,
            split_spark if dataset == SPLIT else spark,
            folders[dataset],
        )

    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: submit_query(*case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, started_runs) -> QueryRun:
    return started_runs[request.param].result()


@pytest.fixture
def ledger_of(spark, tmp_path_factory):
    """Return a factory that builds a ledger from lists of rows."""
    return lambda **tables: open_ledger(
        spark, write_tables(tmp_path_factory.mktemp("t"), **tables)
    )

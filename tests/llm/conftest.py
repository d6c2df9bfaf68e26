"""Shared fixtures: the test corpora, and `outcome`, which provides a job's result on a corpus."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from ledgerlens.plans.sizing import MAX_GROUP_ROWS_CONF
from tests.llm.corpora import (
    EMPTY,
    LARGER,
    ODD,
    SUPPLIED,
    JobResult,
    generate_edge_case_tables,
    write_corpus,
)


@pytest.fixture(scope="session")
def corpora(tmp_path_factory) -> dict[str, str]:
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        SUPPLIED: str(data_dir / "sf0.001"),
        LARGER: str(data_dir / "sf0.01"),
        ODD: write_corpus(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
        ),
        EMPTY: write_corpus(tmp_path_factory.mktemp("none")),
    }


@pytest.fixture(scope="session", autouse=True)
def started_jobs(request, spark, corpora):
    """Run the selected tests' jobs concurrently. The edge-case corpus exercises skew handling."""
    skew_session = spark.newSession()
    skew_session.conf.set(MAX_GROUP_ROWS_CONF, 25)
    skew_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    skew_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    callspecs = [
        item.callspec for item in request.session.items if hasattr(item, "callspec")
    ]
    cases = dict.fromkeys(
        spec.params["outcome"] for spec in callspecs if "outcome" in spec.params
    )

    def submit_job(job, corpus: str):
        return pool.submit(
            JobResult, job, skew_session if corpus == ODD else spark, corpora[corpus]
        )

    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: submit_job(*case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, started_jobs) -> JobResult:
    return started_jobs[request.param].result()

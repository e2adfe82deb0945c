"""Shared fixtures for the Spark session and input data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from epitally.session import build_session
from tests.inputs import write_tables
from tests.messy import make_messy_tables

# Tune the JVM for many small queries, which benefit from fast JIT compilation and memory reuse.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:ParallelGCThreads=4 -Xmn400m -XX:MetaspaceSize=400m "
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=500m"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            # Fail on missing join keys instead of running an accidental cross join.
            "spark.sql.crossJoin.enabled": "false",
            # Use a large UTC offset to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def messy() -> dict[str, list[dict]]:
    return make_messy_tables()


@pytest.fixture(scope="session")
def messy_dir(messy, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **messy)

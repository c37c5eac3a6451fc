from __future__ import annotations

import os
from itertools import count

import pytest

from tallyhouse.operators.skew import HOT_KEY_SETTING
from tallyhouse.session import build_session
from tallyhouse.sinks import Warehouse
from tallyhouse.sources import Sources
from tests.odd_bank import generate_edge_case_tables
from tests.support import write_sources


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Generated code is short-lived and processes few rows, so JIT optimisation only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cluster_like_spark(spark):
    """Return a session that plans small tables like large ones: auto-broadcast is disabled and hot keys are split."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set(HOT_KEY_SETTING, "8")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def make_sources(spark, tmp_path):
    """Build sources from lists of dicts. Omitted tables are empty and omitted columns are null."""
    counter = count()
    return lambda **tables: Sources(
        spark, write_sources(tmp_path / f"sources-{next(counter)}", **tables)
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))

import os
from pathlib import Path

import pytest

from flawdex.operators import lookups, ordering, saved_searches, search, skew
from flawdex.session import build_session
from tests.awkward_tables import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            # Fault injection drops shuffle output far more often than a real cluster would.
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with DST to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_driver(spark):
    """Return a session with default join planning that fails on broadcasts over 2 MB."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxBroadcastTableSize", "2m")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the sample data directory, which contains sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample tables", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> Path:
    """Create a directory of small tables with edge-case rows."""
    table_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(spark, table_dir)
    return table_dir


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> Path:
    """Create a directory of empty tables."""
    table_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(spark, table_dir)
    return table_dir


@pytest.fixture(scope="class")
def large_scale_paths():
    """Lower every size threshold so that small inputs exercise the large-scale code paths."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "HOT_ROWS", 4)
        patch.setattr(skew, "MAX_HOT_KEYS", 8)
        patch.setattr(ordering, "RANGE_BLOCK", 3)
        patch.setattr(search, "SHALLOW_ROWS", 10)
        patch.setattr(saved_searches, "MAX_DIRECT_KEYWORDS", 1)
        patch.setattr(saved_searches, "MAX_BROADCAST_BYTES", 100)
        patch.setattr(lookups, "MAX_BROADCAST_BYTES", 100)
        yield

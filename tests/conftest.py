import os

import pytest

from tallyhouse.operators import lookups
from tallyhouse.session import build_session
from tallyhouse.sources import csv_records
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # This time zone has a DST transition in the reporting month. No result may depend on it.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic sample tables with about 20,000 raw rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small tables with many ties, nulls, duplicates and invalid values."""
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.make_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def hot_keys(monkeypatch):
    """Lower the skew thresholds so that small data is salted and exceeds the broadcast key limit."""
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(lookups, "BROADCAST_KEYS", 4)


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test."""
    original_conf = {}

    def override(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def split_csv_every(monkeypatch):
    """Force tiny CSV input splits without changing the split size of staged tables."""
    return lambda size: monkeypatch.setattr(
        csv_records, "_split_bytes", lambda spark: size
    )

import os
import time

import brute
import pyarrow.parquet as pq
import pytest

from fleetwatch.session import build_session

# Timestamps collected from Spark are naive local times: pin the process to UTC.
os.environ["TZ"] = "UTC"
time.tzset()

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """Folder of one table set: sf0.001, sf0.01, sf0.1, or the odd-rows copy next to them."""
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8, app_name="fleetwatch-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.01")


def _load_messages(folder):
    t = pq.read_table(os.path.join(folder, "vehicle_messages.parquet")).to_pylist()
    return [(r["message_id"], r["publish_time"], r["data"]) for r in t]


@pytest.fixture(scope="session")
def odd_messages(odd_dir):
    return _load_messages(odd_dir)


@pytest.fixture(scope="session")
def odd_readings(odd_messages):
    return brute.readings(odd_messages)


@pytest.fixture(scope="session")
def small_messages(small_dir):
    return _load_messages(small_dir)


@pytest.fixture(scope="session")
def small_readings(small_messages):
    return brute.readings(small_messages)

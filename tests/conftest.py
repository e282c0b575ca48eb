"""Shared test fixtures. `TEST_DATA_DIR` points to the directory containing the sample tables."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from emberlab.plans import all_jobs
from emberlab.session import create_session
from emberlab.storage import Workspace


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the subfolder of TEST_DATA_DIR that the jobs run on",
    )


def pytest_collection_modifyitems(items):
    """Run operator tests first, while the jobs run in the background, and tests that patch the jobs after they finish."""
    items.sort(
        key=lambda item: (
            item.path.parent.name == "jobs",
            not hasattr(item.module, "JOBS"),
        )
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_slices(configure):
    """Disable AQE partition coalescing so small inputs span several shuffle partitions, as a large table would."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(params=["broadcast", "too_large_to_broadcast"])
def either_size(request, configure):
    if request.param != "broadcast":
        configure("spark.emberlab.broadcastBytes", 0)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


def get_module_tables(module, config):
    """Return a test module's input directory. Modules whose bounds depend on the data size set their own `TABLES`."""
    return str(
        Path(
            os.environ["TEST_DATA_DIR"],
            getattr(module, "TABLES", config.getoption("--tables")),
        )
    )


@pytest.fixture(scope="module")
def data_dir(request):
    return get_module_tables(request.module, request.config)


@pytest.fixture(scope="module")
def table(data_dir):
    """Return a function that reads an input table as a pandas DataFrame."""
    return lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


@pytest.fixture(scope="module")
def sql(data_dir):
    """Return a function that runs DuckDB SQL over the input tables."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return lambda query: connection.sql(query).to_arrow_table().to_pandas()


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    """Return a function that resolves the workspace directory for the given input tables."""
    return lambda *tables: Path(Workspace.for_inputs(spark, data_dir, *tables).root)


@pytest.fixture(scope="session", autouse=True)
def start_job(request):
    """Submit the `JOBS` of the selected test modules up front to run in the background, each in its own Spark session.

    Jobs run concurrently because a single job on small tables leaves most cores idle.
    """
    pool = ThreadPoolExecutor(5)

    @cache
    def submit_job(name, input_dir):
        job = all_jobs()[name]
        session = request.getfixturevalue("spark").newSession()
        return pool.submit(lambda: job(session, input_dir).toArrow().to_pandas())

    for module in dict.fromkeys(item.module for item in request.session.items):
        for name in getattr(module, "JOBS", ()):
            submit_job(name, get_module_tables(module, request.config))
    yield submit_job
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def result(start_job, data_dir):
    """Return a function that waits for a job and returns its result as a pandas DataFrame."""
    return lambda name: start_job(name, data_dir).result().copy()

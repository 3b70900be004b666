import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from postsift.operators.lookup import BROADCAST_LIMIT_CONF
from postsift.session import build_session, default_settings
from tests.helpers import write_tables
from tests.odd_tables import make_model_tables, make_edge_case_tables

settings.register_profile(
    "repeatable",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry failed tasks once to mimic a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a fractional-hour UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), make_model_tables())


@pytest.fixture(params=["data_dir", "odd_dir"])
def each_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Yield a function that returns the Arrow result of ``query`` on the data fixture named ``folder``.

    Spark leaves most cores idle on small tables, so the queries for all selected tests in the module
    run concurrently.
    """

    def run_query(query, path):
        return query(spark, path).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["query"], params["folder"]) for params in selected_params]
    with ThreadPoolExecutor(4) as pool:
        futures = {
            (query, folder): pool.submit(
                run_query, query, request.getfixturevalue(folder)
            )
            for query, folder in cases
        }
        yield lambda query, folder: futures[query, folder].result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def no_broadcasts(spark):
    """Force every lookup onto the code path for tables that are too large to broadcast."""
    with default_settings(spark, {BROADCAST_LIMIT_CONF: "0"}):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcasts")

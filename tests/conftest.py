from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from itinera import catalog
from itinera.sources.warehouse import Warehouse
from tests.made_up_tables import FOLDER_KINDS, prepare_raw_folder
from tests.support import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Return the process-wide SparkSession, shared by all suites that import this fixture."""
    return SparkSession.getActiveSession() or create_local_session(
        tmp_path_factory.mktemp("shared")
    )


@pytest.fixture(scope="session", params=FOLDER_KINDS)
def data_dir(request, spark, tmp_path_factory) -> str:
    """Return a folder of raw tables, parametrized over sample, synthetic dirty and empty data."""
    return prepare_raw_folder(request.param, tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="session")
def dirty_dir(spark, tmp_path_factory) -> str:
    return prepare_raw_folder("dirty", tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="session")
def query_runs(request, spark, data_dir) -> dict[str, Future]:
    """Run the selected tests' queries concurrently to use all cores, and return the completed futures by name."""

    def run_query(name: str) -> pa.Table:
        return catalog.discover_queries()[name](spark, data_dir).toArrow()

    query_names = {
        marker.args[0]: None
        for item in request.session.items
        for marker in item.iter_markers("query")
    }
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture
def result(request, query_runs) -> pa.Table:
    """Return the result of the query named in the test's ``query`` marker, run against ``data_dir``."""
    return query_runs[request.node.get_closest_marker("query").args[0]].result()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware [house]"))

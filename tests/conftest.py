import os
from concurrent.futures import ThreadPoolExecutor
from inspect import signature

import pytest
from hypothesis import is_hypothesis_test

from kinfold import Catalogue, FolderSource, Relation, Warehouse, build_session, scratch
from kinfold.session import create_small_dataframe
from tests.support import CHAIN_TABLES, write_tables

# The tests run thousands of tiny jobs, for which the optimising JIT compiler never pays off.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
READ_ONLY_FIXTURES = {
    "spark",
    "frame",
    "chain",
    "catalogue",
    "data_root",
    "small",
    "large",
    "tmp_path_factory",
}
_OUTCOME_KEY = pytest.StashKey()


def _get_parameters(item):
    return item.callspec.params if hasattr(item, "callspec") else {}


def _get_fixture_names(item):
    return signature(item.obj).parameters.keys() - _get_parameters(item).keys()


def _is_read_only(item):
    return set() < _get_fixture_names(
        item
    ) <= READ_ONLY_FIXTURES and not is_hypothesis_test(item.obj)


def pytest_pyfunc_call(pyfuncitem):
    """Run all read-only tests concurrently, since each uses so little data that most cores stay idle."""
    if not _is_read_only(pyfuncitem):
        return None
    if _OUTCOME_KEY not in pyfuncitem.stash:
        request = pyfuncitem.funcargs["request"]
        with ThreadPoolExecutor(6) as pool:
            for item in filter(_is_read_only, pyfuncitem.session.items):
                fixtures = {
                    name: request.getfixturevalue(name)
                    for name in _get_fixture_names(item)
                }
                item.stash[_OUTCOME_KEY] = pool.submit(
                    item.obj, **fixtures, **_get_parameters(item)
                )
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{FAST_JIT_OPTIONS} -Dderby.stream.error.file={base_dir}/derby.log",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large(data_root):
    """Return the path of a dataset too large for sketches and samples to retain every value."""
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture(scope="session")
def chain_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("chain"), CHAIN_TABLES)


@pytest.fixture(scope="session")
def chain(spark, chain_dir):
    return FolderSource(spark, chain_dir, only=["customers", "orders", "details"])


@pytest.fixture(scope="session")
def catalogue():
    return Catalogue(
        [
            Relation("customers", ("customerid",), "orders", ("customerid",), 1),
            Relation("orders", ("orderid",), "details", ("orderid",), 2),
        ]
    )


@pytest.fixture
def warehouse(chain, tmp_path):
    return Warehouse(chain, str(tmp_path / "warehouse"))


@pytest.fixture
def saved_sizes(monkeypatch):
    """Return a list that records the row count of every scratch table written."""
    row_counts, original_save = [], scratch.save

    def save_and_count(*args, **kwargs):
        saved = original_save(*args, **kwargs)
        row_counts.append(saved.n_rows)
        return saved

    monkeypatch.setattr(scratch, "save", save_and_count)
    return row_counts


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a session config value for the duration of the test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcast joins so that joins shuffle, as they would with large key sets."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

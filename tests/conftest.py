import os
from contextlib import contextmanager
from itertools import count

import pytest
from tests.support import SimulatedCrash, write_tables
from wattshed.session import build_session
from wattshed.sinks.table import StoredTable


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST to catch steps that convert naive timestamps through the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the sample datasets. Tests that need it are skipped if TEST_DATA_DIR is unset."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Return the path to a realistic sample dataset covering ten areas."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def inputs(tmp_path_factory):
    """Return a factory that writes tables to a new input directory and returns its path. Omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("inputs"), **tables)


@pytest.fixture
def stopping_after(monkeypatch):
    """Return a context manager that simulates a crash right after the n-th write, counted across all tables."""

    @contextmanager
    def crash_after(n_writes):
        write_counter = count(1)

        def inject_crash(write):
            def wrapper(table, df):
                write_number = next(write_counter)
                if write_number <= n_writes:
                    write(table, df)
                if write_number >= n_writes:
                    raise SimulatedCrash("stopped on purpose")

            return wrapper

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            for method_name in ("append", "_overwrite_partitions"):
                patch.setattr(
                    StoredTable,
                    method_name,
                    inject_crash(getattr(StoredTable, method_name)),
                )
            yield

    return crash_after

import os
import tempfile

import duckdb
import pytest

from ledgerline.session import build_session
from ledgerline.tables import FILING_TABLES

TABLES = FILING_TABLES + ("pages",)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 8,
                            spark__sql__warehouse__dir=tempfile.mkdtemp(prefix="ledgerline-warehouse-"))
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


def duck_views(scale: str):
    """A DuckDB connection with one view per table of ``scale``."""
    con = duckdb.connect()
    base = data_dir(scale)
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck():
    """DuckDB views over the sf0.01 tables, keyed by table name."""
    con = duck_views("sf0.01")
    yield con
    con.close()


@pytest.fixture(scope="session")
def duck_by_scale():
    cons = {}

    def get(scale: str):
        if scale not in cons:
            cons[scale] = duck_views(scale)
        return cons[scale]

    yield get
    for c in cons.values():
        c.close()


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return data_dir("sf0.01")

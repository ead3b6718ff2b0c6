import os

import duckdb
import pytest

from creditflow.session import build_session

TABLES = ["fx_daily", "companies", "requests", "payment_headers", "payments", "deals", "bids",
          "notices", "loans", "ledger", "watch_lists", "cash_rows", "investor_payouts", "targets"]


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "creditflow-tests", shuffle_partitions=8,
                      extra={"spark.driver.memory": "8g"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


def duck_views(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(root):
    con = duck_views(root)
    yield con
    con.close()


@pytest.fixture(scope="session")
def odd_root():
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-data folder")
    return path


@pytest.fixture(scope="session")
def odd_duck(odd_root):
    con = duck_views(odd_root)
    yield con
    con.close()

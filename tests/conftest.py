"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerkit.session import get_session

PROJECT_TABLES = ("ledger_postings", "budget_lines", "opening_balances", "order_cases", "accounts", "pnl_rows",
                  "dim_members", "properties", "floor_areas", "employments", "work_times", "fte_facts")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="ledgerkit-warehouse-")
    # The embedded database used by the JDBC test writes its log next to the warehouse.
    derby_log = os.path.join(warehouse, "derby.log")
    session = get_session("local[*]", shuffle_partitions=8, extra={
        "spark.sql.warehouse.dir": warehouse,
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={derby_log}",
    })
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerkit-checkpoint-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str):
    import duckdb
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck_by_folder():
    cons = {}

    def get(folder: str):
        if folder not in cons:
            cons[folder] = duck(folder)
        return cons[folder]

    yield get
    for con in cons.values():
        con.close()

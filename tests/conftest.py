import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from shelfwise.session import build_session

TABLES = ["rating", "rating_line", "reader", "book", "book_payload", "tag", "pred", "proxy_add",
          "fetch_log", "endpoint_page", "saved_list"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="shelfwise-tests-")
    session = build_session("local[4]", "shelfwise-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": work,
                                   "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    root = data_dir("sf0.01")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (0, "")
        return (1, round(value, 9))
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return (1, value.isoformat())
    if hasattr(value, "isoformat"):
        if getattr(value, "tzinfo", None) is not None:
            value = value.astimezone(tz=None).replace(tzinfo=None)
        return (1, value.isoformat())
    if isinstance(value, bool):
        return (1, int(value))
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, int):
        return (1, float(value))
    return (1, str(value))


def rows_of(records) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in records)


def assert_same_rows(spark_df, duck_rel, columns=None):
    """Order-insensitive equality of a Spark result and a DuckDB result."""
    columns = columns or spark_df.columns
    got = rows_of([tuple(r[c] for c in columns) for r in spark_df.collect()])
    want_df = duck_rel.df()
    assert list(want_df.columns) == list(columns), (list(want_df.columns), columns)
    want = rows_of([tuple(None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT
                          else (None if v is pd.NA else v) for v in r)
                    for r in want_df.itertuples(index=False, name=None)])
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a[1], float) and isinstance(b[1], float):
                assert math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)

"""Each table job against its reference SQL, run by DuckDB over the same Parquet tables."""

import duckdb
import pytest

from ticklake.plans import history, tables

JOBS = {
    n[: -len("_SQL")].lower(): module
    for module in (tables, history)
    for n in dir(module)
    if n.endswith("_SQL") and callable(getattr(module, n[: -len("_SQL")].lower(), None))
}


TIES_FREE = {"preview"}


def _norm(rows):
    def cell(x):
        if isinstance(x, (bytes, bytearray, memoryview)):
            return bytes(x)
        if isinstance(x, list):
            return tuple(x)
        return x

    return sorted((tuple(cell(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, folder, name):
    con = duckdb.connect()
    for t in ("quote_snapshots", "store_cells", "feed_calendar"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    expected = _norm(con.execute(getattr(JOBS[name], name.upper() + "_SQL")).fetchall())
    got = _norm(tuple(r) for r in getattr(JOBS[name], name)(spark, folder).collect())
    if name in TIES_FREE:
        # Which of several rows tied on the key are shown is free; the keys are fixed.
        got, expected = [r[:1] for r in got], [r[:1] for r in expected]
    assert got == expected

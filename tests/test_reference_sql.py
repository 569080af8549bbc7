"""The TSV jobs equal their reference SQL, run with DuckDB on the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from sorted_rows import rows
from vinylgraph.plans import previous_files as pf
from vinylgraph.plans.sql import standalone_sql

TABLES = ["artist_lines", "release_lines", "track_lines"]
JOBS = {
    "read_releases_tsv": pf.read_releases_tsv,
    "read_tracks_tsv": pf.read_tracks_tsv,
    "tsv_quarantine": pf.tsv_quarantine,
    "oldest_release_per_master": pf.oldest_release_per_master,
}


def _duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    got = JOBS[name](spark, root)
    res = _duck(root).execute(standalone_sql(name))
    cols = [d[0] for d in res.description]
    want = sorted(
        (tuple(_norm(v) for v in r) for r in res.fetchall()),
        key=lambda r: tuple((v is None, 0 if v is None else v) for v in r),
    )
    assert rows(got, *cols) == want

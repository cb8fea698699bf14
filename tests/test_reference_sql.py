"""Each job against its DuckDB reference statement over the same feed tables."""

import math

import duckdb
import pytest

from courtline import jobs
from courtline.plans.sql import PIECES, reference_sql

FEEDS = ("team_list", "rosters", "game_list", "player_box", "team_box", "player_directory", "player_log")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "as_tuple"):
        return float(v)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", sorted(PIECES))
def test_job_matches_reference_sql(spark, folder, name):
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(reference_sql(name))
    cols = [d[0] for d in cur.description]
    expected = sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=repr)
    got = getattr(jobs, name)(spark, folder).select(*cols).collect()
    actual = sorted((tuple(_norm(x) for x in r) for r in got), key=repr)
    assert actual == expected

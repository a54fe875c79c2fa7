"""The column profile against exact counts: rows and nulls exact, distinct estimates within 5%
(within 1 below 20 distinct values)."""

from __future__ import annotations

import duckdb
import pytest

from recordshift import jobs
from recordshift.sources.extract import SOURCE_SCHEMAS


def _exact(source_dir):
    con = duckdb.connect()
    out = {}
    for table, schema in SOURCE_SCHEMAS.items():
        path = f"{source_dir}/{table}.parquet"
        for f in schema.fields:
            rows, nulls, distinct = con.execute(
                f"SELECT count(*), count(*) - count(\"{f.name}\"), count(DISTINCT \"{f.name}\") FROM read_parquet('{path}')"
            ).fetchone()
            out[(table, f.name)] = (rows, nulls, distinct)
    return out


@pytest.mark.parametrize("extract", ["odd", "sf0.01"])
def test_profile_is_exact_where_promised_and_close_elsewhere(spark, data_root, extract):
    source_dir = f"{data_root}/{extract}"
    exact = _exact(source_dir)
    got = {(r.table_name, r.column_name): r for r in jobs.approx_column_profile(spark, source_dir).collect()}
    assert set(got) == set(exact)
    for key, (rows, nulls, distinct) in exact.items():
        r = got[key]
        assert (r.rows, r.nulls) == (rows, nulls), key
        bound = 1 if distinct < 20 else 0.05 * distinct
        assert abs(r.approx_distinct - distinct) <= bound, (key, r.approx_distinct, distinct)

"""Every query with reference SQL returns the same rows as DuckDB running that SQL.

Runs on the dirty sample (nulls, repeated rows, repeated keys, revisions).
"""

import pytest

from support import duck_rows, same_rows
from terrastat import jobs
from terrastat.oracle import oracle_queries

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    cols, expected = duck_rows(odd_dir, ORACLES[name])
    assert list(df.columns) == list(cols)
    ok, msg = same_rows([tuple(r) for r in df.collect()], expected)
    assert ok, msg

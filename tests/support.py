"""Helpers shared by the tests: DuckDB reference runs and row-set comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import duckdb

TABLES = ["observations", "territories", "communes", "boundaries", "label_aliases"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _split(row):
    key, floats = [], []
    for v in row:
        v = _norm(v)
        if isinstance(v, float):
            floats.append(v)
            key.append("<f>")
        else:
            key.append(repr(v))
            floats.append(None)
    return tuple(key), floats


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)


def same_rows(actual: list[tuple], expected: list[tuple], rel=1e-9) -> tuple[bool, str]:
    """Multiset equality; floats compared with a relative tolerance.

    Rows are matched on their non-float fields, then float fields pairwise in
    sorted order.
    """
    if len(actual) != len(expected):
        return False, f"row count {len(actual)} != {len(expected)}"
    ga, ge = defaultdict(list), defaultdict(list)
    for r in actual:
        k, f = _split(r)
        ga[k].append(f)
    for r in expected:
        k, f = _split(r)
        ge[k].append(f)
    if ga.keys() != ge.keys():
        missing = list(set(ge) - set(ga))[:3]
        extra = list(set(ga) - set(ge))[:3]
        return False, f"keys differ; missing {missing}; extra {extra}"
    for k in ga:
        def sort_key(fl):
            return [(-1e308 if x is None else x) for x in fl]

        xa, xe = sorted(ga[k], key=sort_key), sorted(ge[k], key=sort_key)
        if len(xa) != len(xe):
            return False, f"multiplicity differs for {k}"
        for fa, fe in zip(xa, xe):
            for a, b in zip(fa, fe):
                if a is None and b is None:
                    continue
                if (a is None) != (b is None) or not _close(a, b, rel):
                    return False, f"value differs for {k}: {fa} vs {fe}"
    return True, ""

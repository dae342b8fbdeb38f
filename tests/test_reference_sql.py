"""Each job that has reference SQL must give the same rows as that SQL run on DuckDB."""

import collections
import decimal
import json
import os

import duckdb
import pytest

from reqflow.jobs import accounts, cycle, fulfilment, worklist

CASES = {
    name[:-4].lower(): (module, getattr(module, name))
    for module in (worklist, accounts, fulfilment, cycle)
    for name in dir(module)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(module, name[:-4].lower())
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    return v


def _rows(name, rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    if name == "checkout_payloads":
        out = [(a, b, json.dumps(json.loads(c), sort_keys=True)) for a, b, c in out]
    return collections.Counter(out)


def _duck(folder):
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.fixture(scope="module")
def folders(data_root):
    found = [os.path.join(data_root, "sf0.01")]
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    for candidate in (os.path.join(data_root, "odd"), odd):
        if os.path.isdir(candidate):
            found.append(candidate)
            break
    return [(f, _duck(f)) for f in found]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folders, name):
    module, sql = CASES[name]
    job = getattr(module, name)
    for folder, con in folders:
        got = job(spark, folder)
        result = con.execute(sql)
        assert got.columns == [c[0] for c in result.description], folder
        assert _rows(name, got.collect()) == _rows(name, result.fetchall()), folder

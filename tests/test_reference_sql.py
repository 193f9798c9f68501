"""Each query that has reference SQL must return the same rows as DuckDB.

The pairs are found by name: a function ``name`` and a constant
``NAME_SQL`` in the same module. Run on the sf0.01 tables and on the
small table copy with nulls, repeated rows and repeated keys.
"""

import importlib

import pytest
from conftest import assert_same_rows, duck

MODULES = [
    "tillwise.plans.invoice_reports",
    "tillwise.plans.prepare",
    "tillwise.plans.score_reports",
    "tillwise.plans.product_rules",
    "tillwise.plans.segmentation",
    "tillwise.plans.neighborhoods",
    "tillwise.plans.ingest",
    "tillwise.plans.returns",
]


def _pairs():
    out = []
    for mod_name in MODULES:
        try:
            mod = importlib.import_module(mod_name)
        except ModuleNotFoundError:
            continue
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{mod_name.rsplit('.', 1)[1]}.{fn.__name__}"))
    return out


@pytest.mark.parametrize("fn,sql", _pairs())
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, tables, fn, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(fn(spark, tables_dir), duck(tables_dir, sql))

"""Every catalogued job that states its result in SQL must return the same
rows as DuckDB running that SQL over the same tables."""

import importlib
import pkgutil

import pytest

import sparkwright.catalog as catalog_pkg
from oracle import assert_same, data_root, duck


def _pairs():
    out = []
    for mod_info in pkgutil.iter_modules(catalog_pkg.__path__):
        mod = importlib.import_module(f"sparkwright.catalog.{mod_info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=attr[:-4].lower()))
    return out


@pytest.fixture(scope="module")
def cons():
    return {}


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", _pairs())
def test_matches_sql(spark, cons, where, fn, sql):
    root = data_root(where)
    if where not in cons:
        cons[where] = duck(root)
    assert_same(fn(spark, root), cons[where], sql)

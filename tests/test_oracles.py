"""Every query with a `*_SQL` statement returns what the statement returns."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import cbcflow.plans
import cbcflow.streaming
from tests.oracle import compare, duck


def _pairs():
    out = []
    mods = [(f"cbcflow.plans.{i.name}", i.name) for i in pkgutil.iter_modules(cbcflow.plans.__path__)]
    mods += [(f"cbcflow.streaming.{i.name}", f"streaming.{i.name}") for i in pkgutil.iter_modules(cbcflow.streaming.__path__)]
    for modname, label in mods:
        mod = importlib.import_module(modname)
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{label}.{fn.__name__}"))
    return out


_CONNECTIONS: dict[str, object] = {}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", _pairs())
def test_matches_sql(spark, fn, sql, which):
    """On the regular tables and on the odd copy (NULLs, repeated rows and keys, ties)."""
    import os

    from tests.conftest import data_root

    folder = os.path.join(data_root(), which)
    con = _CONNECTIONS.setdefault(folder, duck(folder))
    ok, msg = compare(fn(spark, folder), con, sql)
    assert ok, msg

"""Every job that has an SQL statement of its result agrees with it on DuckDB.

A job ``name`` in a module of :mod:`panelcast.plans` is paired with the
module constant ``NAME_SQL``. The comparison runs on the small copy of the
tables that holds nulls, repeated rows and repeated keys, and on the
smallest scale of the regular tables.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import panelcast.plans
from support import assert_matches_sql


def _pairs():
    out = []
    for info in pkgutil.iter_modules(panelcast.plans.__path__):
        if info.name.startswith("_"):
            continue
        mod = importlib.import_module(f"panelcast.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and isinstance(getattr(mod, attr), str):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, attr), id=f"{info.name}.{fn.__name__}"))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_its_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_its_sql_on_small_tables(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)

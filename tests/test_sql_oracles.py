"""Every job with a reference SQL statement beside it must return the same multiset of rows as
DuckDB running that SQL over the same tables, on regular and on odd data (nulls, copies)."""

import importlib
import pkgutil

import pytest

import cellstream.plans as plans_pkg
from tests.compare import assert_same_rows


def _jobs_with_sql():
    found = []
    for mod in pkgutil.iter_modules(plans_pkg.__path__):
        m = importlib.import_module(f"cellstream.plans.{mod.name}")
        for name in dir(m):
            if name.endswith("_SQL") and isinstance(getattr(m, name), str):
                fn = name[:-4].lower()
                if hasattr(m, fn):
                    found.append(pytest.param(m, fn, id=f"{mod.name}.{fn}"))
    return found


@pytest.mark.parametrize("module,fn", _jobs_with_sql())
def test_job_matches_sql(spark, sf_dir, duck, module, fn):
    df = getattr(module, fn)(spark, sf_dir)
    n = assert_same_rows(df, duck, getattr(module, fn.upper() + "_SQL"))
    assert n > 0


@pytest.mark.parametrize("module,fn", _jobs_with_sql())
def test_job_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, module, fn):
    df = getattr(module, fn)(spark, odd_dir)
    assert_same_rows(df, duck_odd, getattr(module, fn.upper() + "_SQL"))

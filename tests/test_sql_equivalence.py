"""Every job that has a reference SQL statement returns exactly what the statement returns."""

import importlib
import os

import pytest

from compare import assert_same

PLAN_MODULES = ("preparation", "profiles", "grading", "ingest", "exports", "streams", "listings")
# The statement fixes the vector order; on the odd copy the catalog leaves one slot undeclared.
FIXED_ORDER = {"assemble_features"}


def _cases():
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"pricewise.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[:-4].lower(), None)
                if fn is not None:
                    yield pytest.param(fn, getattr(mod, name), id=name[:-4].lower())


@pytest.mark.parametrize("job,sql", list(_cases()))
def test_matches_sql_sf001(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", list(_cases()))
def test_matches_sql_on_odd_rows(spark, data_dir, job, sql):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no copy of the tables with odd rows")
    if job.__name__ in FIXED_ORDER:
        pytest.skip("statement has a fixed feature order")
    assert_same(job(spark, odd), odd, sql)

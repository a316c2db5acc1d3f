"""Every job that has reference SQL returns exactly the SQL's rows, on the small tables
and on the copy with NULLs, repeated rows and repeated keys."""

import importlib
import os
import pkgutil

import pytest

import starhouse.jobs
from tests.conftest import duckdb_over
from tests.helpers import as_bag, normalize

ORDERED = {"top_customers", "preview_customers"}


def _pairs():
    pairs = []
    for info in pkgutil.iter_modules(starhouse.jobs.__path__):
        module = importlib.import_module(f"starhouse.jobs.{info.name}")
        for name in dir(module):
            if name.endswith("_SQL") and name.isupper():
                fn = getattr(module, name[:-4].lower(), None)
                if callable(fn):
                    pairs.append((name[:-4].lower(), fn, getattr(module, name)))
    return sorted(pairs, key=lambda p: p[0])


PAIRS = _pairs()


def test_registry_is_large():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, data_dir, folder, name, job, sql):
    root = os.path.join(data_dir, folder)
    got = [tuple(r) for r in job(spark, root).collect()]
    expected = duckdb_over(root).execute(sql).fetchall()
    if name in ORDERED:
        assert [tuple(normalize(v) for v in r) for r in got] == [tuple(normalize(v) for v in r) for r in expected]
    else:
        assert as_bag(got) == as_bag(expected)

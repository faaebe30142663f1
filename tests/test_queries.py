"""Every job with a reference statement gives the same rows as DuckDB on the given tables."""

import os

import pytest

from shoplake.plans import analytics, build, prices, quality
from tests.compare import compare

MODULES = [build, analytics, quality, prices]
CASES = sorted((name[:-4].lower(), getattr(m, name)) for m in MODULES for name in dir(m)
               if name.endswith("_SQL") and name.isupper() and not name.startswith("KEPT_")
               and name != "SESSION_CANONICAL_SQL" and callable(getattr(m, name[:-4].lower(), None)))


# sf0.01: the regular small tables; odd: a small copy with NULLs, repeated rows and repeated keys.
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, scale, name, sql):
    job = next(getattr(m, name) for m in MODULES if hasattr(m, name))
    folder = f"{data_root}/{scale}"
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is not present")
    ok, msg = compare(job(spark, folder), folder, sql)
    assert ok, msg


def test_cases_found():
    assert len(CASES) >= 40

"""Every table-level report equals its reference SQL run by DuckDB over the same tables, on the
smallest scale and on the copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from callsift.plans import files, history, loading, usage
from compare import assert_same, duck

MODULES = [usage, files, loading, history]
CASES = [
    (m, name[: -len("_SQL")].lower())
    for m in MODULES
    for name in dir(m)
    if name.endswith("_SQL") and callable(getattr(m, name[: -len("_SQL")].lower(), None))
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return root, duck(root)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference(spark, tables, module, name):
    root, con = tables
    assert_same(getattr(module, name)(spark, root), con, getattr(module, f"{name.upper()}_SQL"))


def test_cases_cover_reports():
    assert len(CASES) >= 45

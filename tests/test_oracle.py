"""Every job with a DuckDB statement of its result is checked against that statement.

A job ``name`` in a jobs module is paired with the module constant ``NAME_SQL``.
"""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same
from tidecast.plans import backtests, forecasts, panel, pos, prices, runs

MODULES = (panel, pos, runs, prices, backtests, forecasts)

# Jobs that publish files are compared too; they write under the session's scratch root.
PAIRS = sorted(
    (mod.__name__.rsplit(".", 1)[-1], name[: -len("_SQL")].lower())
    for mod in MODULES for name in dir(mod)
    if name.endswith("_SQL") and callable(getattr(mod, name[: -len("_SQL")].lower(), None))
)

FOLDERS = os.environ.get("ORACLE_FOLDERS", "odd,sf0.01").split(",")


def test_pairs_found():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("module,job", PAIRS)
def test_job_matches_sql(spark, data_root, folder, module, job):
    mod = {m.__name__.rsplit(".", 1)[-1]: m for m in MODULES}[module]
    data_dir = os.path.join(data_root, folder)
    result = getattr(mod, job)(spark, data_dir)
    assert_same(result, getattr(mod, job.upper() + "_SQL"), data_dir)

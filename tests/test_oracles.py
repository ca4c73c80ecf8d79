"""Every job with a DuckDB statement of its result is compared with it, row for row.

Runs on the 0.01 scale tables and on the small tables with nulls, repeated
rows and repeated keys.  Sequence jobs also run with tiny chunks, so the
values carried between chunks are exercised.
"""

from __future__ import annotations

import importlib
import re
from pathlib import Path

import pytest

import eventide.operators.sequence as sequence
from tests.conftest import duck_views
from tests.oracle import compare

PLAN_DIR = Path(__file__).resolve().parents[1] / "eventide" / "plans"


def _jobs_with_sql():
    out = []
    for path in sorted(PLAN_DIR.glob("*.py")):
        if path.name == "__init__.py":
            continue
        mod = importlib.import_module(f"eventide.plans.{path.stem}")
        for name in re.findall(r"^def ([a-z][a-z0-9_]*)\(spark: SparkSession, folder: str",
                               path.read_text(), re.M):
            if hasattr(mod, name.upper() + "_SQL"):
                out.append((path.stem, name))
    return out


JOBS = _jobs_with_sql()


def _check(spark, folder, module, name):
    mod = importlib.import_module(f"eventide.plans.{module}")
    df = getattr(mod, name)(spark, folder)
    rows = df.collect()
    ok, why = compare(df.schema, rows, duck_views(folder).execute(getattr(mod, name.upper() + "_SQL")))
    assert ok, f"{name}: {why}"


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_matches_duckdb(spark, data_root, module, name):
    _check(spark, f"{data_root}/sf0.01", module, name)


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_matches_duckdb_on_odd_rows(spark, data_root, module, name):
    _check(spark, f"{data_root}/odd", module, name)

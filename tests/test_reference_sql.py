"""Every job with a reference SQL statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import importlib

import pytest

from tests.helpers import assert_same

MODULES = ["medallion", "sales", "history", "text", "versioned", "catalog", "quality"]
# Processing-time columns are left open, so they are not compared.
OPEN_COLUMNS = {
    "build_silver": ("silver_ts",),
    "build_gold": ("gold_ts",),
    "gold_after_corrections": ("gold_ts",),
    "keep_gold_current": ("gold_ts",),
    "run_medallion": ("gold_ts",),
    "ingest_bronze_batches": ("ingestion_ts",),
    "idempotent_batch_append": ("ingestion_ts",),
    "replace_resent_files": ("ingestion_ts",),
}


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"lakeloom.jobs.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_") and hasattr(mod, name[:-4].lower()):
                out.append((m, name[:-4].lower()))
    return out


CASES = _cases()


def test_every_module_has_cases():
    assert len(CASES) >= 85


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,query", CASES)
def test_matches_reference_sql(spark, data_root, module, query, scale):
    mod = importlib.import_module(f"lakeloom.jobs.{module}")
    data_dir = f"{data_root}/{scale}"
    df = getattr(mod, query)(spark, data_dir)
    assert_same(df, data_dir, getattr(mod, query.upper() + "_SQL"), OPEN_COLUMNS.get(query, ()))

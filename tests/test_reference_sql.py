"""Every query that has reference SQL returns the same rows as DuckDB over the same tables."""

import importlib

import pytest

from tests.compare import assert_same_rows, duckdb_rows

MODULES = ["prose", "weather", "patents", "temperatures", "payroll", "patients", "listens", "calls", "suggestions"]


def _pairs():
    for m in MODULES:
        mod = importlib.import_module(f"linemill.plans.{m}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and hasattr(mod, attr[:-4].lower() + "_query"):
                yield pytest.param(mod, attr[:-4].lower(), id=f"{m}.{attr[:-4].lower()}")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod,name", list(_pairs()))
def test_matches_reference_sql(spark, data_dir, scale, mod, name):
    tables = f"{data_dir}/{scale}"
    got = getattr(mod, name + "_query")(spark, tables)
    assert_same_rows(got, duckdb_rows(tables, getattr(mod, name.upper() + "_SQL")))

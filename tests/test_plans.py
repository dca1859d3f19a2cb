"""Plan shape: JVM-side expressions only, pruned scans, no needless shuffles."""

import importlib
import re

import pytest

MODULES = ["prose", "weather", "patents", "temperatures", "payroll", "patients", "listens", "calls", "suggestions"]
KEY = b"0123456789abcdef"  # test-only key


def _queries():
    for m in MODULES:
        mod = importlib.import_module(f"linemill.plans.{m}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_query") and attr not in ("patent_descendant_counts_query", "patent_chain_depth_query"):
                yield pytest.param(mod, attr, id=f"{m}.{attr[:-6]}")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _run(mod, attr, spark, tables):
    fn = getattr(mod, attr)
    try:
        return fn(spark, tables)
    except TypeError:
        return fn(spark, tables, KEY)


@pytest.mark.parametrize("mod,attr", list(_queries()))
def test_no_python_and_pruned_scan(spark, data_dir, mod, attr):
    plan = _plan(_run(mod, attr, spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        cols = {c.split(":")[0] for c in schema.split(",")}
        used = {"line_id", "file_name", "value"} | ({"line_no"} if attr == "word_index_query" else set())
        assert cols <= used, schema


def test_deidentify_needs_no_key_shuffle(spark, data_dir):
    from linemill.plans import patients

    assert "Exchange" not in _plan(patients.deidentify_records_query(spark, f"{data_dir}/sf0.001", KEY))


def test_hot_cold_days_reads_the_table_once(spark, data_dir):
    from linemill.plans import weather

    plan = _plan(weather.hot_cold_days_query(spark, f"{data_dir}/sf0.001"))
    assert plan.count("Scan parquet") == 1


def test_each_line_is_split_once(spark, data_dir):
    from linemill.plans import calls, listens

    for df in (listens.unique_listeners_query(spark, f"{data_dir}/sf0.001"),
               calls.heavy_callers_query(spark, f"{data_dir}/sf0.001")):
        assert _plan(df).count("split(") == 1


AGGREGATING = [
    ("prose", "word_count_query"), ("prose", "word_document_frequency_query"), ("weather", "hot_cold_days_query"),
    ("patents", "sub_patent_count_query"), ("temperatures", "max_temperature_query"), ("payroll", "average_salary_query"),
    ("listens", "unique_listeners_query"), ("listens", "approx_unique_listeners_query"), ("calls", "heavy_callers_query"),
    ("calls", "duplicate_call_lines_query"), ("calls", "minutes_received_by_callee_query"),
]


@pytest.mark.parametrize("module,attr", AGGREGATING)
def test_aggregates_combine_before_every_shuffle_on_their_keys(spark, data_dir, module, attr):
    # A key holding a third of all rows must leave each task as one partial row:
    # every hash exchange on the grouping keys sits above a partial aggregate.
    mod = importlib.import_module(f"linemill.plans.{module}")
    plan = _plan(getattr(mod, attr)(spark, f"{data_dir}/sf0.001"))
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line and "line_id" not in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            assert "Aggregate" in below, (line, below)

"""Physical plans: one shuffle for all metrics, one parse per message, no Python on rows."""

from __future__ import annotations

import re

from edgetally.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_multi_metric_one_shuffle(spark, sf001):
    plan = _plan(jobs.multi_metric(spark, sf001))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert plan.count("from_json") == 1
    assert "partial_count" in plan


def test_no_python_udfs_in_jobs(spark, sf001):
    for name in ("multi_metric", "enriched_count_pssc", "export_documents", "route_rate", "rejected_records",
                 "lookup_history", "stale_published_windows"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan, name


def test_time_range_reaches_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = _plan(jobs.time_range(spark, sf001))
    assert "GreaterThanOrEqual(window_start_ms,1747137000000)" in plan.replace(" ", "")
    assert "LessThanOrEqual(window_start_ms,1747137600000)" in plan.replace(" ", "")


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.windowed_count(spark, sf001))
    assert "ReadSchema: struct<value:string>" in plan


def _final_plan(df) -> str:
    df.collect()
    return _plan(df).split("+- == Initial Plan ==")[0]


def test_parse_counts_in_final_plans(spark, sf001):
    # The main parse is the only from_json that names single quotes.
    marker = "allowSingleQuotes"
    assert _final_plan(jobs.route_rate(spark, sf001)).count(marker) == 1
    assert _final_plan(jobs.multi_metric(spark, sf001)).count(marker) == 1
    enriched = _final_plan(jobs.enriched_count_pssc(spark, sf001))
    assert enriched.count(marker) == 2
    assert "ReusedExchange" in enriched

"""Physical plans stay in the JVM and never funnel a table through one task."""

import os
import re

import pytest

from clickworks.plans import tables

BATCH = [
    "read_click_log",
    "attach_clicks",
    "mark_clicks",
    "click_log_bad_lines",
    "validate_feedback",
    "stamp_feedback",
    "decode_sessions",
    "drop_malformed_events",
    "clicks_by_rank",
    "encode_sessions",
    "rank_counts_json",
    "latest_rank_counts",
    "explode_impressions",
    "assign_record_ids",
    "merge_history",
    "m_step_attractiveness",
    "e_step_examination",
    "attractiveness_params",
    "number_candidates",
    "click_probability",
    "rerank_results",
    "rerank_queries",
    "ranked_pages_json",
    "read_sessions_json",
    "compact_sessions",
    "apply_click_rules",
    "synthesize_sessions",
    "click_through_by_rank",
]
PYTHON_OPERATORS = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_plans_have_no_python_and_no_single_partition_window(spark, data_root, name):
    plan = _plan(getattr(tables, name)(spark, os.path.join(data_root, "sf0.001")))
    for op in PYTHON_OPERATORS:
        assert op not in plan, op
    if "Window " in plan:
        assert "SinglePartition" not in plan


def _scanned_columns(plan):
    cols = []
    for m in re.finditer(r"FileScan parquet \[([^\]]*)\]", plan):
        cols.append(sorted(c.split("#")[0] for c in m.group(1).split(",")))
    return cols


def test_scans_read_only_needed_columns(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    assert _scanned_columns(_plan(tables.clicks_by_rank(spark, root))) == [["value"]]
    assert _scanned_columns(_plan(tables.m_step_examination(spark, root))) == [["results"]]
    assert _scanned_columns(_plan(tables.latest_rank_counts(spark, root))) == [["msg_offset", "value"]]


def test_compaction_limits_rows_before_the_shuffle(spark, data_root):
    plan = _plan(tables.compact_sessions(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("WindowGroupLimit") >= 2

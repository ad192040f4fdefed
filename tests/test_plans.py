"""Plan shape: no cartesian products, nested-loop joins or Python UDFs on the main paths."""

from __future__ import annotations

import pytest

from conftest import data_root
from touchline.plans import event_feed_reports, feed_staging, model_reports

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

QUERIES = [
    event_feed_reports.team_event_type_counts,
    feed_staging.stage_f24_rows,
    feed_staging.stage_squad_players,
    feed_staging.stage_result_matches,
    model_reports.check_foreign_keys,
    model_reports.frequent_qualifier_values,
    model_reports.event_sequence_gaps,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_shape(spark, query):
    df = query(spark, str(data_root() / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [w for w in FORBIDDEN if w in plan]


def test_landing_scan_prunes_and_pushes_filters(spark):
    df = feed_staging.stage_result_teams(spark, str(data_root() / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "StringEndsWith(path,-results.xml)" in plan

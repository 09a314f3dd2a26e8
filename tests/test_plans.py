"""Plan shape: no Python evaluation, filters and columns reach the scan,
dimension joins broadcast, the speed views come from one aggregate."""

from __future__ import annotations

import pytest

from sitepulse.plans import dispatch, lambda_serving, reports, star_serving


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [lambda_serving.lambda_site_actions_disjoint, lambda_serving.lambda_unique_visitors_latest,
        star_serving.star_site_actions, star_serving.star_unique_visitors, reports.request_latency_by_route,
        reports.parse_request_log, reports.lineage_coverage_audit, dispatch.query_backend_dispatch]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_star_filters_and_columns_reach_the_scan(spark, sf001):
    plan = plan_of(star_serving.star_site_actions(spark, sf001))
    assert "PushedFilters: [IsNotNull(timestamp_ms), GreaterThan(timestamp_ms," in plan
    assert "ReadSchema: struct<timestamp_ms:bigint,site_id:int,action_type_id:int>" in plan
    assert "BroadcastHashJoin" in plan


def test_batch_bucket_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(lambda_serving.lambda_unique_visitors_as_of(spark, sf001))
    assert "LessThan(timestamp_bucket," in plan
    assert "ReadSchema: struct<timestamp_bucket:bigint,visitor:string,site:string>" in plan


def test_topic_scan_reads_only_the_value(spark, sf001):
    plan = plan_of(lambda_serving.speed_actions_view(spark, sf001))
    assert "ReadSchema: struct<value:string>" in plan


@pytest.mark.parametrize("job", [reports.slowest_requests_top_k, reports.site_top_k_daily],
                         ids=["slowest_requests_top_k", "site_top_k_daily"])
def test_top_k_is_limited_before_the_shuffle(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "WindowGroupLimit" in plan and ", Partial" in plan

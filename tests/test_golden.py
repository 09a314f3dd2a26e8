"""A hand-checked scenario of three sites over three hourly buckets, answered
by both backends and both merge modes."""

from __future__ import annotations

import pytest

from sitepulse.operators import star as star_ops
from sitepulse.operators.aggregates import actions_by_bucket, unique_visitors_by_bucket, visitor_estimates
from sitepulse.plans import lambda_serving
from tests.helpers import H0, HOUR, MINUTE, master_df, star_dfs

M = MINUTE
H1, H2 = H0 + HOUR, H0 + 2 * HOUR
NOW = H0 + 150 * M

# (time, site, action, visitor); visitor names are made up for the test.
EVENTS = [
    (H0 + 5 * M, "a", "page_view", "V1"),
    (H0 + 10 * M, "a", "page_view", "V1"),
    (H0 + 20 * M, "b", "page_view", "V1"),
    (H0 + 25 * M, "b", "add_to_favorites", "V5"),
    (H0 + 3_599_999, "a", "comment", "V2"),
    (H0 + 60 * M, "a", "add_to_favorites", "V1"),
    (H0 + 90 * M, "a", "page_view", "V3"),
    (H0 + 105 * M, "a", "comment", "V2"),
    (H0 + 125 * M, "a", "comment", "V4"),
    (H0 + 140 * M, "c", "share", "V6"),
    (H0 + 150 * M, "a", "page_view", "V1"),
]


@pytest.fixture(scope="module")
def layers(spark):
    batch_events = master_df(spark, [e for e in EVENTS if e[0] <= H0 + 130 * M])
    speed_events = master_df(spark, EVENTS)
    return {
        "batch_actions": actions_by_bucket(batch_events),
        "batch_visitors": unique_visitors_by_bucket(batch_events),
        "speed_actions": actions_by_bucket(speed_events),
        "speed_visitors": visitor_estimates(speed_events),
        "star": star_dfs(spark, EVENTS),
    }


def answer(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


@pytest.mark.parametrize("merge,n,expected", [
    ("additive", 0, {"a": (H0, 1, 4, 4), "b": (H0, 2, 0, 2), "c": (H2, 0, 0, 0)}),
    ("additive", 1, {"a": (H2, 0, 2, 1), "b": (H0, 1, 0, 1), "c": (H2, 0, 0, 0)}),
    ("additive", 2, {"a": (H1, 1, 3, 2), "b": (H0, 1, 0, 1), "c": (H2, 0, 0, 0)}),
    ("disjoint", 0, {"a": (H0, 1, 3, 4), "b": (H0, 1, 0, 1), "c": (H2, 0, 0, 0)}),
    ("disjoint", 1, {"a": (H2, 0, 1, 1), "c": (H2, 0, 0, 0)}),
    ("disjoint", 2, {"a": (H1, 1, 2, 2), "c": (H2, 0, 0, 0)}),
])
def test_lambda_site_actions(layers, merge, n, expected):
    got = lambda_serving.site_actions(layers["batch_actions"], layers["speed_actions"], n=n, now_ms=NOW,
                                      merge=merge, horizon_ms=H2)
    assert answer(got) == expected


@pytest.mark.parametrize("i,expected", [
    (0, {"a": (H2, 2), "b": (H0, 2), "c": (H2, 1)}),
    (1, {"a": (H1, 3), "b": (H0, 2)}),
    (2, {"a": (H0, 2), "b": (H0, 2)}),
])
def test_lambda_unique_visitors(layers, i, expected):
    got = lambda_serving.unique_visitors(layers["batch_visitors"], layers["speed_visitors"], i=i, now_ms=NOW)
    assert answer(got) == expected


@pytest.mark.parametrize("n,expected", [
    (0, {"a": (H0 + 5 * M, 1, 3, 4), "b": (H0 + 20 * M, 1, 0, 1), "c": (H0 + 140 * M, 0, 0, 0)}),
    (1, {"a": (H0 + 105 * M, 0, 2, 1), "c": (H0 + 140 * M, 0, 0, 0)}),
    (2, {"a": (H0 + 3_599_999, 1, 3, 2), "c": (H0 + 140 * M, 0, 0, 0)}),
])
def test_star_site_actions(layers, n, expected):
    facts, sites, actions, _ = layers["star"]
    assert answer(star_ops.site_actions(facts, sites, actions, n, NOW)) == expected


@pytest.mark.parametrize("i,expected", [
    (0, {"a": (H0 + 105 * M, 3), "c": (H0 + 140 * M, 1)}),
    (1, {"a": (H0 + 105 * M, 3), "c": (H0 + 140 * M, 1)}),
    (2, {"a": (H0 + 3_599_999, 3)}),
])
def test_star_unique_visitors(layers, i, expected):
    facts, sites, _, visitors = layers["star"]
    assert answer(star_ops.unique_visitors(facts, sites, visitors, i, NOW)) == expected


def test_site_filter_is_exact_and_quote_safe(layers):
    facts, sites, actions, _ = layers["star"]
    assert answer(star_ops.site_actions(facts, sites, actions, 0, NOW, site="A")) == {}
    assert answer(star_ops.site_actions(facts, sites, actions, 0, NOW, site="a' OR '1'='1")) == {}
    got = lambda_serving.site_actions(layers["batch_actions"], layers["speed_actions"], n=0, now_ms=NOW,
                                      site="a", merge="disjoint", horizon_ms=H2)
    assert list(answer(got)) == ["a"]


def test_long_lookback_does_not_overflow(layers):
    got = lambda_serving.site_actions(layers["batch_actions"], layers["speed_actions"], n=597, now_ms=NOW,
                                      merge="disjoint", horizon_ms=H2)
    assert answer(got)["a"] == (H0, 1, 3, 4)


def test_boundaries_at_bucket_start(spark):
    """now exactly at H2 with n = i = 1: lookback excludes H1, as-of returns H0."""
    from sitepulse.operators.serving import filter_recent_buckets

    view = actions_by_bucket(master_df(spark, [(H0 + M, "a", "page_view", "V1"), (H1 + M, "a", "comment", "V1")]))
    assert [r[1] for r in filter_recent_buckets(view, H2).collect()] == [H1]
    got = lambda_serving.site_actions(view, view.limit(0), n=1, now_ms=H2, merge="disjoint", horizon_ms=H2 + HOUR)
    assert answer(got) == {}
    visitors = unique_visitors_by_bucket(master_df(spark, [(H0 + M, "a", "page_view", "V1"),
                                                           (H1 + M, "a", "comment", "V1")]))
    assert answer(lambda_serving.unique_visitors(visitors, visitors, i=1, now_ms=H2)) == {"a": (H0, 1)}


def test_merged_bucket_prefers_batch(spark):
    """A site with batch bucket H2 and speed bucket H1 keeps H2."""
    batch = actions_by_bucket(master_df(spark, [(H2 + M, "a", "page_view", "V1")]))
    speed = actions_by_bucket(master_df(spark, [(H1 + M, "a", "page_view", "V1")]))
    got = lambda_serving.site_actions(batch, speed, n=0, now_ms=H2 + HOUR, merge="additive")
    assert answer(got) == {"a": (H2, 0, 0, 2)}


def test_unknown_site_and_empty_inputs_keep_schema(spark):
    empty = actions_by_bucket(master_df(spark, [])).limit(0)
    got = lambda_serving.site_actions(empty, empty, n=3, now_ms=NOW, site="nope", merge="additive")
    assert got.collect() == []
    assert got.columns == ["site", "timestamp_bucket", "fav_count", "comm_count", "view_count"]

"""One entry point over both backends and both questions of the query API.

``query_backend`` returns a lazy DataFrame; nothing is collected. Backends are
``lambda`` (batch + speed views) and ``rdbms`` (star schema); questions are
``siteActions`` (parameter: number of buckets to look back, ``<= 0`` for all
history) and ``uniqueVisitors`` (parameter: bucket index, 0 for the newest).
Defaults are all sites and 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.config import BUCKET_MS
from sitepulse.operators import star as star_ops
from sitepulse.plans import batch_layer, lambda_serving
from sitepulse.plans.lambda_serving import LAMBDA_HORIZON_MS, LAMBDA_NOW_MS
from sitepulse.schemas import ACTIONS_VIEW, VISITORS_VIEW
from sitepulse.sources import star as star_io
from sitepulse.sources import tables, views
from sitepulse.streaming.speed_layer import speed_paths


@dataclass(frozen=True)
class LambdaSources:
    """The four views of the lambda backend and the batch horizon."""

    batch_actions: DataFrame
    batch_visitors: DataFrame
    speed_actions: DataFrame
    speed_visitors: DataFrame
    horizon_ms: int


@dataclass(frozen=True)
class StarSources:
    """The star schema's fact table and dimensions."""

    facts: DataFrame
    sites: DataFrame
    actions: DataFrame
    visitors: DataFrame


def query_backend(backend: str, question: str, *, now_ms: int, lambda_sources: LambdaSources | None = None,
                  star_sources: StarSources | None = None, site: str = "", param: int = 0,
                  merge: str = "disjoint", bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Answer one API request. Unknown backends or questions raise ValueError."""
    if backend == "lambda":
        if lambda_sources is None:
            raise ValueError("the lambda backend needs its views")
        src = lambda_sources
        if question == "siteActions":
            return lambda_serving.site_actions(src.batch_actions, src.speed_actions, n=param, now_ms=now_ms,
                                               site=site, merge=merge, horizon_ms=src.horizon_ms,
                                               bucket_ms=bucket_ms)
        if question == "uniqueVisitors":
            return lambda_serving.unique_visitors(src.batch_visitors, src.speed_visitors, i=param, now_ms=now_ms,
                                                  site=site, bucket_ms=bucket_ms)
    elif backend == "rdbms":
        if star_sources is None:
            raise ValueError("the rdbms backend needs the star schema")
        src = star_sources
        if question == "siteActions":
            return star_ops.site_actions(src.facts, src.sites, src.actions, param, now_ms, site, bucket_ms)
        if question == "uniqueVisitors":
            return star_ops.unique_visitors(src.facts, src.sites, src.visitors, param, now_ms, site, bucket_ms)
    else:
        raise ValueError(f"unknown backend: {backend!r}")
    raise ValueError(f"unknown question: {question!r}")


def sources_from_tables(spark: SparkSession, tables_dir: str,
                        horizon_ms: int = LAMBDA_HORIZON_MS) -> tuple[LambdaSources, StarSources]:
    """Backends built from the given tables: views derived from master data and
    the topic, and the star tables as they are."""
    lam = LambdaSources(
        batch_actions=lambda_serving.batch_actions_view(spark, tables_dir),
        batch_visitors=lambda_serving.batch_visitors_view(spark, tables_dir),
        speed_actions=lambda_serving.speed_actions_view(spark, tables_dir),
        speed_visitors=lambda_serving.speed_visitors_view(spark, tables_dir),
        horizon_ms=horizon_ms,
    )
    star = StarSources(tables.action_fact(spark, tables_dir), tables.site_dim(spark, tables_dir),
                       tables.action_type_dim(spark, tables_dir), tables.visitor_dim(spark, tables_dir))
    return lam, star


def sources_from_stores(spark: SparkSession, batch_root: str, speed_root: str,
                        star_root: str) -> tuple[LambdaSources, StarSources]:
    """Backends as the jobs stored them: the batch views with their recorded
    horizon, the speed views, and the star schema."""
    horizon = views.read_horizon(spark, batch_layer.horizon_path(batch_root))
    if horizon is None:
        raise RuntimeError("the batch views have no recorded horizon yet")
    speed = speed_paths(speed_root)
    lam = LambdaSources(
        batch_actions=views.read_view(spark, batch_layer.actions_view_path(batch_root), ACTIONS_VIEW),
        batch_visitors=views.read_view(spark, batch_layer.visitors_view_path(batch_root), VISITORS_VIEW),
        speed_actions=views.read_view(spark, speed["actions"], ACTIONS_VIEW),
        speed_visitors=views.read_view(spark, speed["visitors"], VISITORS_VIEW),
        horizon_ms=horizon,
    )
    star = StarSources(star_io.read_facts(spark, star_root), *[
        star_io.read_dimension(spark, star_root, name) for name in ("site", "action_type", "visitor")])
    return lam, star


ANSWER_COLUMNS = ("backend", "question", "site", "timestamp_bucket", "fav_count", "comm_count", "view_count",
                  "unique_visitors")


def _labelled(answer: DataFrame, backend: str, question: str) -> DataFrame:
    cols = []
    for name in ANSWER_COLUMNS:
        if name == "backend":
            cols.append(F.lit(backend).alias(name))
        elif name == "question":
            cols.append(F.lit(question).alias(name))
        elif name in answer.columns:
            cols.append(F.col(name).cast("string" if name == "site" else "bigint").alias(name))
        else:
            cols.append(F.lit(None).cast("bigint").alias(name))
    return answer.select(*cols)


def query_backend_dispatch(spark: SparkSession, tables_dir: str, *, now_ms: int = LAMBDA_NOW_MS,
                           site: str = "", param: int = 0) -> DataFrame:
    """All four (backend, question) answers with the API defaults (all sites,
    parameter 0), labelled and stacked in one table."""
    lam, star = sources_from_tables(spark, tables_dir)
    answers = None
    for backend in ("lambda", "rdbms"):
        for question in ("siteActions", "uniqueVisitors"):
            answer = _labelled(query_backend(backend, question, now_ms=now_ms, lambda_sources=lam,
                                             star_sources=star, site=site, param=param), backend, question)
            answers = answer if answers is None else answers.unionByName(answer)
    return answers

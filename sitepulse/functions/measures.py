"""Aggregate expressions: action counts and visitor sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitepulse.config import COMMENT, FAVOURITE, PAGE_VIEW, SKETCH_LG_K

# Marker prepended to every visitor before sketching. The sketch library
# ignores empty strings, but an empty visitor is a visitor like any other;
# a constant prefix keeps the mapping one-to-one and every input non-empty.
SKETCH_PREFIX = "v:"


def action_counts(action: Column | str = "action") -> list[Column]:
    """``fav_count``, ``comm_count`` and ``view_count`` as exact string matches."""
    act = F.col(action) if isinstance(action, str) else action
    return [
        F.count_if(act == F.lit(FAVOURITE)).alias("fav_count"),
        F.count_if(act == F.lit(COMMENT)).alias("comm_count"),
        F.count_if(act == F.lit(PAGE_VIEW)).alias("view_count"),
    ]


def sum_action_counts() -> list[Column]:
    """Re-aggregate already counted actions."""
    return [F.sum(name).cast("bigint").alias(name) for name in ("fav_count", "comm_count", "view_count")]


def sketch_input(visitor: Column | str = "visitor") -> Column:
    """The value fed to the visitor sketch (see ``SKETCH_PREFIX``)."""
    col = F.col(visitor) if isinstance(visitor, str) else visitor
    return F.concat(F.lit(SKETCH_PREFIX), col)


def visitor_sketch(visitor: Column | str = "visitor", lg_k: int = SKETCH_LG_K) -> Column:
    """HyperLogLog sketch of distinct visitors, mergeable across groups."""
    return F.hll_sketch_agg(sketch_input(visitor), lg_k)


def merged_estimate(sketch: Column | str = "sketch") -> Column:
    """Distinct-count estimate of the union of a group's sketches."""
    col = F.col(sketch) if isinstance(sketch, str) else sketch
    return F.hll_sketch_estimate(F.hll_union_agg(col, False))


def visitor_estimate(visitor: Column | str = "visitor", lg_k: int = SKETCH_LG_K) -> Column:
    """Approximate distinct visitors of a group, as BIGINT."""
    return F.hll_sketch_estimate(visitor_sketch(visitor, lg_k))

"""Lineage coverage against a brute-force count over random offset ranges."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sitepulse.operators.audits import lineage_coverage
from sitepulse.schemas import MASTER_EVENT


def brute(ranges):
    distinct = sorted(set(ranges))
    overlapping = sum(
        1 for a in distinct
        if a[0] < a[1] and any(b != a and b[0] < b[1] and b[0] < a[1] and a[0] < b[1] for b in distinct))
    covered = len({o for f, u in distinct for o in range(f, u)})
    lo, hi = min(f for f, _ in ranges), max(u for _, u in ranges)
    return len(ranges), len(distinct), overlapping, lo, hi, hi - lo - covered


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 60), st.integers(0, 12)), min_size=1, max_size=14),
       st.sampled_from([4, 16, 1 << 20]))
def test_coverage_matches_brute_force(spark, spans, block):
    ranges = [(start, start + length) for start, length in spans]
    master = spark.createDataFrame(
        [(0, 0, "", "", "", "", "", 1, "", "s", "t", 3, f, u) for f, u in ranges], MASTER_EVENT)
    row = lineage_coverage(master, block).first()
    assert tuple(row)[1:] == brute(ranges)
    assert row["kafka_partition"] == 3

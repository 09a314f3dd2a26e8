"""As-of lookups of running sums: the value, at many probe positions, of a
step function given by additive deltas.

``step_sum_at`` answers "sum of all deltas of my group at positions <= p"
(or ``< p``) for every probe without sorting a whole group in one task:

* deltas are summed per (group, block), where a block is a fixed-width range
  of positions (a day by default); a window over the blocks of a group --
  one row per block -- gives each block the total of the blocks before it;
* inside a block, deltas and probes are merged and ordered by position, and a
  running sum gives the part of the block up to each probe.

The window over a block holds at most one block of deltas and the probes
that fall in it; the window over blocks holds one row per block.

Intermediate results are cut with ``DataFrame.checkpoint()``, which needs the
session's checkpoint folder (``spark.checkpoint.dir``) on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.config import BUCKET_MS


def _block(pos: str, width: int):
    return F.col(pos) - F.pmod(F.col(pos), F.lit(int(width)))


def step_sum_at(deltas: DataFrame, probes: DataFrame, *, group: list[str], values: list[str],
                pos: str = "pos", probe_id: str = "probe_id", inclusive: bool = True,
                block_ms: int = BUCKET_MS) -> DataFrame:
    """For each probe ``(group..., probe_id, pos)``: the sums of ``values`` over
    deltas ``(group..., pos, values...)`` of the same group at positions
    ``<= pos`` (``inclusive``) or ``< pos``. Returns ``group..., probe_id`` and
    one column per value (0 when nothing precedes the probe)."""
    # Both inputs are used several times below; checkpointing them (to the
    # cluster's checkpoint folder) computes each once and keeps the plan small.
    summed = deltas.groupBy(*group, pos).agg(*[F.sum(v).alias(v) for v in values]).withColumn(
        "__block", _block(pos, block_ms)).checkpoint()
    probe_rows = probes.select(*group, probe_id, pos).withColumn("__block", _block(pos, block_ms)).checkpoint()

    block_totals = summed.groupBy(*group, "__block").agg(*[F.sum(v).alias(v) for v in values])
    blocks = block_totals.select(*group, "__block").unionByName(probe_rows.select(*group, "__block")).distinct()
    by_block = Window.partitionBy(*group).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    before = (blocks.join(block_totals, [*group, "__block"], "left")
              .select(*group, "__block", *[F.coalesce(F.sum(v).over(by_block), F.lit(0)).alias(f"__before_{v}")
                                           for v in values]))

    # Deltas at the probe's own position come first when inclusive, last when not.
    kind_delta, kind_probe = (0, 1) if inclusive else (1, 0)
    merged = (summed.select(*group, "__block", pos, F.lit(kind_delta).alias("__kind"),
                            F.lit(None).cast("string").alias(probe_id), *values)
              .unionByName(probe_rows.select(*group, "__block", pos, F.lit(kind_probe).alias("__kind"),
                                             F.col(probe_id).cast("string").alias(probe_id),
                                             *[F.lit(0).cast("bigint").alias(v) for v in values])))
    running = Window.partitionBy(*group, "__block").orderBy(pos, "__kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = (merged.select(*group, "__block", probe_id, "__kind",
                            *[F.sum(v).over(running).alias(f"__within_{v}") for v in values])
              .where(F.col("__kind") == F.lit(kind_probe)))
    return within.join(before, [*group, "__block"], "inner").select(
        *group, probe_id, *[(F.col(f"__before_{v}") + F.col(f"__within_{v}")).cast("bigint").alias(v)
                            for v in values])

"""Reusable plan shapes: latest row per key, global positions, sized joins.

These replace patterns that do not scale when written naively:

* ``latest_per_key`` picks one row per key with ``max_by`` inside a
  ``groupBy``, which Spark pre-aggregates on the map side, so a key holding a
  third of all rows costs one partial row per partition instead of one giant
  window partition.
* ``global_positions`` numbers rows 1..n in a total order without funnelling
  them through a single task (which a window with no PARTITION BY does).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperlane.session import checkpoint_root


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Exact repeated rows are harmless: any copy of the winner is the winner.
    """
    cols = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order_cols)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Add ``name`` = 1..n (BIGINT) following ``order``, which must be a total order.

    Rows are range-partitioned and sorted within each partition; a
    monotonically increasing id then carries (partition, offset in
    partition).  The tagged rows are checkpointed to the shared checkpoint
    folder so the ids are fixed even if an executor is lost, then each
    partition's start is the sum of the sizes before it.  That table has one
    row per partition, so its broadcast is bounded by the partition count.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    with_part = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    sizes = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_start"),
    )
    return (
        with_part.join(F.broadcast(starts), "_part")
        .withColumn(name, (F.col("_start") + F.col("_local") + 1).cast("bigint"))
        .drop("_mid", "_part", "_local", "_start")
    )


def stack_counts(agg_row: DataFrame, label: str, value: str, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Unpivot a one-row aggregate into (label, value) rows in the given order."""
    parts = ", ".join(f"'{lab}', `{col}`" for lab, col in pairs)
    return agg_row.selectExpr(f"stack({len(pairs)}, {parts}) as (`{label}`, `{value}`)")

"""Order-dependent operators that stay balanced when one group is huge.

A window ``PARTITION BY key ORDER BY seq`` sends a whole group to one task.
When one key can hold a large share of all rows, these helpers split each
group into fixed-width slices of the ordering column, work inside the slices,
and repair each slice's first row from a small per-slice summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def lag_by_slices(df: DataFrame, keys: list[str], order_col: str, value_col: str,
                  out_col: str, slice_width: int = 1_000_000) -> DataFrame:
    """Add ``out_col`` = ``value_col`` of the row with the next smaller ``order_col`` in the group.

    ``order_col`` must be a unique integer per group.  A slice holds at most
    ``slice_width`` distinct order values, so no window partition grows with
    the group; the carry-over table has one row per (group, slice).
    """
    sliced = df.withColumn("_slice", F.floor(F.col(order_col) / slice_width))
    inner = Window.partitionBy(*keys, "_slice").orderBy(order_col)
    sliced = (sliced.withColumn(out_col, F.lag(value_col).over(inner))
              .withColumn("_first", F.lag(order_col).over(inner).isNull()))
    last = (sliced.groupBy(*keys, "_slice")
            .agg(F.max_by(value_col, order_col).alias("_last")))
    carry = last.withColumn("_carry", F.lag("_last").over(
        Window.partitionBy(*keys).orderBy("_slice"))).drop("_last")
    joined = sliced.join(carry, [*keys, "_slice"], "left")
    return (joined.withColumn(out_col, F.when(F.col("_first"), F.col("_carry"))
                              .otherwise(F.col(out_col)))
            .drop("_slice", "_first", "_carry"))


def running_total(df: DataFrame, group_col: str | None, order_cols, value_col: str, out_col: str) -> DataFrame:
    """Add the sum of ``value_col`` over the rows of ``group_col`` up to and including each row.

    Rows are range-partitioned on (group, order) so a large group spreads over
    many tasks; per-partition sums (one row per partition and group) give each
    partition its starting value, and the sums inside a partition come from a
    window over that partition's slice only.  Rows equal in the ordering
    columns follow each other in an unspecified order.  With
    ``group_col=None`` the sum runs over the whole frame.
    """
    order_cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    g = group_col or "_group"
    base = df if group_col else df.withColumn(g, F.lit(0))
    # stored once: planned twice, sums and rows could be cut at different bounds
    checkpoint_root(df.sparkSession)
    ranged = base.repartitionByRange(g, *order_cols).withColumn("_pid", F.spark_partition_id()).checkpoint()
    sums = ranged.groupBy(g, "_pid").agg(F.sum(value_col).alias("_n"))
    offsets = sums.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.partitionBy(g).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))).drop("_n")
    local = F.sum(value_col).over(Window.partitionBy(g, "_pid").orderBy(*order_cols)
                                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = (ranged.withColumn("_local", local).join(offsets, [g, "_pid"])
           .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("long"))
           .drop("_pid", "_local", "_offset"))
    return out if group_col else out.drop(g)


def positions(df: DataFrame, group_col: str | None, order_cols, out_col: str = "pos") -> DataFrame:
    """0-based position of each row by ``order_cols`` within ``group_col``, for large groups.

    Rows equal in the ordering columns get distinct positions in an
    unspecified order.  With ``group_col=None`` positions run over the whole frame.
    """
    ranked = running_total(df.withColumn("_one", F.lit(1)), group_col, order_cols, "_one", out_col)
    return ranked.withColumn(out_col, F.col(out_col) - 1).drop("_one")


def top_k_per_group(df: DataFrame, group_col: str, order, k: int, rank_col: str = "rank",
                    salt_col: str | None = None, salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a list of sort columns), with ranks.

    Two phases keep a group with very many rows from landing on one task:
    each group is first split into ``salt_buckets`` salted sub-groups (by a
    hash of ``salt_col``) and cut to its top ``k``, then at most
    ``k * salt_buckets`` rows per group are ranked.  The result is exact.
    """
    if salt_col is not None:
        salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_col), F.lit(salt_buckets)))
        first = Window.partitionBy(group_col, "_salt").orderBy(*order)
        df = (salted.withColumn("_r", F.row_number().over(first))
              .where(F.col("_r") <= k).drop("_r", "_salt"))
    final = Window.partitionBy(group_col).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(final).cast("int"))
            .where(F.col(rank_col) <= k))

"""Consecutive numbering within groups that never gathers a group into one task.

``row_number()`` over a window partitioned by the group puts every row of a
group in one task; a group holding a large share of all rows (one upload with
most invoices) then runs alone.  Here rows are range-partitioned on
(group, order) instead, so a large group spreads over many partitions: each
row gets an id that increases along the sorted partitions, each
(partition, group) span contributes its row count, and a running sum of those
counts over the partitions of a group gives each span's starting offset.  The
ids are fixed by a checkpoint before they are compared, so a recomputed stage
cannot renumber them.

When the leading order column is an integer whose values each hold a bounded
number of rows (a sheet row number), ``bucket_rows`` selects a cheaper,
deterministic method: rows are cut into buckets of consecutive leading
values, ranked within their bucket by a window over (group, bucket), and
offset by the running count of the group's earlier buckets.  It needs neither
the sampling pass of range partitioning (which computes the input once more)
nor a checkpoint, since every step gives the same numbers when recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facturo.session import checkpoint_root

# monotonically_increasing_id keeps the partition index above bit 33.
_PARTITION_SHIFT = 33

# Bucket of rows whose leading order value is null.
_NULL_BUCKET = -(2 ** 63)


def sequence_within(df: DataFrame, groups: list[str], order: list[str], out: str = "seq",
                    partitions: int | None = None, bucket_rows: int | None = None) -> DataFrame:
    """Adds ``out``: 0, 1, 2, ... within each group, following ``order`` (which must be unique per group).

    ``bucket_rows`` (for an integer leading order column) numbers by buckets of
    that many consecutive leading values instead of by range partitions.
    """
    if bucket_rows is not None:
        return _sequence_by_buckets(df, groups, order, out, bucket_rows)
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*groups, *order]
    numbered = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                .withColumn("_id", F.monotonically_increasing_id())
                .checkpoint())
    pid: Column = F.shiftright(F.col("_id"), _PARTITION_SHIFT)
    spans = numbered.groupBy(pid.alias("_pid"), *groups).agg(F.min("_id").alias("_first"),
                                                            F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (numbered.withColumn("_pid", pid).join(offsets, ["_pid", *groups])
            .withColumn(out, F.col("_offset") + F.col("_id") - F.col("_first"))
            .drop("_pid", "_id", "_first", "_n", "_offset"))


def _sequence_by_buckets(df: DataFrame, groups: list[str], order: list[str], out: str,
                         bucket_rows: int) -> DataFrame:
    # A null leading value sorts first, so it takes a bucket below every other.
    keyed = df.withColumn("_bucket", F.coalesce(F.floor(F.col(order[0]) / F.lit(bucket_rows)),
                                                F.lit(_NULL_BUCKET)))
    ranked = keyed.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*groups, "_bucket").orderBy(*order)))
    # Bucket sizes come from the ranked rows, so the input is shuffled once and
    # both uses read the same exchange.
    sizes = ranked.groupBy(*groups, "_bucket").agg(F.max("_rank").alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*[F.col(g).alias(f"_o_{g}") for g in groups], F.col("_bucket").alias("_o_bucket"),
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    same = [F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in groups] + [F.col("_bucket") == F.col("_o_bucket")]
    joined = ranked.join(offsets, same)
    return joined.select(*df.columns, (F.col("_offset") + F.col("_rank") - 1).alias(out))

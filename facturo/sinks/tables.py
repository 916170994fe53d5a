"""Writing stored tables: audited appends, snapshots, per-upload replacement and
merges that never duplicate rows.

Parquet tables here are never updated in place.  A rerun of an upload replaces
that upload's partition (dynamic partition overwrite), a snapshot goes to a new
folder, and a merge appends only rows whose key is not stored yet.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from facturo.session import run_folder

#: Below this size Spark joins shuffle partitions even if cores are left idle.
LEAST_PARTITION = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def with_audit(df: DataFrame, run_ts: dt.datetime, user: str) -> DataFrame:
    """Adds creation and modification times and owner columns; other columns are unchanged."""
    ts = F.lit(run_ts).cast("timestamp_ntz")
    return df.withColumns({"creation": ts, "modified": ts, "owner": F.lit(user), "modified_by": F.lit(user)})


def append_with_audit(df: DataFrame, path: str, run_ts: dt.datetime, user: str) -> int:
    """Append rows with audit columns; an empty input writes nothing at all, not even an empty file.

    Returns the number of rows appended.  The emptiness check reads at most one
    row, and text is written exactly as it is (brackets, quotes and accents kept).
    """
    if df.isEmpty():
        return 0
    audited = with_audit(df, run_ts, user).cache()
    try:
        # Counted first: the append refreshes cached rows that were compared with this table.
        rows = audited.count()
        audited.write.mode("append").parquet(path)
        return rows
    finally:
        audited.unpersist()


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def write_snapshot(df: DataFrame, root: str) -> str:
    """Write ``df`` to a new folder under ``root`` and return it; the current table is never truncated first."""
    path = f"{root.rstrip('/')}/snapshot-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str], processed: DataFrame | None = None) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    This makes a rerun of an upload replace its own earlier output and leave
    every other upload untouched.  ``processed`` lists all uploads of the run: one
    that has stored rows but no new ones gets a single row marked ``withdrawn`` in
    their place.  ``read_partitions`` leaves such rows out.

    Rows of a partition are brought together first, so the number of files grows with
    the partitions and not with partitions times tasks; a large partition still goes to
    several tasks.  Small tables are spread over the tasks too: opening a partition's file
    takes longer than writing a few rows.
    """
    spark = df.sparkSession
    if processed is not None:
        if table_exists(spark, path):
            emptied = f"{run_folder(spark, 'emptied')}/partitions"
            schema = T.StructType([*df.schema.fields, T.StructField("withdrawn", T.BooleanType())])
            (spark.read.schema(schema).parquet(path).filter(~F.col("withdrawn")).select(*partition_cols).distinct()
             .join(processed, partition_cols, "left_semi").join(df.select(*partition_cols).distinct(), partition_cols, "left_anti")
             .write.parquet(emptied))
            df = df.withColumn("withdrawn", F.lit(False)).unionByName(
                spark.read.parquet(emptied).withColumn("withdrawn", F.lit(True)), allowMissingColumns=True)
        else:
            df = df.withColumn("withdrawn", F.lit(False))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    gathered = df.hint("rebalance", *(F.col(c) for c in partition_cols))
    least = spark.conf.get(LEAST_PARTITION)
    spark.conf.set(LEAST_PARTITION, "1b")
    try:
        gathered.write.mode("overwrite").partitionBy(*partition_cols).parquet(path)
    finally:
        spark.conf.set(LEAST_PARTITION, least)


def read_partitions(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a table that ``replace_partitions`` wrote for processed uploads."""
    return spark.read.parquet(path).filter(~F.col("withdrawn")).drop("withdrawn")


def merge_new_rows(df: DataFrame, path: str, key: list[str], schema_df: DataFrame | None = None,
                   batch_col: str = "import_batch") -> int:
    """Append the rows of ``df`` whose ``key`` the stored table does not hold yet.

    Rows already stored are skipped before anything is written, so importing
    the same rows again leaves the table unchanged.  Each append lands in its
    own ``batch_col`` partition, so readers see either the old table or the old
    table plus the complete new batch.  Returns the number of rows appended.
    """
    spark = df.sparkSession
    incoming = df.dropDuplicates(key)
    if table_exists(spark, path):
        stored = spark.read.parquet(path).select(*key)
        incoming = incoming.join(stored, key, "left_anti")
    incoming = incoming.withColumn(batch_col, F.lit(uuid.uuid4().hex[:16])).cache()
    try:
        n = incoming.count()
        if n:
            incoming.write.mode("append").partitionBy(batch_col).parquet(path)
        return n
    finally:
        incoming.unpersist()


def read_written(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The named and typed ``columns`` of a table; no rows if no run has written any yet."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(path).select(*T.StructType.fromDDL(columns).names)

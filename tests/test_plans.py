"""Jobs that write tables: reruns replace or skip, never duplicate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from facturo.plans.masters import run_master_sync
from facturo.sources.tables import Tables

RUN_TS = dt.datetime(2026, 12, 31)


def test_master_sync_twice_inserts_nothing(spark, small_dir, scratch):
    tables = Tables(spark, small_dir)
    paths = run_master_sync(tables, scratch, RUN_TS, "sync")
    sizes = {m: spark.read.parquet(paths[m]).count() for m in ("customers", "items", "sites", "patients")}
    run_master_sync(tables, scratch, RUN_TS, "sync")
    again = {m: spark.read.parquet(paths[m]).count() for m in ("customers", "items", "sites", "patients")}
    assert sizes == again
    counts = spark.read.parquet(paths["sync_counts"]).groupBy("feed").agg(F.min("inserted").alias("m")).collect()
    assert all(r.m == 0 for r in counts if r.feed != "contracts")


def test_master_sync_counts_what_a_later_run_adds(spark, small_dir, scratch):
    tables = Tables(spark, small_dir)
    run_master_sync(tables.replacing(feed_pages=tables.feed_pages.filter("feed <> 'patients'")), scratch, RUN_TS, "sync")
    paths = run_master_sync(tables, scratch, RUN_TS + dt.timedelta(days=1), "sync")
    stored = spark.read.parquet(paths["patients"]).count()
    counted = spark.read.parquet(paths["sync_counts"]).filter("feed = 'patients'").agg(F.max("inserted")).first()[0]
    assert stored == counted > 0

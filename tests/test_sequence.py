"""Numbering within groups spread over many partitions, and request batches."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from facturo import queries as q
from facturo.operators.sequence import sequence_within


def test_hot_group_numbered_like_row_number(spark):
    # Made-up rows: one group holds most rows, others a few each.
    rows = [("hot", f"k{i:05d}") for i in range(5000)] + [(f"g{i % 7}", f"k{i:05d}") for i in range(300)]
    df = spark.createDataFrame(rows, "grp string, key string")
    got = {(r.grp, r.key): r.seq for r in sequence_within(df, ["grp"], ["key"], partitions=16).collect()}
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("grp").orderBy("key")) - 1)
    assert got == {(r.grp, r.key): r.seq for r in want.collect()}


def test_bucketed_numbering_matches_row_number(spark):
    # Made-up rows: a hot group over many buckets, a null and negative leading
    # values, and several rows sharing a leading value (told apart by kind).
    rows = [("hot", n, k) for n in range(2000) for k in range(n % 3 + 1)]
    rows += [(f"g{n % 5}", n * 37 - 400, 0) for n in range(120)]
    rows += [("nulls", None, 1), ("nulls", None, 0), ("nulls", -3, 0), ("nulls", 9, 2), (None, 4, 0), (None, 2, 0)]
    df = spark.createDataFrame(rows, "grp string, row_no int, kind int")
    got = {(r.grp, r.row_no, r.kind): r.seq
           for r in sequence_within(df, ["grp"], ["row_no", "kind"], bucket_rows=7).collect()}
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("grp").orderBy("row_no", "kind")) - 1)
    assert got == {(r.grp, r.row_no, r.kind): r.seq for r in want.collect()}
    assert len(got) == len(rows)


def test_batches_are_consecutive_and_full(spark, small_dir):
    batches = q.invoice_batches(spark, small_dir).collect()
    per_upload = {}
    for r in batches:
        per_upload.setdefault(r.upload_id, []).append((r.group_code, r.batch_no, r.pos))
    for items in per_upload.values():
        items.sort()
        assert [b * 10 + p for _, b, p in items] == list(range(len(items)))

"""Sources and sinks: workbook round trip, delivery with a stand-in transport, audited append."""

from __future__ import annotations

import datetime as dt
import io
from pathlib import Path
import re
import xml.etree.ElementTree as ET
import zipfile

from pyspark.sql import functions as F
import pytest

from facturo.sinks.deliver import deliver
from facturo.sinks.tables import append_with_audit, merge_new_rows, replace_partitions


def _expected_kind(value, kind):
    if value is None or value == "":
        return "-"
    if kind == "n" and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value):
        number = float(value)
        canonical = str(int(number)) if number.is_integer() else repr(number)
        return "n" if canonical == value else "s"
    if kind == "d" and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        return "d"
    return "s"


def test_deliver_keeps_every_response_and_error(spark):
    # Made-up requests and a stand-in transport: odd ids fail, even ids echo.
    outbox = spark.createDataFrame([(f"r{i}", f"body-{i}") for i in range(40)], "request_id string, body string")

    def transport(body: str) -> str:
        if int(body.split("-")[1]) % 2:
            raise TimeoutError("no answer")
        return body.upper()

    got = {r.request_id: r for r in deliver(outbox, transport, 3).collect()}
    assert len(got) == 40
    assert got["r2"].response == "BODY-2" and got["r2"].error is None
    assert got["r3"].response is None and got["r3"].error.startswith("TimeoutError")


def test_append_with_audit_writes_nothing_for_empty_input(spark, scratch):
    empty = spark.createDataFrame([], "group_code string")
    assert append_with_audit(empty, f"{scratch}/t", dt.datetime(2026, 12, 31), "sync") == 0
    import os

    assert not os.path.exists(f"{scratch}/t")
    # Made-up rows with brackets, quotes and accents that must be stored as they are.
    rows = spark.createDataFrame([("[A]'1", "Ñandú \"x\"")], "group_code string, name string")
    assert append_with_audit(rows, f"{scratch}/t", dt.datetime(2026, 12, 31), "sync") == 1
    back = spark.read.parquet(f"{scratch}/t").first()
    assert back.group_code == "[A]'1" and back.name == "Ñandú \"x\"" and back.owner == "sync"


def test_merge_new_rows_skips_stored_keys(spark, scratch):
    rows = spark.createDataFrame([("u", 1, "a"), ("u", 2, "b")], "upload_id string, row_no long, v string")
    assert merge_new_rows(rows, f"{scratch}/m", ["upload_id", "row_no"]) == 2
    assert merge_new_rows(rows, f"{scratch}/m", ["upload_id", "row_no"]) == 0
    assert spark.read.parquet(f"{scratch}/m").count() == 2


def test_replaced_partitions_have_few_files(spark, scratch):
    path = f"{scratch}/by_upload"
    rows = spark.range(400).select(F.concat(F.lit("UP"), F.col("id") % 20).alias("upload_id"), "id").repartition(8)
    replace_partitions(rows, path, ["upload_id"])
    assert len(list(Path(path).rglob("*.parquet"))) == 20
    assert sorted(r.id for r in spark.read.parquet(path).select("id").collect()) == list(range(400))


def test_small_tables_of_many_partitions_are_written_by_several_tasks(spark, scratch):
    replace_partitions(spark.range(200).selectExpr("id", "id as part"), f"{scratch}/table", ["part"])
    files = list(Path(scratch).rglob("*.parquet"))
    assert len(files) == 200 and len({f.name[:10] for f in files}) > 1

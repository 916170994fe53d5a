"""Master-data sync as a job: insert-only additions of customers, items, sites and
patients with audit columns, a new contract snapshot and per-feed counters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.operators.masters import MasterBook
from facturo.rules import Rules
from facturo.sinks.tables import append_with_audit, table_exists, write_snapshot
from facturo.sources.tables import Tables


def _with_added(spark, base: DataFrame, path: str, columns: dict[str, str]) -> DataFrame:
    """``base`` plus the rows earlier runs appended at ``path`` (mapped onto ``base``'s columns)."""
    if not table_exists(spark, path):
        return base
    added = spark.read.parquet(path)
    cols = [F.col(src).alias(dst) if src else F.lit(None).cast(base.schema[dst].dataType).alias(dst)
            for dst, src in ((f.name, columns.get(f.name)) for f in base.schema.fields)]
    return base.unionByName(added.select(*cols))


def run_master_sync(tables: Tables, out_dir: str, run_ts: dt.datetime, user: str, rules: Rules | None = None,
                    allow_empty_contracts: bool = False) -> dict[str, str]:
    """Bring the local masters up to date from landed feed pages.

    Existing customers, items, sites and patients are never changed; new ones
    are appended with audit columns, and rows appended by earlier runs count as
    known, so running twice on the same pages inserts nothing the second time.
    The contract table is written as a new snapshot (an empty feed is refused
    unless allowed); runs holding an error page load nothing and are reported.
    """
    spark = tables.spark
    root = out_dir.rstrip("/")
    paths = {n: f"{root}/{n}" for n in ("customers", "items", "sites", "patients", "contracts", "sync_counts",
                                        "failed_runs")}
    known = tables.replacing(
        erp_customers=_with_added(spark, tables.erp_customers, paths["customers"], {"name": "code", "customer_name": "name"}),
        erp_items=_with_added(spark, tables.erp_items, paths["items"], {"item_code": "code", "item_name": "name"}),
        code_lists=_with_added(spark, tables.code_lists, paths["sites"], {"list_name": "list_name", "code": "code",
                                                                           "label": "name"}),
        patient_registry=_with_added(spark, tables.patient_registry, paths["patients"],
                                     {c: c for c in ("group_code", "dimension", "tipo_identificacion",
                                                     "nombre_identificacion", "numero_identificacion",
                                                     "primer_nombre", "primer_apellido", "tipo_usuario",
                                                     "nombre_usuario", "origin", "is_sync")}))
    book = MasterBook(known, rules)
    new_rows = book.new_master_rows.cache()
    try:
        # Counted before anything is appended: appended rows count as known.
        snapshot = book.contract_snapshot(allow_empty=allow_empty_contracts)
        paths["contracts"] = write_snapshot(snapshot, paths["contracts"])
        book.sync_counts(snapshot).withColumn("run_ts", F.lit(run_ts).cast("timestamp_ntz")) \
            .write.mode("append").parquet(paths["sync_counts"])
        for master, name in (("customer", "customers"), ("item", "items"), ("site", "sites")):
            rows = new_rows.filter(F.col("master") == master)
            if master == "site":
                rows = rows.withColumn("list_name", F.lit("site"))
            append_with_audit(rows, paths[name], run_ts, user)
        append_with_audit(book.new_feed_patients, paths["patients"], run_ts, user)
        book.runs.filter("failed").withColumn("run_ts", F.lit(run_ts).cast("timestamp_ntz")) \
            .write.mode("append").parquet(paths["failed_runs"])
    finally:
        new_rows.unpersist()
    return paths

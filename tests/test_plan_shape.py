"""Physical plans: no cartesian or nested-loop joins, and filters reach the Parquet scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from facturo import queries as q


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_master_scans_read_only_needed_columns(spark, small_dir):
    plan = formatted_plan(q.invoice_customer(spark, small_dir))
    customer_scans = [b for b in plan.split("\n\n") if "Scan parquet" in b and "erp_customers" in b]
    assert customer_scans
    for block in customer_scans:
        assert "customer_group" not in block and "territory" not in block

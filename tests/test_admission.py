"""Admission invoicing against restated SQL and hand-built rows."""

from __future__ import annotations

import pytest

from facturo import queries as q
from facturo.operators import admission_sql as sql
from tests.conftest import normalized, rows_of, run_duckdb


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,statement", [
    ("billable_rows", sql.BILLABLE_ROWS_SQL),
    ("repeat_admissions", sql.REPEAT_ADMISSIONS_SQL),
    ("admission_groups", sql.ADMISSION_GROUPS_SQL),
    ("upload_readiness", sql.UPLOAD_READINESS_SQL),
    ("customer_by_tax_id", sql.CUSTOMER_BY_TAX_ID_SQL),
    ("billing_period_query", sql.BILLING_PERIOD_SQL),
])
def test_matches_reference_sql(spark, request, folder, name, statement):
    data_dir = request.getfixturevalue(folder)
    got = rows_of(getattr(q, name)(spark, data_dir))
    want = normalized(run_duckdb(statement, data_dir))
    assert got == want


def test_readiness_laws(spark, odd_dir):
    for r in q.upload_readiness(spark, odd_dir).collect():
        assert r.total == r.repeated + r.valid + r.invalid
        assert r.may_send == (r.invalid == 0)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,statement", [
    ("admission_conflicts", sql.ADMISSION_CONFLICTS_SQL),
    ("billing_row_quarantine", sql.BILLING_ROW_QUARANTINE_SQL),
    ("purchase_order", sql.PURCHASE_ORDER_SQL),
    ("expanded_invoice_lines", sql.EXPANDED_INVOICE_LINES_SQL),
])
def test_line_level_queries_match_reference_sql(spark, request, folder, name, statement):
    data_dir = request.getfixturevalue(folder)
    got = rows_of(getattr(q, name)(spark, data_dir))
    want = normalized(run_duckdb(statement, data_dir))
    assert got == want


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,statement", [
    ("invoice_customer", sql.INVOICE_CUSTOMER_SQL),
    ("invoice_contract", sql.INVOICE_CONTRACT_SQL),
    ("invoice_site", sql.INVOICE_SITE_SQL),
    ("invoice_patient", sql.INVOICE_PATIENT_SQL),
    ("line_modality", sql.LINE_MODALITY_SQL),
    ("line_item", sql.LINE_ITEM_SQL),
    ("invoice_headers", sql.INVOICE_HEADERS_SQL),
])
def test_invoice_lookups_match_reference_sql(spark, request, folder, name, statement):
    data_dir = request.getfixturevalue(folder)
    got = rows_of(getattr(q, name)(spark, data_dir))
    want = normalized(run_duckdb(statement, data_dir))
    assert got == want


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,statement", [
    ("admission_validation", sql.ADMISSION_VALIDATION_SQL),
    ("upload_invoice_counts", sql.UPLOAD_INVOICE_COUNTS_SQL),
    ("sendable_uploads", sql.SENDABLE_UPLOADS_SQL),
    ("admission_invoicing", sql.ADMISSION_INVOICING_SQL),
    ("invoice_batches", sql.INVOICE_BATCHES_SQL),
    ("unknown_payers", sql.UNKNOWN_PAYERS_SQL),
    ("unknown_procedures", sql.UNKNOWN_PROCEDURES_SQL),
])
def test_invoice_results_match_reference_sql(spark, request, folder, name, statement):
    data_dir = request.getfixturevalue(folder)
    got = rows_of(getattr(q, name)(spark, data_dir))
    want = normalized(run_duckdb(statement, data_dir))
    assert got == want

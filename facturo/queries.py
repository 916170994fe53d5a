"""Named queries over a folder of stored tables.

Each function takes a session and the folder that holds the tables (one
Parquet file per table, named after it) and returns a lazy DataFrame with the
query's documented columns.  The folder is always an argument; nothing here
names a particular data location.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturo.operators import billing, lookups, outcomes, writeback
from facturo.operators.admission import AdmissionBook, billing_period
from facturo.operators.requests import request_states
from facturo.operators.sheets import data_rows
from facturo.rules import Rules
from facturo.session import apply_job_conf
from facturo.session import run_folder
from facturo.sinks.tables import merge_new_rows, read_written, with_audit
from facturo.sources.tables import Tables


# Run parameters of the audited registry append.
AUDIT_RUN_TS = dt.datetime(2026, 12, 31, 0, 0, 0)
AUDIT_USER = "sync"

# Sheet row numbers per numbering bucket when report rows are numbered per upload.
ROW_BUCKET = 4096


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    apply_job_conf(spark)
    return Tables(spark, data_dir)


def _admission(spark: SparkSession, data_dir: str, rules: Rules | None = None) -> AdmissionBook:
    return AdmissionBook(_tables(spark, data_dir), rules)


# -- billing rows -------------------------------------------------------------------

def billable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing rows that carry provider, patient, admission, payer and procedure, with their admission key."""
    return _admission(spark, data_dir).billable.select("upload_id", "row_no", "group_code")


def repeat_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billable admission rows flagged when their admission was already billed and confirmed."""
    return _admission(spark, data_dir).admission_rows.select("upload_id", "row_no", "group_code", "is_repeat")


def admission_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """One invoice per upload and admission key over non-repeat rows, with the first line's cells."""
    return _admission(spark, data_dir).groups.select(
        "upload_id", "group_code", "first_row_no", "line_rows", "nit", "site_title", "patient_id",
        "admission_id", "regime", "copay", "amount", "company_code")


def admission_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose rows disagree on payer, site, patient, copay or authorization."""
    book = _admission(spark, data_dir)
    return billing.conflicts(book.groups, book.invoice_rows)


def billing_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billable rows whose quantity, amount, regime or extra-session cell cannot be used, one row per fault."""
    return billing.quarantine(_admission(spark, data_dir).billable)


def unknown_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposed customers for payer tax ids that the ERP customer list lacks."""
    book = _admission(spark, data_dir)
    return billing.unknown_payers(book.billable, book.t.erp_customers, book.rules)


def unknown_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposed catalogue items for procedure codes that the item master lacks."""
    book = _admission(spark, data_dir)
    return billing.unknown_procedures(book.billable, book.t.erp_items, book.rules)


def customer_by_tax_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ERP customer per tax id, with the number of candidates."""
    return lookups.customer_by_tax_id(_tables(spark, data_dir).erp_customers)


# -- admission invoices -----------------------------------------------------------

def invoice_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each admission invoice's payer resolved to an ERP customer."""
    return _admission(spark, data_dir).resolved.select(
        "upload_id", "group_code", "customer", F.col("customer_found").alias("found"))


def invoice_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The active contract of each admission invoice's customer; a miss is only a warning."""
    return _admission(spark, data_dir).resolved.select("upload_id", "group_code", "contract", "has_contract")


def invoice_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each admission invoice's site title resolved to the ERP site code."""
    return _admission(spark, data_dir).resolved.select(
        "upload_id", "group_code", "site_code", F.col("site_found").alias("found"))


def invoice_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each admission invoice's patient is registered, and its patient tag."""
    return _admission(spark, data_dir).resolved.select(
        "upload_id", "group_code", "patient", F.col("patient_found").alias("found"))


def line_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each invoice row's cost centre mapped to the ERP modality code."""
    return _admission(spark, data_dir).invoice_rows.select(
        "upload_id", "row_no", "modality", F.col("modality_found").alias("found"))


def line_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each invoice row's procedure mapped to an ERP item, with the package rule."""
    return _admission(spark, data_dir).invoice_rows.select(
        "upload_id", "row_no", "item", "alt_code", "is_package", F.col("item_found").alias("found"))


def admission_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed rules, validity and contract warning of each admission invoice."""
    return _admission(spark, data_dir).validated.select("upload_id", "group_code", "failed", "is_valid", "has_warning")


def purchase_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase-order number of each admission invoice."""
    return _admission(spark, data_dir).purchase_orders


def billing_period_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing period of each invoice upload."""
    t = _tables(spark, data_dir)
    return billing_period(t.uploads, Rules())


def invoice_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header of each admission invoice."""
    return _admission(spark, data_dir).headers


def expanded_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service, extra-session and copay lines of each admission invoice, priced and numbered."""
    return _admission(spark, data_dir).lines


def upload_invoice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admission upload: admissions, repeats, valid and invalid invoices and the repeated keys."""
    return _admission(spark, data_dir).upload_counts


def sendable_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-or-nothing gate of each admission upload."""
    return _admission(spark, data_dir).gate


def upload_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admission upload: valid, invalid and already billed invoices and whether it may be sent."""
    return _admission(spark, data_dir).readiness


def admission_invoicing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated admission invoices with customer, site, patient, line count and upload gate."""
    return _admission(spark, data_dir).invoices


def invoice_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices of sendable admission uploads cut into request batches of ten."""
    return _admission(spark, data_dir).batches(10)


# -- consolidated (payer) invoices ----------------------------------------------------


# -- patients --------------------------------------------------------------------------


def sheet_data_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows of patient and dispensing sheets: the non-empty rows after each sheet's marker."""
    t = _tables(spark, data_dir)
    r = Rules()
    return (data_rows(t.patient_sheet, r.patient_marker).select(F.lit("patient").alias("sheet"), "upload_id", "row_no")
            .unionByName(data_rows(t.dispensing_sheet, r.dispensing_marker)
                         .select(F.lit("dispensing").alias("sheet"), "upload_id", "row_no")))


def create_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded create replies of patients and dimensions classified."""
    t = _tables(spark, data_dir)
    return outcomes.create_outcomes(t.patient_registry, t.patient_dimensions, Rules())


def patient_registry_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry after the sync: each patient's create outcome, its dimension's and whether it is synced."""
    t = _tables(spark, data_dir)
    return outcomes.registry_sync_state(t.patient_registry, t.patient_dimensions, Rules())


def invoice_outcome_writeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored admission invoices with the ERP's recorded acceptances and confirmations merged in."""
    t = _tables(spark, data_dir)
    return writeback.merged_invoices(outcomes.current_state(t.invoice_history), t.uploads, t.invoice_post_replies,
                                     t.invoice_confirm_replies, Rules().flow_admission)


def payer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billable rows of consolidated uploads with the codes of the payer invoice that bills them."""
    t = _tables(spark, data_dir)
    r = Rules()
    lines = billing.billable_lines(t.billing_sheet, t.uploads, r, keep_cells=True).filter(F.col("flow") == r.flow_consolidated)
    posted = writeback.posting_answers(t.invoice_post_replies).select(
        "upload_id", F.col("invoice_key").alias("nit"), F.col("accepted_code").alias("document_code"))
    return (lines.join(posted, ["upload_id", "nit"], "left")
            .join(writeback.confirmations(t.invoice_confirm_replies), "document_code", "left")
            .select("upload_id", "row_no", "nit", F.col("reply_confirm").alias("document_confirm"), "document_code", "cells"))


def request_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invoice, confirmation and journal request sent to the ERP: accepted, refused or in doubt, over all its attempts."""
    t = _tables(spark, data_dir)
    return request_states(t.invoice_post_replies, t.invoice_confirm_replies, t.journal_replies, Rules())


# -- consumption -----------------------------------------------------------------------


# -- master data -----------------------------------------------------------------------


# -- stored invoices and replies ---------------------------------------------------------

def invoice_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest saved state of each stored invoice."""
    return outcomes.current_state(_tables(spark, data_dir).invoice_history)


def pending_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted invoices still awaiting confirmation."""
    return outcomes.pending_confirmations(outcomes.current_state(_tables(spark, data_dir).invoice_history))


def confirmation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded confirmation replies read into confirmation codes."""
    return outcomes.confirmation_outcomes(_tables(spark, data_dir).invoice_history)


def send_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: invoices the ERP accepted and those it did not."""
    return outcomes.send_counts(outcomes.current_state(_tables(spark, data_dir).invoice_history))


def confirm_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per invoice upload: completed invoices confirmed and unconfirmed."""
    t = _tables(spark, data_dir)
    return outcomes.confirm_counts(outcomes.current_state(t.invoice_history), t.uploads, Rules())


def acknowledgement_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-invoice acknowledgement tokens of each recorded batch reply."""
    return outcomes.acknowledgement_tokens(_tables(spark, data_dir).invoice_history)


def acknowledgement_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch member matched to its acknowledgement token within its batch."""
    return outcomes.acknowledgement_match(_tables(spark, data_dir).invoice_history)


def reconciliation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billable admission rows with the confirmation and document codes of their stored invoice."""
    t = _tables(spark, data_dir)
    r = Rules()
    lines = billing.billable_lines(t.billing_sheet, t.uploads, r, keep_cells=True).filter(
        F.col("flow") == r.flow_admission)
    return outcomes.reconciliation_rows(lines, outcomes.current_state(t.invoice_history))


def invoice_posting_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting and confirmation status of every stored invoice, reconciled with its sheet rows.

    Acknowledgements are matched within their batch, the latest confirmation
    reply is read, and each invoice carries how many sheet rows it bills.
    """
    t = _tables(spark, data_dir)
    r = Rules()
    history = t.invoice_history
    acks = outcomes.acknowledgement_match(history).select(
        "upload_id", "group_code", "batch_no", "batch_pos", F.col("document_code").alias("ack_document_code"),
        F.col("is_complete").alias("acknowledged"), "error", "batch_flagged")
    acks = acks.groupBy("upload_id", "group_code").agg(F.max(F.struct("batch_no", "batch_pos", "ack_document_code",
                                                                      "acknowledged", "error", "batch_flagged")).alias("a"))
    confirmations = outcomes.confirmation_outcomes(history).groupBy("upload_id", "group_code").agg(
        F.max_by(F.struct("confirmed", "document_confirm", "confirm_dian"), "modified").alias("c"))
    rows = (billing.billable_lines(t.billing_sheet, t.uploads, r).filter(F.col("flow") == r.flow_admission)
            .groupBy("upload_id", "group_code").agg(F.count(F.lit(1)).alias("sheet_rows")))
    state = outcomes.current_state(history)
    return (state.join(acks, ["upload_id", "group_code"], "left").join(confirmations, ["upload_id", "group_code"], "left")
            .join(rows, ["upload_id", "group_code"], "left")
            .select("upload_id", "group_code", F.col("a.batch_no").alias("batch_no"), F.col("a.batch_pos").alias("batch_pos"),
                    F.col("a.acknowledged").alias("acknowledged"), F.col("a.ack_document_code").alias("ack_document_code"),
                    F.col("a.error").alias("ack_error"), F.col("a.batch_flagged").alias("batch_flagged"),
                    "document_code", "is_complete", "is_confirm", F.col("c.confirmed").alias("confirmed"),
                    F.col("c.document_confirm").alias("reply_document_confirm"), F.col("c.confirm_dian").alias("confirm_dian"),
                    F.coalesce("sheet_rows", F.lit(0)).cast("bigint").alias("sheet_rows")))


# -- streams over the stored table files -----------------------------------------------------

def _stream_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = run_folder(spark, name)
    return f"{root}/out", f"{root}/checkpoint"

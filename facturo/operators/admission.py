"""Admission invoicing: one validated invoice per (upload, site and admission).

``AdmissionBook`` holds the lazy DataFrames of every step over all admission
uploads at once.  Each property is one logical plan; properties build on each
other, so a composed result (for example the invoices with their validity and
line counts) is a single plan that Catalyst optimizes as a whole.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.functions.cells import as_amount, as_number, as_whole_number, text_before
from facturo.functions.text import operation_type, purchase_order
from facturo.operators import billing, lookups
from facturo.operators.sequence import sequence_within
from facturo.rules import Rules
from facturo.session import checkpoint_root
from facturo.sources.tables import Tables

# Order of the validation rules in an invoice's message list.
RULE_ORDER = ("customer", "site", "authorization", "copay", "patient", "contract", "modality", "product")

# Sheet rows per numbering bucket of invoice lines (each row gives at most three lines).
LINE_BUCKET_ROWS = 4096

# Line kinds in the order a sheet row expands into them.
LINE_KINDS = ("service", "extra", "copay")


def billing_period(uploads: DataFrame, rules: Rules) -> DataFrame:
    """Billing period of each invoice upload, or the posting month when the dates are absent."""
    both = F.col("invoice_start").isNotNull() & F.col("invoice_end").isNotNull()
    return (uploads.filter(F.col("flow").isin(rules.flow_admission, rules.flow_consolidated))
            .select("upload_id", F.col("invoice_date").alias("posting_date"),
                    F.when(both, F.col("invoice_start")).otherwise(F.trunc("invoice_date", "month")).alias("period_start"),
                    F.when(both, F.col("invoice_end")).otherwise(F.last_day("invoice_date")).alias("period_end")))


def admission_upload_ids(uploads: DataFrame, rules: Rules) -> DataFrame:
    return uploads.filter(F.col("flow") == rules.flow_admission).select("upload_id")


class AdmissionBook:
    """Every step of admission invoicing over the given tables."""

    def __init__(self, tables: Tables, rules: Rules | None = None):
        self.t = tables
        self.rules = rules or Rules()

    # -- rows ---------------------------------------------------------------
    @cached_property
    def billable(self) -> DataFrame:
        """Billable rows of admission and consolidated uploads."""
        return billing.billable_lines(self.t.billing_sheet, self.t.uploads, self.rules)

    @cached_property
    def admission_rows(self) -> DataFrame:
        """Billable rows of admission uploads, flagged as repeats or not."""
        rows = self.billable.filter(F.col("flow") == self.rules.flow_admission)
        return billing.flag_repeats(rows, self.t.invoice_history)

    @cached_property
    def line_rows(self) -> DataFrame:
        """Admission rows (repeats flagged) with their line-level modality and item lookups."""
        rows = lookups.resolve_modality(self.admission_rows, self.t.code_lists, F.col("cost_centre"))
        return lookups.resolve_item(rows, self.t.erp_items, F.col("procedure"), F.col("service_type"), self.rules)

    @cached_property
    def invoice_rows(self) -> DataFrame:
        """Non-repeat admission rows: the rows that become invoice lines."""
        return self.line_rows.filter(~F.col("is_repeat"))

    # -- invoices -------------------------------------------------------------
    @cached_property
    def all_groups(self) -> DataFrame:
        """One row per (upload, admission key), repeats included and flagged.

        Repeat status belongs to the key, so grouping every admission row once
        serves both the invoices (non-repeat keys) and the per-upload counters
        (all keys) from a single scan and aggregation of the sheet.  Validation,
        the gate, headers, dimensions and payloads each keep different columns
        of this grouping, which stops Spark from sharing one exchange among
        them; the grouping (one row per invoice, far smaller than the sheet) is
        therefore written once as a checkpoint and read by every branch, instead
        of every branch scanning and grouping the sheet again.
        """
        grouped = billing.group_admissions(self.line_rows)
        checkpoint_root(grouped.sparkSession)
        return grouped.checkpoint()

    @cached_property
    def groups(self) -> DataFrame:
        """One row per invoice: first line, row count, conflicts and line lookup flags."""
        return self.all_groups.filter(~F.col("is_repeat"))

    @cached_property
    def resolved_all(self) -> DataFrame:
        """Every admission key with customer, contract, site and patient resolved."""
        g = lookups.resolve_customer(self.all_groups, self.t.erp_customers, F.col("nit"), F.col("regime"))
        contracts = lookups.active_contracts(self.t.erp_contracts, self.rules).select(
            F.col("id_cliente").alias("_contract_customer"), F.col("name").alias("_contract"), F.col("id_contrato").alias("contract_number"))
        g = (g.withColumnRenamed("found", "customer_found")
              .withColumn("_contract_customer", F.when(F.col("customer_found"), F.col("customer")))
              .join(contracts, "_contract_customer", "left"))
        g = lookups.resolve_site(g, self.t.code_lists, F.col("site_title"))
        known = lookups.registered_numbers(self.t.patient_registry)
        g = g.join(known, g["patient_id"] == known["_patient_number"], "left")
        found = F.coalesce("_patient_known", F.lit(False))
        return g.select(
            *[c for c in g.columns if c not in ("_contract_customer", "_contract", "_patient_number", "_patient_known")],
            F.coalesce("_contract", F.lit("")).alias("contract"),
            F.col("_contract").isNotNull().alias("has_contract"),
            found.alias("patient_found"),
            F.when(found, F.concat(F.coalesce("id_type", F.lit("")), F.col("patient_id")))
             .otherwise(F.col("patient_id")).alias("patient"))

    @cached_property
    def resolved(self) -> DataFrame:
        """Invoices with customer, contract, site and patient resolved."""
        return self.resolved_all.filter(~F.col("is_repeat"))

    @cached_property
    def validated_all(self) -> DataFrame:
        """Every admission key with its failed rules, validity and contract warning."""
        failed = {
            "customer": F.col("conflict_payer") | ~F.col("customer_found"),
            "site": F.col("conflict_site") | ~F.col("site_found"),
            "authorization": F.col("conflict_authorization"),
            "copay": F.col("conflict_copay"),
            "patient": F.col("conflict_patient") | ~F.col("patient_found"),
            "contract": ~F.col("has_contract"),
            "modality": ~F.col("all_modality_found"),
            "product": ~F.col("all_item_found"),
        }
        rules_failed = F.filter(F.array(*[F.when(failed[r], F.lit(r)) for r in RULE_ORDER]), lambda x: x.isNotNull())
        with_failed = self.resolved_all.withColumn("failed", rules_failed)
        return with_failed.withColumns({
            "is_valid": F.size(F.array_remove("failed", "contract")) == 0,
            "has_warning": F.array_contains("failed", "contract")})

    @cached_property
    def validated(self) -> DataFrame:
        """Invoices with their failed rules, validity and contract warning."""
        return self.validated_all.filter(~F.col("is_repeat"))

    # -- per-upload -------------------------------------------------------------
    @cached_property
    def per_upload(self) -> DataFrame:
        """Per admission upload with a billable row: keys, repeats, valid and invalid invoices."""
        inv = ~F.col("is_repeat")
        return self.validated_all.groupBy("upload_id").agg(
            F.count(F.lit(1)).alias("invoice_total"),
            F.count_if("is_repeat").alias("total_repeat"),
            F.array_sort(F.collect_list(F.when(F.col("is_repeat"), F.col("group_code")))).alias("repeated_keys"),
            F.count_if(inv & F.col("is_valid")).alias("invoice_success"),
            F.count_if(inv & ~F.col("is_valid")).alias("invoice_error"))

    @cached_property
    def upload_counts(self) -> DataFrame:
        return self.per_upload

    @cached_property
    def gate(self) -> DataFrame:
        """All-or-nothing gate per admission upload: one invalid invoice holds back the upload."""
        out = admission_upload_ids(self.t.uploads, self.rules).join(self.per_upload, "upload_id", "left")
        has_billable = F.col("invoice_total").isNotNull()
        may_send = has_billable & (F.coalesce(F.col("invoice_error"), F.lit(0)) == 0)
        invoices = F.col("invoice_success") + F.col("invoice_error")
        return out.select("upload_id", has_billable.alias("has_billable"), may_send.alias("may_send"),
                          F.when(may_send, invoices).otherwise(F.lit(0)).cast("bigint").alias("invoices_to_send"))

    @cached_property
    def readiness(self) -> DataFrame:
        c = self.upload_counts
        return c.select("upload_id", F.col("invoice_total").alias("total"), F.col("total_repeat").alias("repeated"),
                        F.col("invoice_success").alias("valid"), F.col("invoice_error").alias("invalid"),
                        (F.col("invoice_error") == 0).alias("may_send"))

    # -- lines, headers and payloads ----------------------------------------------
    @cached_property
    def lines(self) -> DataFrame:
        """Each invoice row expanded into its service, extra-session and copay lines, priced and numbered.

        Rows meet their invoice's contract flag and first-line amount through
        one join on the invoice key; the expansion is a generator over a small
        array per row, and numbering is a per-invoice ranking.
        """
        r = self.rules
        inv = self.resolved.select("upload_id", "group_code", "has_contract",
                                   as_number(F.col("amount")).alias("_header_amount"))
        rows = self.invoice_rows.join(inv, ["upload_id", "group_code"])
        qty = as_number(F.col("quantity"))
        is_pkg = F.col("is_package")
        unit_price = (F.when(is_pkg, F.lit(0.0))
                      .when(F.col("has_contract"), F.lit(0.0))
                      .otherwise(F.when(qty != 0, F.col("_header_amount") / qty)))
        extra = as_whole_number(F.col("extra_sessions"))
        copay = as_number(F.col("copay"))

        def line(kind_no, kind, ltype, item, q, price, amount):
            return F.struct(
                F.lit(kind_no).alias("kind_no"), F.lit(kind).alias("kind"), F.lit(ltype).alias("line_type"),
                item.alias("item"), q.cast("double").alias("quantity"), price.cast("double").alias("unit_price"),
                amount.cast("double").alias("line_amount"))

        generated = F.filter(F.array(
            line(0, "service", "Item", F.col("item"), F.when(is_pkg, F.lit(1.0)).otherwise(qty), unit_price,
                 F.lit(None)),
            F.when(extra > 0, line(1, "extra", "Item", F.lit(r.session_item), extra, F.lit(0.0), F.lit(None))),
            F.when(copay > 0, line(2, "copay", "G/L Account", F.lit(r.copay_account), F.lit(1.0), -copay, -copay)),
        ), lambda x: x.isNotNull())
        expanded = rows.select("upload_id", "group_code", "row_no", "modality",
                               qty.alias("original_quantity"), F.inline(generated))
        numbered = sequence_within(expanded, ["upload_id", "group_code"], ["row_no", "kind_no"],
                                   bucket_rows=LINE_BUCKET_ROWS)
        return numbered.select(
            "upload_id", "group_code", ((F.col("seq") + 1) * 1000).cast("int").alias("line_no"), "row_no",
            "kind", "line_type", "item", "quantity", "unit_price", "original_quantity", "line_amount", "modality")

    @cached_property
    def headers(self) -> DataFrame:
        r = self.rules
        period = billing_period(self.t.uploads, r)
        return (self.resolved.join(period, "upload_id", "left").select(
            "upload_id", "group_code", F.lit(r.document_type).alias("document_type"),
            F.lit(r.invoice_class).alias("invoice_class"), "posting_date", "period_start", "period_end",
            as_amount(F.col("amount")).try_cast("decimal(18,2)").alias("value"), "company_code", "admission_id", "customer",
            F.col("customer").alias("tax_number"), F.col("site_code").alias("responsibility_center"),
            F.lit(r.billing_point).alias("billing_point"), F.lit(r.contact).alias("contact"),
            operation_type(F.col("copay"), False, r).alias("operation_type"),
            purchase_order(F.col("company_code"), F.col("nit"), r).alias("purchase_order")))

    @cached_property
    def purchase_orders(self) -> DataFrame:
        return self.groups.select("upload_id", "group_code",
                                  purchase_order(F.col("company_code"), F.col("nit"), self.rules).alias("purchase_order"))

    @cached_property
    def operation_types(self) -> DataFrame:
        return self.groups.select(F.lit(self.rules.flow_admission).alias("flow"), "upload_id",
                                  F.col("group_code").alias("invoice_key"),
                                  operation_type(F.col("copay"), False, self.rules).alias("operation_type"))

    @cached_property
    def dimensions(self) -> DataFrame:
        """Accounting dimension tags of each invoice, in the ERP's order."""
        tags = F.array(
            F.struct(F.lit(1).alias("pos"), F.lit("TERCERO").alias("code"), text_before(F.col("customer"), "-").alias("value")),
            F.struct(F.lit(2).alias("pos"), F.lit("SEDE").alias("code"), F.col("site_code").alias("value")),
            F.struct(F.lit(3).alias("pos"), F.lit("PACIENTE").alias("code"), F.col("patient").alias("value")),
            F.struct(F.lit(4).alias("pos"), F.lit("LIBRO").alias("code"), F.lit(self.rules.ledger_book).alias("value")),
        )
        return self.resolved.select(F.lit(self.rules.flow_admission).alias("flow"), "upload_id",
                                    F.col("group_code").alias("invoice_key"), F.inline(tags))

    @cached_property
    def invoices(self) -> DataFrame:
        """The invoice table: resolved masters, validity, line count and the upload gate.

        The line count comes from the grouping itself (one service line per
        row, plus its extra-session and copay lines), so no line expansion is
        needed to count lines.
        """
        gate = self.gate.select("upload_id", F.col("may_send").alias("sendable"))
        return (self.validated.join(gate, "upload_id", "left")
                .select("upload_id", "group_code", "customer", "site_code", "patient", "is_valid",
                        F.col("line_count").cast("bigint").alias("line_count"),
                        F.coalesce("sendable", F.lit(False)).alias("sendable")))

    @cached_property
    def sendable_invoices(self) -> DataFrame:
        gate = self.gate.filter("may_send").select("upload_id")
        return self.groups.select("upload_id", "group_code").join(gate, "upload_id", "left_semi")

    def batches(self, size: int | None = None) -> DataFrame:
        """Invoices of sendable uploads cut into consecutive request batches of ``size``."""
        size = self.rules.invoices_per_request if size is None else size
        if size < 1:
            raise ValueError("batch size must be at least 1")
        ranked = sequence_within(self.sendable_invoices, ["upload_id"], ["group_code"], out="_r")
        return ranked.select("upload_id", "group_code", F.floor(F.col("_r") / size).cast("int").alias("batch_no"),
                             (F.col("_r") % size).cast("int").alias("pos"))

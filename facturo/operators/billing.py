"""Billing sheet rows: billable rows, repeats, admission groups, conflicts and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.functions.cells import (
    as_number,
    as_whole_number,
    cell_sql,
    empty_cell_sql,
    is_blank,
    is_number,
    text_before,
)
from facturo.rules import Rules
from facturo.schemas import Billing

# Named billing cells that later steps read; the other cells stay in the sheet.
BILLING_FIELDS = {
    "provider": Billing.PROVIDER,
    "site_title": Billing.SITE_TITLE,
    "id_type": Billing.ID_TYPE,
    "patient_id": Billing.PATIENT_ID,
    "admission_id": Billing.ADMISSION_ID,
    "quantity": Billing.QUANTITY,
    "copay": Billing.COPAY,
    "authorization": Billing.AUTHORIZATION,
    "company_code": Billing.COMPANY_CODE,
    "regime": Billing.REGIME,
    "nit": Billing.PAYER_NIT,
    "amount": Billing.AMOUNT,
    "payer_name": Billing.PAYER_NAME,
    "service_type": Billing.SERVICE_TYPE,
    "cost_centre": Billing.COST_CENTRE,
    "procedure": Billing.PROCEDURE,
    "procedure_name": Billing.PROCEDURE_NAME,
    "extra_sessions": Billing.EXTRA_SESSIONS,
}


def is_billable():
    """Provider, patient, admission, payer and procedure cells all non-empty."""
    return F.expr(" AND ".join(f"NOT {empty_cell_sql(i)}" for i in Billing.REQUIRED))


def group_code():
    """Admission key: site title, '-', admission id, as raw text; a null title reads 'None'."""
    return F.expr(f"concat(coalesce({cell_sql(Billing.SITE_TITLE)}, 'None'), '-', {cell_sql(Billing.ADMISSION_ID)})")


def invoice_uploads(uploads: DataFrame, rules: Rules) -> DataFrame:
    return uploads.filter(F.col("flow").isin(rules.flow_admission, rules.flow_consolidated)).select("upload_id", "flow")


def billable_lines(billing_sheet: DataFrame, uploads: DataFrame, rules: Rules, keep_cells: bool = False) -> DataFrame:
    """Billable rows of invoice uploads with their named cells and admission key.

    The sheet is projected to the cells the rules read right after the scan, so
    the wide ``cells`` array (free-text notes included) never enters a shuffle
    unless ``keep_cells`` asks for it.
    """
    cols = ["upload_id", "row_no", "flow", f"concat(coalesce({cell_sql(Billing.SITE_TITLE)}, 'None'), '-', "
            f"{cell_sql(Billing.ADMISSION_ID)}) AS group_code"]
    cols += [f"{cell_sql(i)} AS {name}" for name, i in BILLING_FIELDS.items()]
    if keep_cells:
        cols.append("cells")
    return (billing_sheet.join(invoice_uploads(uploads, rules), "upload_id")
            .filter(is_billable())
            .selectExpr(*cols))


def uploads_without_billable(billing_sheet: DataFrame, uploads: DataFrame, rules: Rules) -> DataFrame:
    """Invoice uploads that have no billable row: each is an error of its upload."""
    lines = billable_lines(billing_sheet, uploads, rules).select("upload_id").distinct()
    return (invoice_uploads(uploads, rules).join(lines, "upload_id", "left_anti")
            .withColumn("error", F.lit("no billable row")))


def confirmed_keys(history: DataFrame) -> DataFrame:
    """Admission keys of stored invoices that were confirmed (non-empty ``document_confirm``)."""
    return (history.filter(F.col("document_confirm").isNotNull() & (F.col("document_confirm") != ""))
            .select("group_code").distinct())


def flag_repeats(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Adds ``is_repeat``: the admission was already billed and confirmed.  Rows are never removed."""
    keys = confirmed_keys(history).withColumn("is_repeat", F.lit(True))
    joined = lines.join(keys, "group_code", "left")
    return joined.select(*[c for c in joined.columns if c != "is_repeat"],
                         F.coalesce("is_repeat", F.lit(False)).alias("is_repeat"))


CONFLICT_FIELDS = (("payer", "nit"), ("site", "site_title"), ("patient", "patient_id"),
                   ("copay", "copay"), ("authorization", "authorization"))

FIRST_ROW_FIELDS = ("nit", "site_title", "patient_id", "admission_id", "regime", "copay", "amount",
                    "company_code", "id_type", "authorization")


def group_admissions(rows: DataFrame) -> DataFrame:
    """One invoice per (upload, admission key), carrying its first line and its conflicts.

    A single aggregation with partial (map-side) combining: the first line is
    the minimum of a struct led by ``row_no``; each checked field keeps its
    least and greatest value and whether a null occurred, which tells a
    conflict with a fixed-size buffer however many rows an invoice has.
    Line-level lookup results (``modality_found``,
    ``item_found``) are folded in when present.
    """
    first = F.min(F.struct(F.col("row_no"), *[F.col(c) for c in FIRST_ROW_FIELDS])).alias("_first")
    aggs = [first, F.count(F.lit(1)).alias("line_rows")]
    for field, column in CONFLICT_FIELDS:
        aggs.append(F.min(column).alias(f"_least_{field}"))
        aggs.append(F.max(column).alias(f"_greatest_{field}"))
        aggs.append(F.max(F.col(column).isNull()).alias(f"_null_{field}"))
    for flag in ("modality_found", "item_found"):
        if flag in rows.columns:
            aggs.append(F.min(flag).alias(f"all_{flag}"))
    if "is_repeat" in rows.columns:
        aggs.append(F.max("is_repeat").alias("is_repeat"))
    extra = as_whole_number(F.col("extra_sessions"))
    copay = as_number(F.col("copay"))
    lines_per_row = 1 + F.when(extra > 0, 1).otherwise(0) + F.when(copay > 0, 1).otherwise(0)
    aggs.append(F.sum(lines_per_row).alias("line_count"))
    grouped = rows.groupBy("upload_id", "group_code").agg(*aggs)
    # Strings compare by code point, so two distinct values make least and
    # greatest differ; a null beside any value is a conflict of its own.
    conflict_flags = [
        F.coalesce((F.col(f"_least_{field}") != F.col(f"_greatest_{field}"))
                   | (F.col(f"_null_{field}") & F.col(f"_least_{field}").isNotNull()),
                   F.lit(False)).alias(f"conflict_{field}")
        for field, _ in CONFLICT_FIELDS]
    helpers = [f"_{part}_{field}" for field, _ in CONFLICT_FIELDS for part in ("least", "greatest")]
    return grouped.select(
        "*",
        F.col("_first.row_no").alias("first_row_no"),
        *[F.col(f"_first.{c}").alias(c) for c in FIRST_ROW_FIELDS],
        *conflict_flags,
    ).drop(*helpers)


def conflicts(groups: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per (invoice, field) whose rows disagree; null counts as a value of its own.

    ``groups`` come from ``group_admissions`` over ``rows``.  Only the
    conflicting (invoice, field) pairs are expanded back into their distinct
    values: the rows are cut to those pairs by a join, deduplicated by a
    shuffle on (invoice, field, value), and only then gathered per pair.
    """
    parts = []
    for field, column in CONFLICT_FIELDS:
        parts.append(groups.filter(F.col(f"conflict_{field}")).select(
            "upload_id", "group_code", F.lit(field).alias("field"),
            F.col(f"_null_{field}").alias("has_null"),
            F.col(column).alias("kept")))
    flagged = parts[0]
    for p in parts[1:]:
        flagged = flagged.unionByName(p)
    cells = F.array(*[F.struct(F.lit(field).alias("field"), F.col(column).alias("value"))
                      for field, column in CONFLICT_FIELDS])
    values = (rows.select("upload_id", "group_code", F.inline(cells))
              .filter(F.col("value").isNotNull())
              .join(flagged.select("upload_id", "group_code", "field"), ["upload_id", "group_code", "field"], "left_semi")
              .distinct()
              .groupBy("upload_id", "group_code", "field")
              .agg(F.array_sort(F.collect_list("value")).alias("values")))
    out = flagged.join(values, ["upload_id", "group_code", "field"], "left")
    return out.select("upload_id", "group_code", "field",
                      F.coalesce(F.col("values"), F.array().cast("array<string>")).alias("values"),
                      "has_null", "kept")


def quarantine(lines: DataFrame) -> DataFrame:
    """One row per billable row and unusable cell, with the reason and the raw value."""
    quantity = as_number(F.col("quantity"))
    extra = F.col("extra_sessions")
    checks = [
        ("quantity", F.col("quantity"), F.coalesce(quantity <= 0, F.lit(True))),
        ("amount", F.col("amount"), ~is_number(F.col("amount"))),
        ("regime", F.col("regime"), is_blank(F.col("regime"))),
        ("extra_sessions", extra,
         ~is_blank(extra) & F.coalesce(as_whole_number(extra) < 0, F.lit(True))),
    ]
    faults = F.filter(
        F.array(*[F.when(bad, F.struct(F.lit(reason).alias("reason"), value.alias("value")))
                  for reason, value, bad in checks]),
        lambda x: x.isNotNull())
    return (lines.select("upload_id", "row_no", F.explode(faults).alias("f"))
            .select("upload_id", "row_no", "f.reason", "f.value"))


def unknown_payers(lines: DataFrame, customers: DataFrame, rules: Rules) -> DataFrame:
    """Distinct (tax id, payer name) pairs whose tax id no ERP customer carries."""
    pairs = (lines.filter(F.col("nit").isNotNull() & F.col("payer_name").isNotNull()
                          & ~F.col("nit").isin(*rules.placeholder_codes)
                          & ~F.col("payer_name").isin(*rules.placeholder_payer_names))
             .select(text_before(F.col("nit"), "_").alias("tax_id"), F.col("payer_name").alias("customer_name"))
             .distinct())
    known = customers.select("tax_id").distinct()
    return (pairs.join(known, "tax_id", "left_anti")
            .select(F.concat("tax_id", F.lit("_"), "customer_name").alias("name"), "tax_id", "customer_name"))


def unknown_procedures(lines: DataFrame, items: DataFrame, rules: Rules) -> DataFrame:
    """Distinct (code, description) pairs that the item master lacks, as proposed new items.

    Both the bare code and the proposed ``code_description`` are checked, so a
    second run after inserting the proposals proposes none of them again.
    """
    pairs = (lines.filter(F.col("procedure").isNotNull() & F.col("procedure_name").isNotNull()
                          & ~F.col("procedure").isin(*rules.placeholder_codes)
                          & ~F.col("procedure_name").isin(*rules.placeholder_item_names))
             .select(text_before(F.col("procedure"), "_").alias("code"), F.col("procedure_name").alias("item_name"))
             .distinct()
             .withColumn("item_code", F.concat("code", F.lit("_"), "item_name")))
    known = items.select(F.col("item_code").alias("_known")).distinct()
    out = (pairs.join(known, pairs["code"] == known["_known"], "left_anti")
                .join(known, pairs["item_code"] == known["_known"], "left_anti"))
    return out.select("item_code", "code", "item_name", F.lit(rules.new_item_group).alias("item_group"),
                      F.lit(rules.new_item_uom).alias("stock_uom"))

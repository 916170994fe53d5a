"""Business constants of the billing flows, gathered in one object.

The ERP integration hard-codes these values; keeping them together lets a
caller override one (for example a new company tax id) without touching the
transformations that use them.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    # Upload flows as recorded in the uploads table.
    flow_admission: str = "admission"
    flow_consolidated: str = "consolidated"
    flow_patients: str = "patients"
    flow_consumption: str = "consumption"

    # Hemodialysis package rule: this procedure code bypasses the item catalogue
    # and the service type decides the item.
    package_procedure: str = "399501"
    package_service_type: str = "HD PAQUETE"
    session_service_types: tuple[str, ...] = ("HD SESSION", "HD SESION")
    package_item: str = "IG01002"
    package_alt_code: str = "C40111"
    session_item: str = "IG01001"

    # Copay credit line of an admission invoice.
    copay_account: str = "28050501"

    # Placeholder values that never name a real payer or procedure.
    placeholder_codes: tuple[str, ...] = ("NULL", "#N/A", "0", "NIT")
    placeholder_payer_names: tuple[str, ...] = ("NULL",)
    placeholder_item_names: tuple[str, ...] = ("NULL", "0")

    # Defaults of a newly proposed catalogue item.
    new_item_group: str = "Servicios"
    new_item_uom: str = "Nos"

    # Invoice header defaults.
    document_type: str = "Invoice"
    invoice_class: str = "Estándar"
    billing_point: str = "FAC VENT"
    contact: str = "0"
    ledger_book: str = "NCIF"
    currency_code: str = ""
    operation_with_copay: str = "SS-CUFE"
    operation_without_copay: str = "SS-SinAporte"
    consolidated_operation_suffix: str = " multiusuario"

    # Purchase-order rule: payer nits that mark diabetic / non-diabetic orders
    # (none unless the caller names them) and company-code prefixes with the
    # number of characters each one drops.
    diabetic_nit: str | None = None
    non_diabetic_nit: str | None = None
    purchase_order_prefixes: tuple[tuple[str, int], ...] = (("JF-", 3), ("EJC", 3), ("PL1", 2))

    # Consolidated (payer) invoice line.
    consolidated_line_no: int = 1000
    consolidated_unit: str = "UND"
    invoice_unit: str = "UND"

    # Contract status that makes a contract usable, after normalization.
    active_contract_status: str = "ACTIVO"

    # Inventory journal entries of dispensed drugs.
    company_tax_id: str = ""  # of the company that posts the entries; the caller names it
    journal_template: str = "INVENTARIO"
    journal_batch_prefix: str = "INVCNS-"
    journal_bin_prefix: str = "SF"
    journal_entry_type: str = "Negative Adjmt."
    journal_posting_group: str = "NACIONAL"
    dispatched_status: str = "despachado"

    # Sheet markers that precede the data rows.
    patient_marker: str = "TIPO_IDENT"
    dispensing_marker: str = "EST_ADM"

    # ERP reply classification.
    repeated_entity_code: str = "Internal_EntityWithSameKeyExists"
    journal_ok_replies: tuple[str, ...] = ("Registro exitosamente: -;", "Registro con exito;")

    # Patient dimension requests.
    patient_dimension_code: str = "PACIENTE"
    dimension_value_type: str = "Standard"

    # Request batching.
    invoices_per_request: int = 10


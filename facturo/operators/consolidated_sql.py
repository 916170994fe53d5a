"""Reference SQL (DuckDB dialect) stating what the payer-invoice queries return."""

from __future__ import annotations

from facturo.operators.admission_sql import (
    _BILLABLE, _NORM, ADMISSION_GROUPS_SQL, INVOICE_CUSTOMER_SQL, INVOICE_PATIENT_SQL, INVOICE_SITE_SQL, _cell, _num,
)

_ROWS = f"""
rows AS (
  SELECT b.upload_id, b.row_no, COALESCE({_cell(2)}, 'None') || '-' || {_cell(14)} AS group_code,
         {_cell(2)} AS site_title, {_cell(7)} AS id_type, {_cell(8)} AS patient_id, {_cell(18)} AS quantity,
         {_cell(22)} AS copay, {_cell(26)} AS regime, {_cell(37)} AS nit, {_cell(41)} AS amount,
         {_cell(44)} AS service_type, {_cell(46)} AS cost_centre, {_cell(51)} AS procedure
  FROM billing_sheet b JOIN uploads u ON b.upload_id = u.upload_id
  WHERE u.flow = 'consolidated' AND {_BILLABLE}
),
confirmed AS (
  SELECT DISTINCT group_code FROM invoice_history WHERE document_confirm IS NOT NULL AND document_confirm <> ''
)"""

_PAYER_CTES = f"""
grouped AS (
  SELECT r.upload_id, r.nit,
    CAST(sum(CAST({_num('r.amount')} AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount,
    CAST(sum(CAST(trunc({_num('r.quantity')}) AS BIGINT)) AS BIGINT) AS quantity_total,
    count(*)::BIGINT AS row_count, count(c.group_code)::BIGINT AS repeated_rows,
    arg_min(r.copay, r.row_no) AS copay, arg_min(r.regime, r.row_no) AS regime
  FROM rows r LEFT JOIN confirmed c ON r.group_code = c.group_code
  GROUP BY r.upload_id, r.nit
),
picked AS (
  SELECT g.*,
    (SELECT arg_min(c.name, (-epoch_us(c.modified), c.name)) FROM erp_customers c
      WHERE g.regime IS NOT NULL AND g.regime <> ''
        AND c.tax_id = split_part(g.nit, '_', 1) || '-' || substr(g.regime, 1, 1)) AS c1,
    (SELECT arg_min(c.name, (-epoch_us(c.modified), c.name)) FROM erp_customers c
      WHERE c.tax_id = split_part(g.nit, '_', 1)) AS c2
  FROM grouped g
),
inv AS (
SELECT upload_id, nit, amount, quantity_total, row_count, repeated_rows, copay, regime,
       COALESCE(c1, c2, split_part(nit, '_', 1)) AS customer, (c1 IS NOT NULL OR c2 IS NOT NULL) AS found
FROM picked
)"""


PAYER_INVOICES_SQL = f"WITH {_ROWS}, {_PAYER_CTES} SELECT * FROM inv"

_ANNEX_SELECT = f"""
SELECT r.upload_id, r.nit, r.row_no, r.patient_id, r.id_type,
  COALESCE((SELECT arg_min(s.code, (-epoch_us(s.modified), s.code)) FROM code_lists s
            WHERE s.list_name = 'site' AND {_NORM.format(x='s.label')} = {_NORM.format(x='r.site_title')}),
           r.site_title) AS site_code,
  COALESCE((SELECT arg_min(m.label, (-epoch_us(m.modified), m.label)) FROM code_lists m
            WHERE m.list_name = 'modality' AND m.code = r.cost_centre), r.cost_centre) AS modality,
  CASE WHEN r.procedure = '399501' THEN
         CASE WHEN r.service_type = 'HD PAQUETE' THEN 'IG01002'
              WHEN r.service_type IN ('HD SESSION', 'HD SESION') THEN 'IG01001' ELSE '' END
       ELSE COALESCE((SELECT arg_min(e.item_code, (-epoch_us(e.modified), e.item_code)) FROM erp_items e
                      WHERE e.alt_item_code = r.procedure), '') END AS item,
  CAST(trunc({_num('r.quantity')}) AS BIGINT) AS quantity, '' AS "authorization"
FROM rows r"""

PAYER_ANNEX_SQL = f"WITH {_ROWS} {_ANNEX_SELECT}"

_INVOICES = f"""{_ROWS},
{_PAYER_CTES},
annex AS ({_ANNEX_SELECT}),
line AS (
  SELECT i.upload_id, i.nit, i.amount, i.found, i.customer,
    (SELECT arg_min(k.name, (-epoch_us(k.modified), k.name)) FROM erp_contracts k
      WHERE i.found AND k.id_cliente = i.customer) AS contract
  FROM inv i
),
line_item AS (
  SELECT l.*, l.contract IS NOT NULL AS has_contract,
    CASE WHEN l.contract IS NOT NULL
         THEN COALESCE((SELECT k.item_code FROM erp_contracts k WHERE k.name = l.contract), '') END AS item_code
  FROM line l
),
flags AS (
  SELECT a.upload_id, a.nit, count(*)::BIGINT AS annex_rows,
    bool_and(EXISTS (SELECT 1 FROM code_lists s WHERE s.list_name = 'site'
                     AND translate(upper(rtrim(s.label, ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN')
                       = translate(upper(rtrim(r.site_title, ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN'))) AS sites_ok,
    bool_and(EXISTS (SELECT 1 FROM code_lists m WHERE m.list_name = 'modality' AND m.code = r.cost_centre)) AS mods_ok,
    bool_and(a.item <> '') AS items_ok
  FROM annex a JOIN rows r ON r.upload_id = a.upload_id AND r.row_no = a.row_no GROUP BY a.upload_id, a.nit
),
validated AS (
  SELECT i.*, li.has_contract, li.item_code, f.annex_rows,
    list_filter([CASE WHEN NOT i.found THEN 'customer' END, CASE WHEN NOT li.has_contract THEN 'contract' END,
                 CASE WHEN NOT f.sites_ok THEN 'site' END, CASE WHEN NOT f.mods_ok THEN 'modality' END,
                 CASE WHEN NOT f.items_ok THEN 'product' END], lambda x: x IS NOT NULL) AS failed
  FROM inv i JOIN line_item li USING (upload_id, nit) JOIN flags f USING (upload_id, nit)
),
gate AS (SELECT upload_id, bool_and(len(failed) = 0) AS sendable FROM validated GROUP BY upload_id)"""

PAYER_INVOICE_LINE_SQL = f"""WITH {_INVOICES}
SELECT upload_id, nit, 1000 AS line_no, 'Item' AS line_type, 1 AS quantity, 'UND' AS unit, amount AS unit_price,
       item_code, has_contract
FROM line_item"""

CONSOLIDATED_VALIDATION_SQL = f"""WITH {_INVOICES}
SELECT upload_id, nit, failed, len(failed) = 0 AS is_valid FROM validated"""

CONSOLIDATED_UPLOAD_COUNTS_SQL = f"""WITH {_INVOICES}
SELECT v.upload_id, (SELECT count(DISTINCT r.group_code) FROM rows r WHERE r.upload_id = v.upload_id)::BIGINT
         AS invoice_total,
  count(*)::BIGINT AS document_count, sum(v.repeated_rows)::BIGINT AS repeated_rows,
  count(*) FILTER (WHERE len(v.failed) = 0)::BIGINT AS invoice_success,
  count(*) FILTER (WHERE len(v.failed) > 0)::BIGINT AS invoice_error
FROM validated v GROUP BY v.upload_id"""

CONSOLIDATED_INVOICING_SQL = f"""WITH {_INVOICES}
SELECT v.upload_id, v.nit, v.customer, v.amount, v.quantity_total, v.row_count, v.repeated_rows, v.annex_rows,
       v.item_code, len(v.failed) = 0 AS is_valid, g.sendable
FROM validated v JOIN gate g USING (upload_id)"""


def _operation(copay: str) -> str:
    return f"CASE WHEN COALESCE({_num(copay)}, 0) <> 0 THEN 'SS-CUFE' ELSE 'SS-SinAporte' END"


# Tax operation type of admission invoices (first row's copay) and payer invoices.
OPERATION_TYPE_SQL = f"""WITH adm_inv AS ({ADMISSION_GROUPS_SQL}),
pay_inv AS ({PAYER_INVOICES_SQL})
SELECT 'admission' AS flow, upload_id, group_code AS invoice_key, {_operation('copay')} AS operation_type
FROM adm_inv
UNION ALL
SELECT 'consolidated', upload_id, nit, {_operation('copay')} || ' multiusuario' FROM pay_inv"""

# Dimension tags in the ERP's order: admission invoices, then payer invoices.
INVOICE_DIMENSIONS_SQL = f"""WITH adm_inv AS ({INVOICE_CUSTOMER_SQL}),
adm_site AS ({INVOICE_SITE_SQL}),
adm_patient AS ({INVOICE_PATIENT_SQL}),
pay_inv AS ({PAYER_INVOICES_SQL}),
modality AS (
  SELECT code, arg_min(label, (-epoch_us(modified), label)) AS label
  FROM code_lists WHERE list_name = 'modality' GROUP BY code
),
adm AS (
  SELECT a.upload_id, a.group_code AS invoice_key, split_part(a.customer, '-', 1) AS tercero, s.site_code,
         p.patient
  FROM adm_inv a JOIN adm_site s USING (upload_id, group_code) JOIN adm_patient p USING (upload_id, group_code)
),
pay AS (
  SELECT i.upload_id, i.nit AS invoice_key, split_part(i.customer, '-', 1) AS tercero, u.headquarter,
         m.label AS modality
  FROM pay_inv i JOIN uploads u ON u.upload_id = i.upload_id LEFT JOIN modality m ON m.code = u.modality
)
SELECT 'admission' AS flow, upload_id, invoice_key, 1 AS pos, 'TERCERO' AS code, tercero AS value FROM adm
UNION ALL SELECT 'admission', upload_id, invoice_key, 2, 'SEDE', site_code FROM adm
UNION ALL SELECT 'admission', upload_id, invoice_key, 3, 'PACIENTE', patient FROM adm
UNION ALL SELECT 'admission', upload_id, invoice_key, 4, 'LIBRO', 'NCIF' FROM adm
UNION ALL SELECT 'consolidated', upload_id, invoice_key, 1, 'TERCERO', tercero FROM pay
UNION ALL SELECT 'consolidated', upload_id, invoice_key, 2, 'LIBRO', 'NCIF' FROM pay
UNION ALL SELECT 'consolidated', upload_id, invoice_key, 3, 'SEDE', headquarter FROM pay
UNION ALL SELECT 'consolidated', upload_id, invoice_key, 4, 'MODALIDAD', modality FROM pay"""

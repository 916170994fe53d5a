"""Reference SQL (DuckDB dialect) stating what the billing-row and admission queries return.

Each statement reads the stored tables as views named after them and is an
independent restatement of a query's rules, used to check the Spark plans.
"""

from __future__ import annotations


def _cell(i: int) -> str:
    return f"cells[{i + 1}]"


def _empty(i: int) -> str:
    c = _cell(i)
    return (f"({c} IS NULL OR {c} = '' OR COALESCE(substr(kinds, {i + 1}, 1) = 'n' "
            f"AND TRY_CAST({c} AS DOUBLE) = 0, FALSE))")


_BILLABLE = " AND ".join(f"NOT {_empty(i)}" for i in (0, 8, 14, 37, 51))
_NORM = "translate(upper(rtrim({x}, ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN')"

# Billable rows of invoice uploads with the cells the rules read.
_LINES = f"""
lines AS (
  SELECT b.upload_id, b.row_no, u.flow,
         COALESCE({_cell(2)}, 'None') || '-' || {_cell(14)} AS group_code,
         {_cell(2)} AS site_title, {_cell(7)} AS id_type, {_cell(8)} AS patient_id, {_cell(14)} AS admission_id,
         {_cell(18)} AS quantity, {_cell(22)} AS copay, {_cell(23)} AS auth_code, {_cell(24)} AS company_code,
         {_cell(26)} AS regime, {_cell(37)} AS nit, {_cell(41)} AS amount, {_cell(44)} AS service_type,
         {_cell(46)} AS cost_centre, {_cell(51)} AS procedure
  FROM billing_sheet b JOIN uploads u ON b.upload_id = u.upload_id
  WHERE u.flow IN ('admission', 'consolidated') AND {_BILLABLE}
),
confirmed AS (
  SELECT DISTINCT group_code FROM invoice_history WHERE document_confirm IS NOT NULL AND document_confirm <> ''
),
adm AS (
  SELECT l.*, c.group_code IS NOT NULL AS is_repeat
  FROM lines l LEFT JOIN confirmed c ON l.group_code = c.group_code
  WHERE l.flow = 'admission'
)"""

BILLABLE_ROWS_SQL = f"WITH {_LINES} SELECT upload_id, row_no, group_code FROM lines"

REPEAT_ADMISSIONS_SQL = f"WITH {_LINES} SELECT upload_id, row_no, group_code, is_repeat FROM adm"

ADMISSION_GROUPS_SQL = f"""WITH {_LINES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY upload_id, group_code ORDER BY row_no) AS rn,
         count(*) OVER (PARTITION BY upload_id, group_code) AS line_rows
  FROM adm WHERE NOT is_repeat
)
SELECT upload_id, group_code, row_no AS first_row_no, line_rows, nit, site_title, patient_id, admission_id,
       regime, copay, amount, company_code
FROM ranked WHERE rn = 1"""

# Per-upload readiness: every validation rule restated over the invoice rows.
UPLOAD_READINESS_SQL = f"""WITH {_LINES},
inv_rows AS (SELECT * FROM adm WHERE NOT is_repeat),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY upload_id, group_code ORDER BY row_no) AS rn FROM inv_rows) WHERE rn = 1
),
conf AS (
  SELECT upload_id, group_code,
    count(DISTINCT nit) + max(CASE WHEN nit IS NULL THEN 1 ELSE 0 END) > 1 AS c_payer,
    count(DISTINCT site_title) + max(CASE WHEN site_title IS NULL THEN 1 ELSE 0 END) > 1 AS c_site,
    count(DISTINCT patient_id) + max(CASE WHEN patient_id IS NULL THEN 1 ELSE 0 END) > 1 AS c_patient,
    count(DISTINCT copay) + max(CASE WHEN copay IS NULL THEN 1 ELSE 0 END) > 1 AS c_copay,
    count(DISTINCT auth_code) + max(CASE WHEN auth_code IS NULL THEN 1 ELSE 0 END) > 1 AS c_auth,
    bool_and(EXISTS (SELECT 1 FROM code_lists m WHERE m.list_name = 'modality' AND m.code = r.cost_centre)) AS mod_ok,
    bool_and(CASE WHEN r.procedure = '399501'
                  THEN COALESCE(r.service_type IN ('HD PAQUETE', 'HD SESSION', 'HD SESION'), FALSE)
                  ELSE EXISTS (SELECT 1 FROM erp_items i WHERE i.alt_item_code = r.procedure) END) AS item_ok
  FROM inv_rows r GROUP BY upload_id, group_code
),
checked AS (
  SELECT f.upload_id, f.group_code,
    (EXISTS (SELECT 1 FROM erp_customers c WHERE f.regime IS NOT NULL AND f.regime <> ''
             AND c.tax_id = split_part(f.nit, '_', 1) || '-' || substr(f.regime, 1, 1))
     OR EXISTS (SELECT 1 FROM erp_customers c WHERE c.tax_id = split_part(f.nit, '_', 1))) AS customer_ok,
    EXISTS (SELECT 1 FROM code_lists s WHERE s.list_name = 'site'
            AND {_NORM.format(x='s.label')} = {_NORM.format(x='f.site_title')}) AS site_ok,
    EXISTS (SELECT 1 FROM patient_registry p WHERE p.numero_identificacion = f.patient_id) AS patient_ok
  FROM firsts f
),
valid AS (
  SELECT c.upload_id, c.group_code,
    NOT (c_payer OR NOT customer_ok OR c_site OR NOT site_ok OR c_auth OR c_copay OR c_patient OR NOT patient_ok
         OR NOT mod_ok OR NOT item_ok) AS is_valid
  FROM conf c JOIN checked k USING (upload_id, group_code)
),
keys AS (
  SELECT upload_id, group_code, bool_or(is_repeat) AS is_repeat FROM adm GROUP BY upload_id, group_code
)
SELECT k.upload_id, count(*)::BIGINT AS total, count(*) FILTER (WHERE k.is_repeat)::BIGINT AS repeated,
       count(*) FILTER (WHERE v.is_valid)::BIGINT AS valid,
       count(*) FILTER (WHERE NOT v.is_valid)::BIGINT AS invalid,
       count(*) FILTER (WHERE NOT v.is_valid) = 0 AS may_send
FROM keys k LEFT JOIN valid v USING (upload_id, group_code)
GROUP BY k.upload_id"""

CUSTOMER_BY_TAX_ID_SQL = """
SELECT tax_id, arg_min(name, (-epoch_us(modified), name)) AS name, count(*)::BIGINT AS candidates
FROM erp_customers GROUP BY tax_id"""

BILLING_PERIOD_SQL = """
SELECT upload_id, invoice_date AS posting_date,
  CASE WHEN invoice_start IS NOT NULL AND invoice_end IS NOT NULL THEN invoice_start
       ELSE date_trunc('month', invoice_date)::DATE END AS period_start,
  CASE WHEN invoice_start IS NOT NULL AND invoice_end IS NOT NULL THEN invoice_end
       ELSE last_day(invoice_date) END AS period_end
FROM uploads WHERE flow IN ('admission', 'consolidated')"""

_NUM = "regexp_full_match(COALESCE({x}, ''), '-?[0-9]+(\\.[0-9]+)?')"


def _num(x: str) -> str:
    """A cell read as a number, or NULL when it is not one."""
    return f"CASE WHEN {_NUM.format(x=x)} THEN CAST({x} AS DOUBLE) END"


ADMISSION_CONFLICTS_SQL = f"""WITH {_LINES},
inv AS (SELECT * FROM adm WHERE NOT is_repeat),
fields AS (
  SELECT upload_id, group_code, row_no, 'payer' AS field, nit AS v FROM inv
  UNION ALL SELECT upload_id, group_code, row_no, 'site', site_title FROM inv
  UNION ALL SELECT upload_id, group_code, row_no, 'patient', patient_id FROM inv
  UNION ALL SELECT upload_id, group_code, row_no, 'copay', copay FROM inv
  UNION ALL SELECT upload_id, group_code, row_no, 'authorization', auth_code FROM inv
)
SELECT upload_id, group_code, field, list_sort(list_distinct(list(v))) AS "values",
       bool_or(v IS NULL) AS has_null, arg_min(v, row_no) AS kept
FROM fields GROUP BY upload_id, group_code, field
HAVING count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) > 1"""

BILLING_ROW_QUARANTINE_SQL = f"""WITH {_LINES}
SELECT upload_id, row_no, 'quantity' AS reason, quantity AS value FROM lines
  WHERE COALESCE({_num('quantity')} <= 0, TRUE)
UNION ALL SELECT upload_id, row_no, 'amount', amount FROM lines WHERE NOT {_NUM.format(x='amount')}
UNION ALL SELECT upload_id, row_no, 'regime', regime FROM lines WHERE regime IS NULL OR regime = ''
UNION ALL SELECT upload_id, row_no, 'extra_sessions', cells_extra FROM (
  SELECT l.upload_id, l.row_no, b.cells[54] AS cells_extra FROM lines l
  JOIN billing_sheet b ON b.upload_id = l.upload_id AND b.row_no = l.row_no)
  WHERE cells_extra IS NOT NULL AND cells_extra <> ''
    AND NOT COALESCE({_num('cells_extra')} >= 0 AND {_num('cells_extra')} = floor({_num('cells_extra')}), FALSE)"""

PURCHASE_ORDER_SQL = f"""WITH {_LINES},
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY upload_id, group_code ORDER BY row_no) rn
                          FROM adm WHERE NOT is_repeat) WHERE rn = 1)
SELECT upload_id, group_code,
  CASE WHEN starts_with(company_code, 'JF-') OR starts_with(company_code, 'EJC')
         THEN split_part(substr(company_code, 4), '-', 1)
       WHEN starts_with(company_code, 'PL1') THEN split_part(substr(company_code, 3), '-', 1)
       ELSE '' END AS purchase_order
FROM firsts"""

EXPANDED_INVOICE_LINES_SQL = f"""WITH {_LINES},
inv AS (SELECT a.*, b.cells[54] AS extra FROM adm a
        JOIN billing_sheet b ON b.upload_id = a.upload_id AND b.row_no = a.row_no WHERE NOT a.is_repeat),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY upload_id, group_code ORDER BY row_no) rn
                          FROM inv) WHERE rn = 1),
cust AS (
  SELECT f.upload_id, f.group_code,
    COALESCE(
      (SELECT arg_min(c.name, (-epoch_us(c.modified), c.name)) FROM erp_customers c
        WHERE f.regime IS NOT NULL AND f.regime <> ''
          AND c.tax_id = split_part(f.nit, '_', 1) || '-' || substr(f.regime, 1, 1)),
      (SELECT arg_min(c.name, (-epoch_us(c.modified), c.name)) FROM erp_customers c
        WHERE c.tax_id = split_part(f.nit, '_', 1))) AS customer,
    {_num('f.amount')} AS header_amount
  FROM firsts f
),
contract AS (
  SELECT c.upload_id, c.group_code, c.header_amount,
    EXISTS (SELECT 1 FROM erp_contracts k WHERE k.id_cliente = c.customer
            AND {_NORM.format(x='k.estado_contrato')} = 'ACTIVO') AS has_contract
  FROM cust c
),
items AS (
  SELECT i.*,
    CASE WHEN i.procedure = '399501' THEN
           CASE WHEN i.service_type = 'HD PAQUETE' THEN 'IG01002'
                WHEN i.service_type IN ('HD SESSION', 'HD SESION') THEN 'IG01001' ELSE '' END
         ELSE COALESCE((SELECT arg_min(e.item_code, (-epoch_us(e.modified), e.item_code)) FROM erp_items e
                        WHERE e.alt_item_code = i.procedure), '') END AS item,
    COALESCE((SELECT arg_min(m.label, (-epoch_us(m.modified), m.label)) FROM code_lists m
              WHERE m.list_name = 'modality' AND m.code = i.cost_centre), i.cost_centre) AS modality
  FROM inv i
),
expanded AS (
  SELECT i.upload_id, i.group_code, i.row_no, 0 AS k, 'service' AS kind, 'Item' AS line_type, i.item,
    CASE WHEN i.item = 'IG01002' THEN 1.0 ELSE {_num('i.quantity')} END AS quantity,
    CASE WHEN i.item = 'IG01002' OR c.has_contract THEN 0.0
         WHEN {_num('i.quantity')} <> 0 THEN c.header_amount / {_num('i.quantity')} END AS unit_price,
    {_num('i.quantity')} AS original_quantity, CAST(NULL AS DOUBLE) AS line_amount, i.modality
  FROM items i JOIN contract c USING (upload_id, group_code)
  UNION ALL
  SELECT upload_id, group_code, row_no, 1, 'extra', 'Item', 'IG01001', {_num('extra')}, 0.0,
         {_num('quantity')}, NULL, modality
  FROM items WHERE {_num('extra')} > 0 AND {_num('extra')} = floor({_num('extra')})
  UNION ALL
  SELECT upload_id, group_code, row_no, 2, 'copay', 'G/L Account', '28050501', 1.0, -{_num('copay')},
         {_num('quantity')}, -{_num('copay')}, modality
  FROM items WHERE {_num('copay')} > 0
)
SELECT upload_id, group_code,
  CAST(1000 * row_number() OVER (PARTITION BY upload_id, group_code ORDER BY row_no, k) AS INTEGER) AS line_no,
  row_no, kind, line_type, item, quantity, unit_price, original_quantity, line_amount, modality
FROM expanded"""

# Invoices with every lookup resolved, restated once and shared by the per-invoice statements.
_RESOLVED = f"""{_LINES},
inv AS (SELECT * FROM adm WHERE NOT is_repeat),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY upload_id, group_code ORDER BY row_no) rn
                          FROM inv) WHERE rn = 1),
cust AS (
  SELECT f.*,
    (SELECT arg_min(c.name, (-epoch_us(c.modified), c.name)) FROM erp_customers c
      WHERE f.regime IS NOT NULL AND f.regime <> ''
        AND c.tax_id = split_part(f.nit, '_', 1) || '-' || substr(f.regime, 1, 1)) AS c1,
    (SELECT arg_min(c.name, (-epoch_us(c.modified), c.name)) FROM erp_customers c
      WHERE c.tax_id = split_part(f.nit, '_', 1)) AS c2
  FROM firsts f
),
resolved AS (
  SELECT c.upload_id, c.group_code, c.nit, c.regime, c.copay, c.amount, c.company_code, c.admission_id,
    COALESCE(c1, c2, split_part(nit, '_', 1)) AS customer, (c1 IS NOT NULL OR c2 IS NOT NULL) AS customer_found,
    (SELECT arg_min(k.name, (-epoch_us(k.modified), k.name)) FROM erp_contracts k
      WHERE (c1 IS NOT NULL OR c2 IS NOT NULL) AND k.id_cliente = COALESCE(c1, c2)
        AND {_NORM.format(x='k.estado_contrato')} = 'ACTIVO') AS contract,
    (SELECT arg_min(s.code, (-epoch_us(s.modified), s.code)) FROM code_lists s
      WHERE s.list_name = 'site' AND {_NORM.format(x='s.label')} = {_NORM.format(x='c.site_title')}) AS site,
    c.site_title,
    EXISTS (SELECT 1 FROM patient_registry p WHERE p.numero_identificacion = c.patient_id) AS patient_found,
    c.patient_id, c.id_type
  FROM cust c
)"""

INVOICE_CUSTOMER_SQL = f"WITH {_RESOLVED} SELECT upload_id, group_code, customer, customer_found AS found FROM resolved"

INVOICE_CONTRACT_SQL = f"""WITH {_RESOLVED}
SELECT upload_id, group_code, COALESCE(contract, '') AS contract, contract IS NOT NULL AS has_contract FROM resolved"""

INVOICE_SITE_SQL = f"""WITH {_RESOLVED}
SELECT upload_id, group_code, COALESCE(site, site_title) AS site_code, site IS NOT NULL AS found FROM resolved"""

INVOICE_PATIENT_SQL = f"""WITH {_RESOLVED}
SELECT upload_id, group_code,
  CASE WHEN patient_found THEN COALESCE(id_type, '') || patient_id ELSE patient_id END AS patient,
  patient_found AS found
FROM resolved"""

LINE_MODALITY_SQL = f"""WITH {_LINES}
SELECT a.upload_id, a.row_no,
  COALESCE((SELECT arg_min(m.label, (-epoch_us(m.modified), m.label)) FROM code_lists m
            WHERE m.list_name = 'modality' AND m.code = a.cost_centre), a.cost_centre) AS modality,
  EXISTS (SELECT 1 FROM code_lists m WHERE m.list_name = 'modality' AND m.code = a.cost_centre) AS found
FROM adm a WHERE NOT a.is_repeat"""

LINE_ITEM_SQL = f"""WITH {_LINES},
matched AS (
  SELECT a.upload_id, a.row_no, a.procedure, a.service_type,
    (SELECT arg_min(e.item_code, (-epoch_us(e.modified), e.item_code)) FROM erp_items e
      WHERE e.alt_item_code = a.procedure) AS hit
  FROM adm a WHERE NOT a.is_repeat
)
SELECT upload_id, row_no,
  CASE WHEN procedure = '399501' THEN
         CASE WHEN service_type = 'HD PAQUETE' THEN 'IG01002'
              WHEN service_type IN ('HD SESSION', 'HD SESION') THEN 'IG01001' ELSE '' END
       ELSE COALESCE(hit, '') END AS item,
  CASE WHEN procedure = '399501' AND service_type = 'HD PAQUETE' THEN 'C40111' ELSE procedure END AS alt_code,
  COALESCE(procedure = '399501' AND service_type = 'HD PAQUETE', FALSE) AS is_package,
  CASE WHEN procedure = '399501' THEN COALESCE(service_type IN ('HD PAQUETE', 'HD SESSION', 'HD SESION'), FALSE)
       ELSE hit IS NOT NULL END AS found
FROM matched"""

INVOICE_HEADERS_SQL = f"""WITH {_RESOLVED},
period AS ({BILLING_PERIOD_SQL})
SELECT r.upload_id, r.group_code, 'Invoice' AS document_type, 'Estándar' AS invoice_class, p.posting_date,
  p.period_start, p.period_end,
  CASE WHEN {_NUM.format(x='r.amount')} THEN CAST(r.amount AS DECIMAL(18,2)) END AS value,
  r.company_code, r.admission_id, r.customer, r.customer AS tax_number,
  COALESCE(r.site, r.site_title) AS responsibility_center, 'FAC VENT' AS billing_point, '0' AS contact,
  CASE WHEN COALESCE({_num('r.copay')}, 0) <> 0 THEN 'SS-CUFE' ELSE 'SS-SinAporte' END AS operation_type,
  CASE WHEN starts_with(r.company_code, 'JF-') OR starts_with(r.company_code, 'EJC')
         THEN split_part(substr(r.company_code, 4), '-', 1)
       WHEN starts_with(r.company_code, 'PL1') THEN split_part(substr(r.company_code, 3), '-', 1)
       ELSE '' END AS purchase_order
FROM resolved r LEFT JOIN period p ON p.upload_id = r.upload_id"""

# Every admission key (repeats included) with its validation, restated from the rules.
_VALIDATED = f"""{_RESOLVED},
keys AS (SELECT upload_id, group_code, bool_or(is_repeat) AS is_repeat FROM adm GROUP BY upload_id, group_code),
conf AS (
  SELECT upload_id, group_code,
    count(DISTINCT nit) + max(CASE WHEN nit IS NULL THEN 1 ELSE 0 END) > 1 AS c_payer,
    count(DISTINCT site_title) + max(CASE WHEN site_title IS NULL THEN 1 ELSE 0 END) > 1 AS c_site,
    count(DISTINCT patient_id) + max(CASE WHEN patient_id IS NULL THEN 1 ELSE 0 END) > 1 AS c_patient,
    count(DISTINCT copay) + max(CASE WHEN copay IS NULL THEN 1 ELSE 0 END) > 1 AS c_copay,
    count(DISTINCT auth_code) + max(CASE WHEN auth_code IS NULL THEN 1 ELSE 0 END) > 1 AS c_auth,
    bool_and(EXISTS (SELECT 1 FROM code_lists m WHERE m.list_name = 'modality' AND m.code = r.cost_centre)) AS mod_ok,
    bool_and(CASE WHEN r.procedure = '399501'
                  THEN COALESCE(r.service_type IN ('HD PAQUETE', 'HD SESSION', 'HD SESION'), FALSE)
                  ELSE EXISTS (SELECT 1 FROM erp_items i WHERE i.alt_item_code = r.procedure) END) AS item_ok,
    sum(1 + CASE WHEN {_num('(SELECT b.cells[54] FROM billing_sheet b WHERE b.upload_id = r.upload_id AND b.row_no = r.row_no)')} > 0
                  AND {_num('(SELECT b.cells[54] FROM billing_sheet b WHERE b.upload_id = r.upload_id AND b.row_no = r.row_no)')}
                      = floor({_num('(SELECT b.cells[54] FROM billing_sheet b WHERE b.upload_id = r.upload_id AND b.row_no = r.row_no)')})
                  THEN 1 ELSE 0 END
          + CASE WHEN {_num('r.copay')} > 0 THEN 1 ELSE 0 END)::BIGINT AS line_count
  FROM inv r GROUP BY upload_id, group_code
),
validated AS (
  SELECT r.*, c.line_count,
    list_filter([
      CASE WHEN c.c_payer OR NOT r.customer_found THEN 'customer' END,
      CASE WHEN c.c_site OR r.site IS NULL THEN 'site' END,
      CASE WHEN c.c_auth THEN 'authorization' END,
      CASE WHEN c.c_copay THEN 'copay' END,
      CASE WHEN c.c_patient OR NOT r.patient_found THEN 'patient' END,
      CASE WHEN r.contract IS NULL THEN 'contract' END,
      CASE WHEN NOT c.mod_ok THEN 'modality' END,
      CASE WHEN NOT c.item_ok THEN 'product' END], lambda x: x IS NOT NULL) AS failed
  FROM resolved r JOIN conf c USING (upload_id, group_code)
),
judged AS (
  SELECT *, len(list_filter(failed, lambda x: x <> 'contract')) = 0 AS is_valid,
         list_contains(failed, 'contract') AS has_warning
  FROM validated
),
per_upload AS (
  SELECT k.upload_id, count(*)::BIGINT AS invoice_total, count(*) FILTER (WHERE k.is_repeat)::BIGINT AS total_repeat,
    COALESCE(list_sort(list(k.group_code) FILTER (WHERE k.is_repeat)), []) AS repeated_keys,
    count(*) FILTER (WHERE j.is_valid)::BIGINT AS invoice_success,
    count(*) FILTER (WHERE NOT j.is_valid)::BIGINT AS invoice_error
  FROM keys k LEFT JOIN judged j USING (upload_id, group_code) GROUP BY k.upload_id
),
gate AS (
  SELECT u.upload_id, p.upload_id IS NOT NULL AS has_billable,
    p.upload_id IS NOT NULL AND COALESCE(p.invoice_error, 0) = 0 AS may_send,
    CASE WHEN p.upload_id IS NOT NULL AND COALESCE(p.invoice_error, 0) = 0
         THEN p.invoice_success + p.invoice_error ELSE 0 END::BIGINT AS invoices_to_send
  FROM uploads u LEFT JOIN per_upload p ON p.upload_id = u.upload_id WHERE u.flow = 'admission'
)"""

ADMISSION_VALIDATION_SQL = f"""WITH {_VALIDATED}
SELECT upload_id, group_code, failed, is_valid, has_warning FROM judged"""

UPLOAD_INVOICE_COUNTS_SQL = f"""WITH {_VALIDATED}
SELECT upload_id, invoice_total, total_repeat, repeated_keys, invoice_success, invoice_error FROM per_upload"""

SENDABLE_UPLOADS_SQL = f"WITH {_VALIDATED} SELECT upload_id, has_billable, may_send, invoices_to_send FROM gate"

ADMISSION_INVOICING_SQL = f"""WITH {_VALIDATED}
SELECT j.upload_id, j.group_code, j.customer, COALESCE(j.site, j.site_title) AS site_code,
  CASE WHEN j.patient_found THEN COALESCE(j.id_type, '') || j.patient_id ELSE j.patient_id END AS patient,
  j.is_valid, j.line_count, COALESCE(g.may_send, FALSE) AS sendable
FROM judged j LEFT JOIN gate g USING (upload_id)"""

INVOICE_BATCHES_SQL = f"""WITH {_VALIDATED},
ranked AS (
  SELECT j.upload_id, j.group_code, row_number() OVER (PARTITION BY j.upload_id ORDER BY j.group_code) - 1 AS r
  FROM judged j JOIN gate g ON g.upload_id = j.upload_id AND g.may_send
)
SELECT upload_id, group_code, CAST(r // 10 AS INTEGER) AS batch_no, CAST(r % 10 AS INTEGER) AS pos FROM ranked"""

UNKNOWN_PAYERS_SQL = f"""WITH {_LINES},
pairs AS (
  SELECT DISTINCT split_part(l.nit, '_', 1) AS tax_id, b.cells[44] AS customer_name
  FROM lines l JOIN billing_sheet b ON b.upload_id = l.upload_id AND b.row_no = l.row_no
  WHERE l.nit NOT IN ('NULL', '#N/A', '0', 'NIT') AND b.cells[44] IS NOT NULL AND b.cells[44] <> 'NULL'
)
SELECT tax_id || '_' || customer_name AS name, tax_id, customer_name FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM erp_customers c WHERE c.tax_id = p.tax_id)"""

UNKNOWN_PROCEDURES_SQL = f"""WITH {_LINES},
pairs AS (
  SELECT DISTINCT split_part(l.procedure, '_', 1) AS code, b.cells[53] AS item_name
  FROM lines l JOIN billing_sheet b ON b.upload_id = l.upload_id AND b.row_no = l.row_no
  WHERE l.procedure NOT IN ('NULL', '#N/A', '0', 'NIT') AND b.cells[53] IS NOT NULL
    AND b.cells[53] NOT IN ('NULL', '0')
)
SELECT code || '_' || item_name AS item_code, code, item_name, 'Servicios' AS item_group, 'Nos' AS stock_uom
FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM erp_items i WHERE i.item_code = p.code OR i.item_code = p.code || '_' || p.item_name)"""

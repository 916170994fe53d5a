"""Reference SQL (DuckDB dialect) stating what the stored-invoice log queries return."""

from __future__ import annotations

from facturo.operators.admission_sql import _BILLABLE, _cell

_STATE = """
rows AS (SELECT DISTINCT * FROM invoice_history),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY upload_id, group_code) AS versions,
    row_number() OVER (PARTITION BY upload_id, group_code
                       ORDER BY modified DESC, COALESCE(is_confirm, FALSE) DESC, COALESCE(is_complete, FALSE) DESC,
                                document_code DESC NULLS LAST) AS rn
  FROM rows
),
state AS (SELECT * FROM ranked WHERE rn = 1)"""

INVOICE_CURRENT_STATE_SQL = f"""WITH {_STATE}
SELECT upload_id, group_code, nit, document_code, document_confirm, confirm_dian, is_complete, is_confirm, modified,
       versions::BIGINT AS versions
FROM state"""

PENDING_CONFIRMATIONS_SQL = f"""WITH {_STATE}
SELECT upload_id, group_code, document_code, document_code AS request_no FROM state
WHERE COALESCE(is_complete, FALSE) AND NOT COALESCE(is_confirm, FALSE)"""

SEND_COUNTS_SQL = f"""WITH {_STATE}
SELECT upload_id, count(*) FILTER (WHERE COALESCE(is_complete, FALSE))::BIGINT AS send_success,
       count(*) FILTER (WHERE NOT COALESCE(is_complete, FALSE))::BIGINT AS send_error
FROM state GROUP BY upload_id"""

CONFIRM_COUNTS_SQL = f"""WITH {_STATE}
SELECT u.upload_id,
  count(s.group_code) FILTER (WHERE COALESCE(s.is_confirm, FALSE))::BIGINT AS confirmed,
  count(s.group_code) FILTER (WHERE NOT COALESCE(s.is_confirm, FALSE))::BIGINT AS unconfirmed
FROM uploads u LEFT JOIN state s ON s.upload_id = u.upload_id AND COALESCE(s.is_complete, FALSE)
WHERE u.flow IN ('admission', 'consolidated') GROUP BY u.upload_id"""

CONFIRMATION_OUTCOMES_SQL = """
WITH replies AS (
  SELECT upload_id, group_code, modified, max(confirm_response) AS reply FROM invoice_history
  WHERE confirm_response IS NOT NULL GROUP BY upload_id, group_code, modified
),
parsed AS (
  SELECT *, TRY_CAST(reply AS JSON) AS j FROM replies
),
judged AS (
  SELECT *, json_type(j) = 'OBJECT' AND NOT list_contains(json_keys(j), 'error')
            AND json_type(j, '$.value') = 'VARCHAR' AND json_extract_string(j, '$.value') <> '' AS ok
  FROM parsed
)
SELECT upload_id, group_code, modified, COALESCE(ok, FALSE) AS confirmed,
  CASE WHEN ok THEN split_part(json_extract_string(j, '$.value'), ';', 1) END AS document_confirm,
  CASE WHEN ok AND contains(json_extract_string(j, '$.value'), ';')
       THEN split_part(json_extract_string(j, '$.value'), ';', 2) END AS confirm_dian
FROM judged"""

# Billable admission rows joined to their upload's stored invoice state.
RECONCILIATION_ROWS_SQL = f"""WITH {_STATE},
sheet_rows AS (
  SELECT b.upload_id, b.row_no, COALESCE({_cell(2)}, 'None') || '-' || {_cell(14)} AS group_code, b.cells
  FROM billing_sheet b JOIN uploads u ON b.upload_id = u.upload_id
  WHERE u.flow = 'admission' AND {_BILLABLE}
)
SELECT r.upload_id, r.row_no, r.group_code, s.document_confirm, s.document_code, r.cells
FROM sheet_rows r JOIN state s ON s.upload_id = r.upload_id AND s.group_code = r.group_code"""

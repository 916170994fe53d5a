"""Reference SQL (DuckDB dialect) stating what the dispensing queries return."""

from __future__ import annotations

from facturo.operators.patients_sql import data_rows_sql

_DISPATCHED = f"""
dispatched AS (
  SELECT * FROM {data_rows_sql('dispensing_sheet', 'EST_ADM')} WHERE lower(cells[17]) = 'despachado'
),
sites AS (
  SELECT TRY_CAST(number AS HUGEINT) AS n, arg_min(code, (-epoch_us(modified), code)) AS code
  FROM code_lists WHERE list_name = 'site' AND regexp_full_match(COALESCE(number, ''), '-?[0-9]+')
  GROUP BY TRY_CAST(number AS HUGEINT)
),
sited AS (
  SELECT d.*, COALESCE(s.code, '') AS site_code, s.code IS NOT NULL AS found
  FROM dispatched d LEFT JOIN sites s
    ON regexp_full_match(COALESCE(d.cells[1], ''), '-?[0-9]+') AND TRY_CAST(d.cells[1] AS HUGEINT) = s.n
)"""

DISPATCHED_ROWS_SQL = f"WITH {_DISPATCHED} SELECT upload_id, row_no FROM dispatched"

DISPENSING_SITE_SQL = f"WITH {_DISPATCHED} SELECT upload_id, row_no, site_code, found FROM sited"

_QTY = ("CASE WHEN cells[13] IS NULL OR cells[13] = '' THEN 0.0 "
        "WHEN regexp_full_match(cells[13], '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(cells[13] AS DOUBLE) END")
_DATE = ("COALESCE("
         "CASE WHEN regexp_full_match(COALESCE(cells[8], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
         "THEN CAST(try_strptime(cells[8], '%Y-%m-%d %H:%M:%S') AS DATE) END, "
         "CASE WHEN regexp_full_match(COALESCE(cells[8], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
         "THEN CAST(try_strptime(cells[8], '%Y-%m-%d') AS DATE) END, "
         "CASE WHEN regexp_full_match(COALESCE(cells[8], ''), '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
         "THEN CAST(try_strptime(cells[8], '%d/%m/%Y') AS DATE) END)")

JOURNAL_ENTRIES_SQL = f"""WITH {_DISPATCHED}
SELECT upload_id, row_no, 'INVENTARIO' AS template, 'INVCNS-' || site_code AS batch, {_DATE} AS posting_date,
  'Negative Adjmt.' AS entry_type, COALESCE(cells[9], '') AS item_no, site_code AS location,
  'SF' || site_code AS bin, CAST(trunc({_QTY}) AS BIGINT) AS quantity, '' AS dim1, 'NCIF' AS dim2,
  site_code AS dim3, COALESCE(cells[4], '') || COALESCE(cells[5], '') AS dim4, '' AS dim5, '' AS lot_no,
  'NACIONAL' AS posting_group
FROM sited"""

CONSUMPTION_COUNTS_SQL = f"""WITH {_DISPATCHED}
SELECT u.upload_id, count(s.row_no)::BIGINT AS rows_read, count(s.row_no)::BIGINT AS created, 0::BIGINT AS repeated,
  count(*) FILTER (WHERE s.found)::BIGINT AS valid, count(*) FILTER (WHERE NOT s.found)::BIGINT AS invalid,
  0::BIGINT AS synced, 0::BIGINT AS sync_error, 0::BIGINT AS connection_error, FALSE AS had_error
FROM uploads u LEFT JOIN sited s ON s.upload_id = u.upload_id
WHERE u.flow = 'consumption' GROUP BY u.upload_id"""

CONSUMPTION_DIMENSION_ACTIONS_SQL = f"""WITH {_DISPATCHED},
per_code AS (
  SELECT COALESCE(cells[4], '') || COALESCE(cells[5], '') AS code, arg_min(cells[6], (upload_id, row_no)) AS name
  FROM sited WHERE found GROUP BY 1
)
SELECT c.code, c.name,
  CASE WHEN d.code IS NULL THEN 'create' WHEN NOT COALESCE(d.is_sync, FALSE) THEN 'resend' ELSE 'none' END AS action
FROM per_code c LEFT JOIN patient_dimensions d ON d.code = c.code"""

# Dispatched rows with text cells defaulted to '', the quantity as a number and the order day.
_TEXT_CELLS = (
    (0, "est_adm"), (1, "id_unico"), (2, "ingreso"), (3, "tipo_identificacion"), (4, "identificacion"),
    (5, "nombre"), (6, "responsable_eps"), (8, "codigo_medicamento"), (9, "descripcion_medicamento"),
    (10, "justificacion"), (11, "posologia"), (13, "codigo_unidad"), (14, "descripcion_unidad"),
    (15, "codigo_estado"), (16, "descripcion_estado"), (17, "codigo_ubicacion"), (18, "descripcion_ubicacion"),
)
NORMALIZED_DISPENSING_SQL = f"""WITH {_DISPATCHED}
SELECT upload_id, row_no,
  {", ".join(f"COALESCE(cells[{i + 1}], '') AS {name}" for i, name in _TEXT_CELLS)},
  {_QTY} AS cantidad, {_DATE} AS posting_date
FROM dispatched"""

CONSUMPTION_IMPORT_SQL = f"""WITH {_DISPATCHED}
SELECT upload_id, row_no, site_code, COALESCE(cells[4], '') || COALESCE(cells[5], '') AS dimension_code,
  COALESCE(cells[9], '') AS item_no, {_DATE} AS posting_date, CAST(trunc({_QTY}) AS BIGINT) AS quantity,
  site_code <> '' AS is_valid
FROM sited WHERE upload_id IN (SELECT upload_id FROM uploads WHERE flow = 'consumption')"""

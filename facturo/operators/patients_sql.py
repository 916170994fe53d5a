"""Reference SQL (DuckDB dialect) stating what the patient-roster queries return."""

from __future__ import annotations


def _empty0() -> str:
    return ("(cells[1] IS NULL OR cells[1] = '' OR COALESCE(substr(kinds, 1, 1) = 'n' "
            "AND TRY_CAST(cells[1] AS DOUBLE) = 0, FALSE))")


def data_rows_sql(table: str, marker: str) -> str:
    return f"""(
  SELECT s.* FROM {table} s
  JOIN (SELECT upload_id, min(row_no) AS m FROM {table} WHERE cells[1] = '{marker}' GROUP BY upload_id) k
    ON s.upload_id = k.upload_id
  WHERE s.row_no > k.m AND NOT {_empty0()})"""


SHEET_DATA_ROWS_SQL = f"""
SELECT 'patient' AS sheet, upload_id, row_no FROM {data_rows_sql('patient_sheet', 'TIPO_IDENT')}
UNION ALL
SELECT 'dispensing', upload_id, row_no FROM {data_rows_sql('dispensing_sheet', 'EST_ADM')}"""


def _first(list_name: str, key: str, value: str, probe: str) -> str:
    return (f"(SELECT arg_min(c.{value}, (-epoch_us(c.modified), c.{value})) FROM code_lists c "
            f"WHERE c.list_name = '{list_name}' AND c.{key} = {probe})")


_DECODED = f"""
decoded AS (
  SELECT p.upload_id, p.row_no, p.cells,
    {_first('id_type', 'code', 'label', 'p.cells[1]')} AS id_type_desc,
    COALESCE({_first('user_type', 'label', 'code', 'p.cells[11]')}, '') AS user_type_code,
    {_first('responsible', 'code', 'label', 'p.cells[12]')} AS responsible_title,
    {_first('care_type', 'code', 'label', 'p.cells[13]')} AS care_title
  FROM {data_rows_sql('patient_sheet', 'TIPO_IDENT')} p
)"""

DECODED_PATIENT_ROWS_SQL = f"""WITH {_DECODED}
SELECT upload_id, row_no, id_type_desc, user_type_code, responsible_title, care_title FROM decoded"""

_STATUS = f"""{_DECODED},
checked AS (
  SELECT *,
    list_filter([CASE WHEN responsible_title IS NULL THEN 'responsible' END,
                 CASE WHEN care_title IS NULL THEN 'care_type' END,
                 CASE WHEN cells[10] IS NULL OR cells[10] = '' THEN 'user_type' END], lambda x: x IS NOT NULL) AS rej,
    list_filter([CASE WHEN id_type_desc IS NULL THEN 'id_type' END,
                 CASE WHEN NOT (
                   (regexp_full_match(COALESCE(cells[14], ''), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                    AND try_strptime(cells[14], '%Y-%m-%d') IS NOT NULL)
                   OR (regexp_full_match(COALESCE(cells[14], ''), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                    AND try_strptime(cells[14], '%d/%m/%Y') IS NOT NULL)) THEN 'date' END],
                lambda x: x IS NOT NULL) AS drp
  FROM decoded
),
status AS (
  SELECT upload_id, row_no, cells,
    CASE WHEN len(rej) > 0 THEN 'rejected' WHEN len(drp) > 0 THEN 'dropped' ELSE 'accepted' END AS status,
    CASE WHEN len(rej) > 0 THEN rej WHEN len(drp) > 0 THEN drp ELSE [] END AS reasons,
    CAST(CASE WHEN len(rej) > 0 THEN len(rej) ELSE 0 END AS INTEGER) AS error_count
  FROM checked
),
keyed AS (
  SELECT upload_id, row_no,
    upper(COALESCE(cells[1], '') || COALESCE(cells[2], '') || '_' || COALESCE(cells[10], '')) AS group_code,
    upper(COALESCE(cells[1], '') || COALESCE(cells[2], '')) AS dimension
  FROM status WHERE status = 'accepted'
),
outcome AS (
  SELECT k.*,
    CASE WHEN row_number() OVER (PARTITION BY group_code ORDER BY upload_id, row_no) = 1
          AND NOT EXISTS (SELECT 1 FROM patient_registry r WHERE r.group_code = k.group_code)
         THEN 'created' ELSE 'repeated' END AS outcome
  FROM keyed k
)"""

PATIENT_ROW_STATUS_SQL = f"""WITH {_STATUS}
SELECT upload_id, row_no, status, reasons, error_count FROM status"""

NEW_PATIENT_KEYS_SQL = f"""WITH {_STATUS}
SELECT upload_id, row_no, group_code, dimension, outcome FROM outcome"""

PATIENT_ROSTER_IMPORT_SQL = f"""WITH {_STATUS}
SELECT s.upload_id, s.row_no, CASE WHEN s.status = 'accepted' THEN o.outcome ELSE s.status END AS status,
       o.group_code, s.error_count
FROM status s LEFT JOIN outcome o USING (upload_id, row_no)
WHERE s.upload_id IN (SELECT upload_id FROM uploads WHERE flow = 'patients')"""

PATIENT_IMPORT_COUNTS_SQL = f"""WITH {_STATUS},
roster AS (
  SELECT s.upload_id, CASE WHEN s.status = 'accepted' THEN o.outcome ELSE s.status END AS status, s.error_count
  FROM status s LEFT JOIN outcome o USING (upload_id, row_no)
)
SELECT u.upload_id,
  count(*) FILTER (WHERE r.status IN ('created', 'repeated'))::BIGINT AS total,
  count(*) FILTER (WHERE r.status = 'created')::BIGINT AS created,
  count(*) FILTER (WHERE r.status = 'repeated')::BIGINT AS repeated,
  COALESCE(sum(r.error_count) FILTER (WHERE r.status = 'rejected'), 0)::BIGINT AS total_error,
  count(*) FILTER (WHERE r.status = 'rejected')::BIGINT AS rejected,
  count(*) FILTER (WHERE r.status = 'dropped')::BIGINT AS dropped
FROM uploads u LEFT JOIN roster r ON r.upload_id = u.upload_id
WHERE u.flow = 'patients' GROUP BY u.upload_id"""

PATIENT_FULL_NAMES_SQL = """
SELECT group_code, COALESCE(primer_nombre, '')
  || CASE WHEN segundo_nombre IS NOT NULL AND segundo_nombre <> '' THEN ' ' || segundo_nombre ELSE '' END
  || CASE WHEN primer_apellido IS NOT NULL AND primer_apellido <> '' THEN ' ' || primer_apellido ELSE '' END
  || CASE WHEN segundo_apellido IS NOT NULL AND segundo_apellido <> '' THEN ' ' || segundo_apellido ELSE '' END
  AS full_name
FROM patient_registry"""

PENDING_PATIENT_SYNC_SQL = """
SELECT group_code, dimension FROM patient_registry
WHERE NOT COALESCE(is_sync, FALSE) AND origin IS DISTINCT FROM 'Import'"""

DIMENSION_ACTIONS_SQL = f"""WITH names AS ({PATIENT_FULL_NAMES_SQL}),
pending AS ({PENDING_PATIENT_SYNC_SQL}),
per_code AS (
  SELECT p.dimension AS code, arg_min(n.full_name, p.group_code) AS name
  FROM pending p JOIN names n USING (group_code) GROUP BY p.dimension
)
SELECT c.code, c.name,
  CASE WHEN d.code IS NULL THEN 'create' WHEN NOT COALESCE(d.is_sync, FALSE) THEN 'resend' ELSE 'none' END AS action
FROM per_code c LEFT JOIN patient_dimensions d ON d.code = c.code"""

CREATE_OUTCOMES_SQL = """
WITH replies AS (
  SELECT 'patient' AS source, group_code AS key, sync_response AS reply FROM patient_registry
  WHERE sync_response IS NOT NULL
  UNION ALL
  SELECT 'dimension', code, response FROM patient_dimensions WHERE response IS NOT NULL
),
parsed AS (
  SELECT source, key, reply,
    CASE WHEN json_type(TRY_CAST(reply AS JSON)) = 'OBJECT' THEN json_keys(TRY_CAST(reply AS JSON)) END AS keys
  FROM replies
)
SELECT source, key,
  CASE WHEN keys IS NOT NULL AND NOT list_contains(keys, 'error') THEN 'Created'
       WHEN keys IS NOT NULL AND json_extract_string(TRY_CAST(reply AS JSON), '$.error.code') = 'Internal_EntityWithSameKeyExists'
         THEN 'Repeated'
       ELSE 'Error' END AS outcome,
  (keys IS NOT NULL AND (NOT list_contains(keys, 'error')
     OR json_extract_string(TRY_CAST(reply AS JSON), '$.error.code') = 'Internal_EntityWithSameKeyExists')) AS synced
FROM parsed"""

PATIENT_SYNC_COUNTS_SQL = f"""WITH pending AS ({PENDING_PATIENT_SYNC_SQL}),
outcomes AS ({CREATE_OUTCOMES_SQL})
SELECT (SELECT count(*) FROM pending)::BIGINT AS pending,
  count(*) FILTER (WHERE source = 'patient' AND outcome = 'Created')::BIGINT AS patients_created,
  count(*) FILTER (WHERE source = 'patient' AND outcome = 'Repeated')::BIGINT AS patients_repeated,
  count(*) FILTER (WHERE source = 'patient' AND outcome = 'Error')::BIGINT AS patients_error,
  count(*) FILTER (WHERE source = 'dimension' AND outcome = 'Created')::BIGINT AS dimensions_created,
  count(*) FILTER (WHERE source = 'dimension' AND outcome = 'Repeated')::BIGINT AS dimensions_repeated,
  count(*) FILTER (WHERE source = 'dimension' AND outcome = 'Error')::BIGINT AS dimensions_error
FROM outcomes"""

# Create requests: the registry's full name for new codes, the stored name for resent ones.
DIMENSION_CREATE_REQUESTS_SQL = f"""WITH acts AS ({DIMENSION_ACTIONS_SQL})
SELECT a.code AS Code, 'PACIENTE' AS Dimension_Code,
  CASE WHEN a.action = 'create' THEN a.name ELSE d.nombre END AS Name,
  'Standard' AS Dimension_Value_Type, FALSE AS Blocked
FROM acts a LEFT JOIN patient_dimensions d ON d.code = a.code
WHERE a.action IN ('create', 'resend')"""

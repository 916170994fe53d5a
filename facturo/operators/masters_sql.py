"""Reference SQL (DuckDB dialect) stating what the master-data feed queries return."""

from __future__ import annotations

_PAGES = """
pages AS (SELECT DISTINCT ON (run_id, page_no) * FROM feed_pages ORDER BY run_id, page_no),
parsed AS (SELECT *, TRY_CAST(body AS JSON) AS j FROM pages),
runs AS (
  SELECT run_id, bool_or(json_type(j) IS DISTINCT FROM 'OBJECT' OR list_contains(json_keys(j), 'error')) AS failed
  FROM parsed GROUP BY run_id
),
recs AS (
  SELECT p.run_id, p.feed, p.page_no, p.fetched_at, CAST(i - 1 AS INTEGER) AS pos,
         json_extract(p.j, '$.value[' || (i - 1) || ']') AS rec
  FROM parsed p JOIN runs r ON r.run_id = p.run_id AND NOT r.failed,
       range(1::BIGINT, CAST(COALESCE(json_array_length(json_extract(p.j, '$.value')), 0) + 1 AS BIGINT)) t(i)
)"""

FEED_RECORDS_SQL = f"""WITH {_PAGES}
SELECT run_id, feed, page_no, pos,
  CASE feed WHEN 'customers' THEN json_extract_string(rec, '$.No') WHEN 'items' THEN json_extract_string(rec, '$.No')
            WHEN 'sites' THEN json_extract_string(rec, '$.Code') WHEN 'contracts' THEN json_extract_string(rec, '$.idContrato')
            WHEN 'patients' THEN json_extract_string(rec, '$.numeroIdentificacion') END AS record_key,
  CAST(rec AS VARCHAR) AS record
FROM recs"""

_MAPPED = f"""{_PAGES},
mapped AS (
  SELECT run_id, page_no, pos, fetched_at, 'customer' AS master, json_extract_string(rec, '$.No') AS code,
         json_extract_string(rec, '$.Name') AS name, NULL AS alt_code, NULL AS item_type
  FROM recs WHERE feed = 'customers'
  UNION ALL
  SELECT run_id, page_no, pos, fetched_at, 'item', json_extract_string(rec, '$.No'),
         json_extract_string(rec, '$.Description'), json_extract_string(rec, '$.No_2'), json_extract_string(rec, '$.Type')
  FROM recs WHERE feed = 'items'
  UNION ALL
  SELECT run_id, page_no, pos, fetched_at, 'site', json_extract_string(rec, '$.Code'),
         json_extract_string(rec, '$.Name'), NULL, NULL
  FROM recs WHERE feed = 'sites' AND json_extract_string(rec, '$.Dimension_Code') = 'SEDE'
),
named AS (SELECT * FROM mapped WHERE name IS NOT NULL AND name <> '')"""

MAPPED_MASTER_FEED_SQL = f"""WITH {_MAPPED}
SELECT run_id, page_no, pos, master, code, name, alt_code, item_type FROM named"""

NEW_MASTER_ROWS_SQL = f"""WITH {_MAPPED},
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY master, code
                                             ORDER BY fetched_at DESC, run_id, page_no, pos) AS rn FROM named)
  WHERE rn = 1
)
SELECT master, code, name, alt_code, item_type FROM latest l
WHERE NOT (master = 'customer' AND EXISTS (SELECT 1 FROM erp_customers c WHERE c.name = l.code))
  AND NOT (master = 'item' AND EXISTS (SELECT 1 FROM erp_items i WHERE i.item_code = l.code))
  AND NOT (master = 'site' AND EXISTS (SELECT 1 FROM code_lists s WHERE s.list_name = 'site' AND s.code = l.code))"""

NEW_FEED_PATIENTS_SQL = f"""WITH {_PAGES},
id_types AS (
  SELECT label, arg_min(code, (-epoch_us(modified), code)) AS code FROM code_lists WHERE list_name = 'id_type'
  GROUP BY label
),
pats AS (
  SELECT r.*, t.code AS id_code, json_extract_string(r.rec, '$.tipoUsuario') AS tu,
         json_extract_string(r.rec, '$.numeroIdentificacion') AS num
  FROM recs r JOIN id_types t ON t.label = json_extract_string(r.rec, '$.tipoIdentificacion')
  WHERE r.feed = 'patients'
),
keyed AS (
  SELECT *, upper(id_code || COALESCE(num, '')) AS dimension,
         upper(upper(id_code || COALESCE(num, '')) || '_' || substr(tu, 1, 1)) AS group_code
  FROM pats WHERE tu IS NOT NULL AND tu <> ''
),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY group_code ORDER BY fetched_at DESC, run_id, page_no, pos) rn
                 FROM keyed) WHERE rn = 1
)
SELECT group_code, dimension, id_code AS tipo_identificacion,
  json_extract_string(rec, '$.tipoIdentificacion') AS nombre_identificacion, num AS numero_identificacion,
  json_extract_string(rec, '$.primerNombre') AS primer_nombre, json_extract_string(rec, '$.primerApellido') AS primer_apellido,
  substr(tu, 1, 1) AS tipo_usuario, tu AS nombre_usuario, 'Import' AS origin, TRUE AS is_sync
FROM latest l WHERE NOT EXISTS (SELECT 1 FROM patient_registry p WHERE p.group_code = l.group_code)"""

_CONTRACT_FIELDS = """
  json_extract_string(rec, '$.idCliente') AS id_cliente, json_extract_string(rec, '$.idContrato') AS id_contrato,
  json_extract_string(rec, '$.estadoContrato') AS estado_contrato,
  json_extract_string(rec, '$.estadoAprobacionContrato') AS estado_aprobacion,
  json_extract_string(rec, '$.idContratoPadre') AS id_contrato_padre,
  json_extract_string(rec, '$.numContactoCliente') AS num_contacto_cliente,
  json_extract_string(rec, '$.tipoRegimen') AS tipo_regimen,
  CAST(try_strptime(json_extract_string(rec, '$.fechaInicioContrato'), '%Y-%m-%d') AS DATE) AS fecha_inicio,
  CAST(try_strptime(json_extract_string(rec, '$.fechaFinContrato'), '%Y-%m-%d') AS DATE) AS fecha_fin,
  json_extract_string(rec, '$.terminosPago') AS terminos_pago,
  CASE WHEN json_type(rec, '$.descuentoFinanciero') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract(rec, '$.descuentoFinanciero') AS DOUBLE) END AS descuento_financiero,
  json_extract_string(rec, '$.idTipoContrato') AS id_tipo_contrato,
  json_extract_string(rec, '$.tipoCliente') AS tipo_cliente,
  json_extract_string(rec, '$.puntoFacturacion') AS punto_facturacion,
  json_extract_string(rec, '$.comDescCondicionado') AS com_desc_condicionado"""

# The latest non-failed contracts run replaces the table; an empty feed keeps the table as it is.
CONTRACT_SNAPSHOT_SQL = f"""WITH {_PAGES},
source AS (
  SELECT arg_max(p.run_id, (p.fetched_at, p.run_id)) AS run_id
  FROM pages p JOIN runs r ON r.run_id = p.run_id AND NOT r.failed
  WHERE p.feed = 'contracts' AND p.page_no = 0
),
crecs AS (
  SELECT json_extract_string(rec, '$.idCliente') || ':' || json_extract_string(rec, '$.idContrato') AS name,
         page_no, pos, rec
  FROM recs WHERE feed = 'contracts' AND run_id = (SELECT run_id FROM source)
),
firsts AS (SELECT name, arg_min(rec, (page_no, pos)) AS rec FROM crecs GROUP BY name),
local_items AS (
  SELECT name, arg_min(item_code, (-epoch_us(modified), item_code)) AS item_code FROM erp_contracts GROUP BY name
),
feed AS (
  SELECT f.name, {_CONTRACT_FIELDS}, l.item_code
  FROM firsts f LEFT JOIN local_items l ON l.name = f.name
)
SELECT * FROM feed
UNION ALL
SELECT name, id_cliente, id_contrato, estado_contrato, estado_aprobacion, id_contrato_padre, num_contacto_cliente,
  tipo_regimen, fecha_inicio, fecha_fin, terminos_pago, descuento_financiero, id_tipo_contrato, tipo_cliente,
  punto_facturacion, com_desc_condicionado, item_code
FROM erp_contracts WHERE NOT EXISTS (SELECT 1 FROM feed)"""

# Every master row the sync writes: new customers, items, sites and patients, and the contract snapshot.
MASTER_DATA_SYNC_SQL = f"""WITH new_rows AS ({NEW_MASTER_ROWS_SQL}),
new_patients AS ({NEW_FEED_PATIENTS_SQL}),
snapshot AS ({CONTRACT_SNAPSHOT_SQL})
SELECT master, code AS key, name FROM new_rows
UNION ALL SELECT 'patient', group_code, primer_nombre FROM new_patients
UNION ALL SELECT 'contract', name, estado_contrato FROM snapshot"""

MASTER_SYNC_COUNTS_SQL = f"""WITH {_PAGES},
feeds AS (SELECT DISTINCT feed FROM feed_pages),
received AS (SELECT feed, count(*) AS n FROM recs GROUP BY feed),
failed AS (
  SELECT p.feed, count(DISTINCT p.run_id) AS n FROM pages p JOIN runs r ON r.run_id = p.run_id AND r.failed
  GROUP BY p.feed
),
written AS ({MASTER_DATA_SYNC_SQL}),
inserted AS (
  SELECT CASE master WHEN 'customer' THEN 'customers' WHEN 'item' THEN 'items' WHEN 'site' THEN 'sites'
                     WHEN 'patient' THEN 'patients' WHEN 'contract' THEN 'contracts' END AS feed, count(*) AS n
  FROM written GROUP BY 1
),
id_types AS (SELECT label FROM code_lists WHERE list_name = 'id_type'),
unmapped AS (
  SELECT 'patients' AS feed, list_sort(list(DISTINCT t)) AS types
  FROM (SELECT json_extract_string(rec, '$.tipoIdentificacion') AS t FROM recs WHERE feed = 'patients')
  WHERE t IS NOT NULL AND t NOT IN (SELECT label FROM id_types WHERE label IS NOT NULL)
)
SELECT f.feed, COALESCE(r.n, 0)::BIGINT AS received, COALESCE(x.n, 0)::BIGINT AS failed_runs,
  COALESCE(i.n, 0)::BIGINT AS inserted, COALESCE(u.types, []::VARCHAR[]) AS unmapped_id_types
FROM feeds f LEFT JOIN received r ON r.feed = f.feed LEFT JOIN failed x ON x.feed = f.feed
  LEFT JOIN inserted i ON i.feed = f.feed LEFT JOIN unmapped u ON u.feed = f.feed"""

FEED_PAGE_CHAIN_SQL = """WITH RECURSIVE
pages AS (SELECT DISTINCT ON (run_id, page_no) * FROM feed_pages ORDER BY run_id, page_no),
base AS (
  SELECT run_id, page_no, url,
         CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
              THEN json_extract_string(TRY_CAST(body AS JSON), '$."@odata.nextLink"') END AS next_link
  FROM pages
),
targets AS (SELECT run_id, url, min(page_no) AS next_page FROM base GROUP BY run_id, url),
links AS (
  SELECT b.run_id, b.page_no, b.next_link, t.next_page
  FROM base b LEFT JOIN targets t ON t.run_id = b.run_id AND t.url = b.next_link
),
walk(run_id, page_no, hop, path) AS (
  SELECT run_id, page_no, 0, [page_no] FROM links WHERE page_no = 0
  UNION ALL
  SELECT w.run_id, l.next_page, w.hop + 1, list_append(w.path, l.next_page)
  FROM walk w JOIN links l ON l.run_id = w.run_id AND l.page_no = w.page_no
  WHERE l.next_page IS NOT NULL AND NOT list_contains(w.path, l.next_page)
),
ends AS (
  SELECT w.run_id, w.page_no, w.hop, l.next_link,
         l.next_page IS NULL OR list_contains(w.path, l.next_page) AS stops
  FROM walk w JOIN links l ON l.run_id = w.run_id AND l.page_no = w.page_no
)
SELECT run_id, page_no, CAST(hop AS INTEGER) AS hop, stops AS is_last,
       stops AND next_link IS NOT NULL AS broken
FROM ends"""

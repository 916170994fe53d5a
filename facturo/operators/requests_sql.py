"""Reference SQL (DuckDB dialect) stating what became of every request to the ERP."""

from __future__ import annotations

# The answer of a SOAP reply that arrived whole; null for any other reply.
_ANSWER = """CASE WHEN response LIKE '<%:Envelope %' AND response LIKE '%:Envelope>'
       AND regexp_matches(response, '<return_value>[^<]*</return_value>')
  THEN regexp_extract(response, '<return_value>([^<]*)</return_value>', 1) END"""

REQUEST_LEDGER_SQL = f"""
WITH batches AS (
  SELECT DISTINCT upload_id, batch_no, sent_at, invoice_keys, string_split({_ANSWER}, ';') AS pieces FROM invoice_post_replies
),
posts AS (
  SELECT 'post' AS kind, upload_id || ':' || invoice_keys[i] AS key, batch_no::VARCHAR AS attempt, sent_at AS seen_at,
         COALESCE(len(pieces) - 1 = len(invoice_keys), FALSE) AS usable,
         regexp_full_match(replace(pieces[i], ' ', ''), '[0-9]+') AS taken
  FROM (SELECT *, unnest(range(1, len(invoice_keys) + 1)) AS i FROM batches) WHERE invoice_keys[i] IS NOT NULL
),
confirms AS (
  SELECT 'confirm' AS kind, document_code AS key, received_at::VARCHAR AS attempt, received_at AS seen_at,
         COALESCE(json_type(TRY_CAST(response AS JSON)) = 'OBJECT', FALSE) AS usable,
         json_type(TRY_CAST(response AS JSON), '$.error') IS NULL AND json_type(TRY_CAST(response AS JSON), '$.value') = 'VARCHAR'
           AND json_extract_string(TRY_CAST(response AS JSON), '$.value') <> '' AS taken
  FROM invoice_confirm_replies
),
journal AS (
  SELECT 'journal' AS kind, upload_id || ':' || row_no AS key, sent_at::VARCHAR AS attempt, sent_at AS seen_at,
         error IS NULL AND {_ANSWER} IS NOT NULL AS usable,
         {_ANSWER} IN ('Registro exitosamente: -;', 'Registro con exito;') AS taken
  FROM journal_replies
)
SELECT kind, key, count(DISTINCT attempt)::BIGINT AS attempts, max(seen_at) AS last_at,
       CASE WHEN bool_or(usable AND COALESCE(taken, FALSE)) THEN 'accepted' WHEN bool_and(usable) THEN 'refused' ELSE 'in_doubt' END AS state
FROM (SELECT * FROM posts UNION ALL SELECT * FROM confirms UNION ALL SELECT * FROM journal)
GROUP BY kind, key"""

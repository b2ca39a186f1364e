"""Reference SQL (DuckDB dialect) for the store and approval jobs."""

LATEST_RECORDS_SQL = """
SELECT record_id, form_id, created_at FROM (
  SELECT *, max(created_at) OVER (PARTITION BY form_id) AS newest
  FROM intent_records WHERE created_at IS NOT NULL)
WHERE created_at = newest"""

ASSEMBLED_POLLS_SQL = """
WITH voted AS (
  SELECT * FROM intent_records r
  WHERE created_at IS NOT NULL
    AND EXISTS (SELECT 1 FROM intent_votes v WHERE v.record_id = r.record_id)),
newest AS (
  SELECT record_id, form_id, created_at FROM (
    SELECT *, max(created_at) OVER (PARTITION BY form_id) AS top FROM voted)
  WHERE created_at = top)
SELECT n.form_id, n.record_id, n.created_at, v.party, v.result,
  v.created_at AS vote_created_at, d.sample_size, c.color_hex, f.start_date, f.end_date,
  f.race, f.pollster
FROM newest n JOIN intent_votes v ON v.record_id = n.record_id
LEFT JOIN form_designs d ON d.form_id = n.form_id
LEFT JOIN party_colors c ON c.party_name = v.party
JOIN survey_forms f ON f.form_id = n.form_id"""

STORE_INTEGRITY_SQL = """
SELECT 'vote_without_record' AS kind, count(*) AS count FROM intent_votes v
WHERE NOT EXISTS (SELECT 1 FROM intent_records r WHERE r.record_id = v.record_id)
UNION ALL
SELECT 'record_without_form', count(*) FROM intent_records r
WHERE NOT EXISTS (SELECT 1 FROM survey_forms f WHERE f.form_id = r.form_id)
UNION ALL
SELECT 'form_without_design', count(*) FROM survey_forms f
WHERE NOT EXISTS (SELECT 1 FROM form_designs d WHERE d.form_id = f.form_id)
UNION ALL
SELECT 'party_without_color', count(*) FROM (SELECT DISTINCT party FROM intent_votes) v
WHERE NOT EXISTS (SELECT 1 FROM party_colors c WHERE c.party_name = v.party)
UNION ALL
SELECT 'tied_latest_record', count(*) FROM (
  SELECT form_id FROM (""" + LATEST_RECORDS_SQL + """) GROUP BY form_id HAVING count(*) >= 2)"""

APPROVAL_SERIES_SQL = """
SELECT entity, fecha AS date, 'aprobacion' AS series, aprobacion / 100 AS share
FROM approval_sheet WHERE fecha IS NOT NULL
UNION ALL
SELECT entity, fecha, 'aprobacion_gobierno_federal', aprobacion_gobierno_federal / 100
FROM approval_sheet WHERE fecha IS NOT NULL
UNION ALL
SELECT entity, fecha, 'aprobacion_gobierno_local', aprobacion_gobierno_local / 100
FROM approval_sheet WHERE fecha IS NOT NULL"""

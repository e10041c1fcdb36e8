-- Current files per load target and state against the ledger of earlier loads.
WITH lines AS (
  SELECT file_id, count(*) || ':' || string_agg(line, chr(10) ORDER BY line_no) AS content FROM csv_lines GROUP BY file_id
), content AS (
  SELECT s.file_id, s.stage, s.path,
         CASE WHEN s.stage = 'retail' THEN coalesce(l.content, '0:') ELSE coalesce(b.body, '') END AS content
  FROM stage_files s LEFT JOIN lines l USING (file_id)
  LEFT JOIN (SELECT file_id, body FROM json_files UNION ALL SELECT file_id, body FROM xml_files) b USING (file_id)
), cur AS (
  SELECT * FROM (
    SELECT c.*, s.landed_at, row_number() OVER (PARTITION BY c.stage, c.path ORDER BY s.landed_at DESC, c.file_id DESC) AS rn
    FROM content c JOIN stage_files s USING (file_id)) WHERE rn = 1
), tgt AS (
  SELECT *, CASE
      WHEN stage = 'retail' AND starts_with(path, 'sales/') THEN 'raw_sales'
      WHEN stage = 'retail' AND starts_with(path, 'customers/') THEN 'raw_customers'
      WHEN stage = 'retail' AND starts_with(path, 'products/') THEN 'raw_products'
      WHEN stage = 'people' THEN 'pets_data_json_raw'
      WHEN stage = 'catalog' THEN 'stg_books' END AS target
  FROM cur
), states AS (
  SELECT t.target, CASE
      WHEN EXISTS (SELECT 1 FROM load_history h JOIN content v ON v.file_id = h.file_id
                   WHERE h.status = 'LOADED' AND h.target = t.target AND v.path = t.path AND v.content = t.content) THEN 'loaded'
      WHEN EXISTS (SELECT 1 FROM load_history h WHERE h.status = 'LOADED' AND h.target = t.target AND h.path = t.path) THEN 'changed'
      WHEN EXISTS (SELECT 1 FROM load_history h WHERE h.status = 'LOAD_FAILED' AND h.target = t.target AND h.path = t.path) THEN 'failed'
      ELSE 'new' END AS state
  FROM tgt t
)
SELECT target, state, count(*) AS files FROM states GROUP BY ALL

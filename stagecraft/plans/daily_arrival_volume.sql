-- Versions, empty versions and content bytes landed per stage and day.
WITH sizes AS (
  SELECT s.stage, s.landed_at,
         CASE WHEN s.stage = 'retail' THEN coalesce(l.size, 0) ELSE coalesce(strlen(b.body), 0) END AS size
  FROM stage_files s
  LEFT JOIN (SELECT file_id, sum(strlen(line)) + count(*) - 1 AS size FROM csv_lines GROUP BY file_id) l USING (file_id)
  LEFT JOIN (SELECT file_id, body FROM json_files UNION ALL SELECT file_id, body FROM xml_files) b USING (file_id)
)
SELECT stage, CAST(landed_at AS DATE) AS day, count(*) AS files,
       count(*) FILTER (WHERE size = 0) AS empty_files, CAST(sum(size) AS BIGINT) AS bytes
FROM sizes GROUP BY ALL

-- Current version of every staged path with the byte size and MD5 of its content.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY stage, path ORDER BY landed_at DESC, file_id DESC) AS rn
    FROM stage_files) WHERE rn = 1
), retail AS (
  SELECT file_id, string_agg(line, chr(10) ORDER BY line_no) AS content FROM csv_lines GROUP BY file_id
), bodies AS (
  SELECT file_id, body AS content FROM json_files UNION ALL SELECT file_id, body FROM xml_files
), content AS (
  SELECT c.stage, c.path, c.landed_at,
         CASE WHEN c.stage = 'retail' THEN coalesce(r.content, '') ELSE coalesce(b.content, '') END AS content
  FROM cur c LEFT JOIN retail r USING (file_id) LEFT JOIN bodies b USING (file_id)
)
SELECT stage, path, CAST(strlen(content) AS BIGINT) AS size, md5(content) AS md5, landed_at AS last_modified
FROM content

-- Current retail files under the customers/ prefix.
SELECT path, file_id FROM (
  SELECT *, row_number() OVER (PARTITION BY stage, path ORDER BY landed_at DESC, file_id DESC) AS rn
  FROM stage_files)
WHERE rn = 1 AND stage = 'retail' AND starts_with(path, 'customers/')

-- Problems of the hand-edited ingestion config.
WITH active AS (
  SELECT *, COUNT(*) OVER (PARTITION BY database, tablename) AS n FROM ingest_config WHERE is_active = 1
)
SELECT database, tablename, loadtype, 'unknown load type' AS problem FROM active
WHERE lower(trim(loadtype)) IS NULL OR lower(trim(loadtype)) NOT IN ('full load', 'incremental')
UNION ALL
SELECT database, tablename, loadtype, 'missing watermark' FROM active
WHERE lower(trim(loadtype)) = 'incremental' AND (watermark IS NULL OR trim(watermark) = '')
UNION ALL
SELECT database, tablename, loadtype, 'missing target' FROM active WHERE targetpath IS NULL OR trim(targetpath) = ''
UNION ALL
SELECT database, tablename, loadtype, 'duplicate table' FROM active WHERE n > 1
UNION ALL
SELECT database, tablename, loadtype, 'bad active flag' FROM ingest_config WHERE is_active IS NULL OR is_active NOT IN (0, 1)

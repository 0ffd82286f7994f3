-- Latest successful extract time per enabled config table.
WITH cfg AS (
  SELECT database, tablename,
         CASE WHEN bool_or(lower(loadtype) = 'incremental') THEN 'incremental' ELSE 'full' END AS load_kind,
         MAX(CASE WHEN trim(watermark) <> '' THEN watermark END) AS watermark_column
  FROM ingest_config WHERE is_active = 1 GROUP BY database, tablename
),
last AS (SELECT tablename, MAX(load_timestamp) AS ts FROM audit_log WHERE status = 'SUCCESS' GROUP BY tablename)
SELECT c.database, c.tablename, c.load_kind, c.watermark_column,
       COALESCE(l.ts, TIMESTAMPTZ '1900-01-01 00:00:00+00') AS watermark_ts
FROM cfg c LEFT JOIN last l ON c.tablename = l.tablename

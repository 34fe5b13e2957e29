-- Lateness, repeated logging and overtaking of every logged export file.
WITH logged AS (
    SELECT file_name, count(*) AS times_logged, min(received_at) AS first_received_at FROM statement_files GROUP BY file_name
), parts AS (
    SELECT *, regexp_extract(file_name, '^(?:.*/)?[^_/]+_(\d{3}_\d{9})_(\d{8})_(\d{6})\.csv$', ['acct', 'd', 't']) AS dn FROM logged
), files AS (
    SELECT file_name, times_logged, first_received_at, dn.acct AS acct,
           CASE WHEN dn.acct <> '' THEN CAST(try_strptime(dn.d || dn.t, '%Y%m%d%H%M%S') AS TIMESTAMP) END AS exported_at
    FROM parts
)
SELECT f.file_name, f.times_logged, f.first_received_at, f.exported_at,
       CAST(date_diff('second', f.exported_at, f.first_received_at) AS BIGINT) AS lag_seconds,
       CASE WHEN f.exported_at IS NOT NULL THEN date_diff('second', f.exported_at, f.first_received_at) > 86400 END AS late,
       coalesce(f.exported_at IS NOT NULL AND EXISTS (
           SELECT 1 FROM files g WHERE g.acct = f.acct AND g.exported_at > f.exported_at AND g.first_received_at < f.first_received_at), false) AS out_of_order,
       EXISTS (SELECT 1 FROM statement_lines l WHERE l.file_name = f.file_name) AS has_lines
FROM files f

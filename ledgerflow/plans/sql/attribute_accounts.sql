-- Account, kind and export time of every export file name, with first arrival and whether lines exist.
WITH names AS (
    SELECT file_name FROM statement_lines UNION SELECT file_name FROM statement_files
), parts AS (
    SELECT file_name,
           regexp_extract(file_name, '^(?:.*/)?[^_/]+_(\d{3})_(\d{7})(\d{2})_(\d{8})_(\d{6})\.csv$', ['b', 'a', 's', 'd', 't']) AS dn,
           regexp_extract(file_name, '^(?:.*/)?[^_/]+_(\d{3})_(\d{7})(\d{2})_Alle\.csv$', ['b', 'a', 's']) AS hn
    FROM names
)
SELECT p.file_name,
       CASE WHEN dn.b <> '' THEN 'download' ELSE 'history' END AS kind,
       CASE WHEN dn.b <> '' THEN dn.b ELSE hn.b END AS branch,
       CASE WHEN dn.b <> '' THEN dn.a ELSE hn.a END AS account_no,
       CASE WHEN dn.b <> '' THEN dn.s ELSE hn.s END AS sub_account,
       CASE WHEN dn.b <> '' THEN CAST(dn.d || dn.t AS BIGINT) ELSE 0 END AS export_stamp,
       CASE WHEN dn.b <> '' THEN CAST(try_strptime(dn.d || dn.t, '%Y%m%d%H%M%S') AS TIMESTAMP) END AS exported_at,
       (SELECT min(received_at) FROM statement_files f WHERE f.file_name = p.file_name) AS first_received_at,
       EXISTS (SELECT 1 FROM statement_lines l WHERE l.file_name = p.file_name) AS has_lines
FROM parts p
WHERE dn.b <> '' OR hn.b <> ''

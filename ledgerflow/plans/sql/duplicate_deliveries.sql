-- Export files of one account whose lines equal an earlier file's lines, with that original.
WITH named AS (
    SELECT file_name,
           regexp_extract(file_name, '^(?:.*/)?[^_/]+_(\d{3})_(\d{7})(\d{2})_(?:(\d{8})_(\d{6})|Alle)\.csv$', ['b', 'a', 's', 'd', 't']) AS p
    FROM (SELECT DISTINCT file_name FROM statement_lines)
), content AS (
    SELECT l.file_name, n.p.b AS branch, n.p.a AS account_no, n.p.s AS sub_account,
           CASE WHEN n.p.d <> '' THEN CAST(n.p.d || n.p.t AS BIGINT) ELSE 0 END AS stamp,
           list(struct_pack(n := l.line_no, t := l.line) ORDER BY l.line_no) AS body
    FROM statement_lines l JOIN named n USING (file_name)
    WHERE n.p.b <> ''
    GROUP BY l.file_name, n.p.b, n.p.a, n.p.s, n.p.d, n.p.t
), grouped AS (
    SELECT *, first_value(file_name) OVER (PARTITION BY branch, account_no, sub_account, body ORDER BY stamp, file_name) AS original_file
    FROM content
)
SELECT file_name, original_file, branch, account_no, sub_account FROM grouped WHERE file_name <> original_file

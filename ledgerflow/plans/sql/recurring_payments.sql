-- Same debit to the same counterparty in three or more consecutive calendar months (longest, earliest run).
WITH rows AS (
    SELECT * FROM ledger WHERE debit IS NOT NULL AND counterparty IS NOT NULL
), months AS (
    SELECT DISTINCT branch, account_no, sub_account, counterparty, debit,
           year(booking_date) * 12 + month(booking_date) - 1 AS m
    FROM rows
), runs AS (
    SELECT branch, account_no, sub_account, counterparty, debit, min(m) AS lo, max(m) AS hi, count(*) AS len
    FROM (SELECT *, m - row_number() OVER (PARTITION BY branch, account_no, sub_account, counterparty, debit ORDER BY m) AS grp FROM months)
    GROUP BY branch, account_no, sub_account, counterparty, debit, grp
), best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY branch, account_no, sub_account, counterparty, debit ORDER BY len DESC, lo ASC) AS r
        FROM runs
    ) WHERE r = 1 AND len >= 3
), counts AS (
    SELECT branch, account_no, sub_account, counterparty, debit, count(*) AS bookings FROM rows GROUP BY ALL
)
SELECT b.branch, b.account_no, b.sub_account, b.counterparty, b.debit, CAST(len AS INTEGER) AS run_months,
       lpad(CAST(lo // 12 AS VARCHAR), 4, '0') || '/' || lpad(CAST(lo % 12 + 1 AS VARCHAR), 2, '0') AS first_month,
       lpad(CAST(hi // 12 AS VARCHAR), 4, '0') || '/' || lpad(CAST(hi % 12 + 1 AS VARCHAR), 2, '0') AS last_month,
       c.bookings
FROM best b JOIN counts c USING (branch, account_no, sub_account, counterparty, debit)

-- First and last month with bookings, months with bookings and calendar months without, per account.
WITH m AS (
    SELECT DISTINCT branch, account_no, sub_account, year(booking_date) * 12 + month(booking_date) - 1 AS idx
    FROM ledger
), per AS (
    SELECT branch, account_no, sub_account, min(idx) AS lo, max(idx) AS hi, count(*) AS n
    FROM m GROUP BY branch, account_no, sub_account
)
SELECT branch, account_no, sub_account,
       lpad(CAST(lo // 12 AS VARCHAR), 4, '0') || '/' || lpad(CAST(lo % 12 + 1 AS VARCHAR), 2, '0') AS first_month,
       lpad(CAST(hi // 12 AS VARCHAR), 4, '0') || '/' || lpad(CAST(hi % 12 + 1 AS VARCHAR), 2, '0') AS last_month,
       CAST(n AS INTEGER) AS months_with_bookings,
       CAST(hi - lo + 1 - n AS INTEGER) AS missing_months
FROM per

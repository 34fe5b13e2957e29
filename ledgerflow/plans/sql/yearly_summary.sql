-- Income, expense and net flow per account and calendar year; the amount is the debit if present, else the credit.
SELECT branch, account_no, sub_account, CAST(year(booking_date) AS INTEGER) AS year,
       count(*) AS bookings,
       CAST(coalesce(sum(CASE WHEN debit IS NULL THEN coalesce(credit, 0) END), 0) AS DECIMAL(28,2)) AS income,
       CAST(coalesce(sum(CASE WHEN debit IS NOT NULL THEN debit END), 0) AS DECIMAL(28,2)) AS expense,
       CAST(coalesce(sum(CASE WHEN debit IS NULL THEN coalesce(credit, 0) END), 0)
            + coalesce(sum(CASE WHEN debit IS NOT NULL THEN debit END), 0) AS DECIMAL(28,2)) AS net
FROM ledger
GROUP BY branch, account_no, sub_account, year(booking_date)

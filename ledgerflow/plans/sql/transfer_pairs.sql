-- Transfers between sub-accounts of one holder: debit rows of -x and credit rows of x on the same day.
WITH d AS (
    SELECT branch, account_no, sub_account AS from_sub, booking_date, CAST(-debit AS DECIMAL(18,2)) AS amount, count(*) AS debits
    FROM ledger WHERE debit < 0 GROUP BY ALL
), c AS (
    SELECT branch, account_no, sub_account AS to_sub, booking_date, credit AS amount, count(*) AS credits
    FROM ledger WHERE credit > 0 GROUP BY ALL
)
SELECT d.branch, d.account_no, from_sub, to_sub, d.booking_date, d.amount, least(debits, credits) AS pairs
FROM d JOIN c ON d.branch = c.branch AND d.account_no = c.account_no AND d.booking_date = c.booking_date
             AND d.amount = c.amount AND from_sub <> to_sub

-- End-of-day balance: opening balance plus every day's change up to and including the day.
WITH days AS (
    SELECT branch, account_no, sub_account, booking_date,
           CAST(sum(coalesce(debit, 0) + coalesce(credit, 0)) AS DECIMAL(28,2)) AS day_change
    FROM ledger GROUP BY branch, account_no, sub_account, booking_date
), opening AS (
    SELECT branch, account_no, sub_account, max(opening_balance) AS opening_balance
    FROM opening_balances GROUP BY ALL
)
SELECT d.branch, d.account_no, d.sub_account, d.booking_date, d.day_change,
       CAST(coalesce(o.opening_balance, 0) + sum(d.day_change) OVER (
            PARTITION BY d.branch, d.account_no, d.sub_account ORDER BY d.booking_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS balance
FROM days d LEFT JOIN opening o USING (branch, account_no, sub_account)

-- Accounts with a negative end-of-day balance: how often, when first, how low and when lowest.
WITH days AS (
    SELECT branch, account_no, sub_account, booking_date,
           sum(coalesce(debit, 0) + coalesce(credit, 0)) AS day_change
    FROM ledger GROUP BY ALL
), opening AS (
    SELECT branch, account_no, sub_account, max(opening_balance) AS opening_balance
    FROM opening_balances GROUP BY ALL
), bal AS (
    SELECT d.branch, d.account_no, d.sub_account, d.booking_date,
           CAST(coalesce(o.opening_balance, 0) + sum(d.day_change) OVER (
                PARTITION BY d.branch, d.account_no, d.sub_account ORDER BY d.booking_date
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS balance
    FROM days d LEFT JOIN opening o USING (branch, account_no, sub_account)
)
SELECT branch, account_no, sub_account,
       count(*) FILTER (WHERE balance < 0) AS days_negative,
       min(booking_date) FILTER (WHERE balance < 0) AS first_negative,
       min(balance) AS lowest_balance,
       arg_min(booking_date, (balance, booking_date)) AS lowest_date
FROM bal GROUP BY ALL
HAVING count(*) FILTER (WHERE balance < 0) > 0

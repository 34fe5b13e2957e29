-- Rows, debit and credit sums per account and currency (null currency is its own group).
SELECT branch, account_no, sub_account, currency,
       count(*) AS rows,
       CAST(coalesce(sum(debit), 0) AS DECIMAL(28,2)) AS debit_sum,
       CAST(coalesce(sum(credit), 0) AS DECIMAL(28,2)) AS credit_sum
FROM ledger
GROUP BY branch, account_no, sub_account, currency

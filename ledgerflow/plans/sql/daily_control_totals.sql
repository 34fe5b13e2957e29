-- Debit and credit sums per account and booking day.
SELECT branch, account_no, sub_account, booking_date,
       CAST(coalesce(sum(debit), 0) AS DECIMAL(28,2)) AS debit,
       CAST(coalesce(sum(credit), 0) AS DECIMAL(28,2)) AS credit
FROM ledger
GROUP BY branch, account_no, sub_account, booking_date
